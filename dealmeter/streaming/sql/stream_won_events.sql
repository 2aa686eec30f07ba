SELECT opportunity_id, change_seq, changed_at,
    'event:' || opportunity_id || ':' || change_seq AS request_key,
    CAST(json_object('Opportunity_Id', opportunity_id) AS VARCHAR) AS body
FROM {{won_transitions}} SEMI JOIN opportunity USING (opportunity_id)
