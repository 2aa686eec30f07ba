SELECT coalesce(o.opportunity_id, c.opportunity_id) AS opportunity_id, o.account_id, o.quote_id,
    if(c.change_seq IS NULL, o.stage_name, c.stage_name) AS stage_name,
    if(c.change_seq IS NULL, o.opp_type, c.opp_type) AS opp_type,
    c.change_seq,
    CASE WHEN o.opportunity_id IS NULL THEN 'inserted'
        WHEN c.change_seq IS NOT NULL
            AND (o.stage_name, o.opp_type) IS DISTINCT FROM (c.stage_name, c.opp_type)
        THEN 'updated' ELSE 'kept' END AS action
FROM opportunity o FULL JOIN {{stream_deal_state}} c ON c.opportunity_id = o.opportunity_id
