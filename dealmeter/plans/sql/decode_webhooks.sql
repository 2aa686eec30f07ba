WITH envelopes AS (
    SELECT *, CASE WHEN json_type(document, '$.body') = 'VARCHAR'
        AND json_valid(document ->> '$.body') THEN document ->> '$.body' END AS body
    FROM {{json_messages}}
    WHERE kind = 'webhook'
)
SELECT message_id, received_at,
    CASE WHEN json_type(body, '$.Opportunity_Id') = 'VARCHAR'
        THEN body ->> '$.Opportunity_Id' END AS opportunity_id,
    CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_envelope'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN json_type(body, '$.Opportunity_Id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
    END AS problem
FROM envelopes
