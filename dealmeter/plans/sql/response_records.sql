-- Every element of every response's list of records.
SELECT message_id, kind, received_at,
    unnest(records) AS record, generate_subscripts(records, 1) AS place
FROM (
    SELECT *, CASE WHEN kind = 'billing' THEN json_extract(document, '$[*]')
        ELSE json_extract(document, '$.records[*]') END AS records
    FROM {{json_messages}}
)
