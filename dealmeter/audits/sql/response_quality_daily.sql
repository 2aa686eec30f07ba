WITH lists AS (
    SELECT *, if(kind = 'billing', json(document), json_extract(document, '$.records')) AS found
    FROM {{json_messages}}
    WHERE kind IN ('quote', 'contact', 'rate', 'billing')
), measured AS (
    SELECT *, CASE WHEN json_type(found) = 'ARRAY' THEN json_array_length(found) END AS n
    FROM lists
    JOIN (SELECT message_id, count(*) AS copies FROM api_message GROUP BY ALL) USING (message_id)
)
SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day, kind,
    count(*) AS n_messages, CAST(sum(copies - 1) AS BIGINT) AS n_repeats,
    count(*) FILTER (n IS NULL) AS n_unreadable, count(*) FILTER (n = 0) AS n_empty,
    count(*) FILTER (n >= 200) AS n_full, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_records
FROM measured
GROUP BY ALL
