WITH gaps AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER deal) > 600000000 AS is_break
    FROM {{decode_webhooks}}
    WHERE opportunity_id IS NOT NULL
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY received_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY opportunity_id ORDER BY received_at)
        AS burst
    FROM gaps
)
SELECT opportunity_id, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) AS n_webhooks
FROM numbered
GROUP BY opportunity_id, burst
HAVING count(*) > 1
