WITH dated AS (
    SELECT strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS label, p.*
    FROM {{provision_webhooks}} p JOIN {{decode_webhooks}} USING (message_id)
), counted AS (
    SELECT coalesce(label, 'all') AS received_month, coalesce(dated.status, 'all') AS status,
        count(*) AS n_webhooks, count(DISTINCT opportunity_id) AS n_deals
    FROM dated
    GROUP BY CUBE (label, dated.status)
    HAVING count(*) > 0
)
SELECT c.*, CAST(c.n_webhooks AS DOUBLE) / total.n_webhooks AS share
FROM counted c
JOIN counted total ON total.received_month = c.received_month AND total.status = 'all'
