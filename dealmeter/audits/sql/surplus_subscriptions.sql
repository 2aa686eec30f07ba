WITH held AS (
    SELECT ab_reference, count(DISTINCT ab_subscription) AS n_subscriptions
    FROM billing_ledger
    GROUP BY ab_reference
), calls AS (
    SELECT * FROM {{decode_webhooks}} JOIN opportunity USING (opportunity_id)
)
SELECT ab_reference, n_subscriptions, count(DISTINCT opportunity_id) AS n_deals,
    count(message_id) AS n_webhooks,
    CASE WHEN n_webhooks = 0 THEN 'no_webhook_logged'
        WHEN n_webhooks >= n_subscriptions THEN 'repeated_webhooks' ELSE 'unexplained' END AS finding
FROM held LEFT JOIN calls ON account_id = ab_reference
GROUP BY ab_reference, n_subscriptions
HAVING n_subscriptions > greatest(n_deals, 1)
