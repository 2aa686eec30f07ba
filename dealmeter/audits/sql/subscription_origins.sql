WITH recorded AS (
    SELECT ab_reference, ab_subscription, min(recorded_at) AS first_at
    FROM billing_ledger
    GROUP BY ALL
), calls AS (
    SELECT * FROM {{decode_webhooks}} JOIN {{deal_readiness}} USING (opportunity_id)
    WHERE status = 'ready'
)
SELECT ab_reference, ab_subscription, message_id, opportunity_id,
    (epoch_us(first_at) - epoch_us(received_at)) // 1000000 AS lag_seconds,
    CASE WHEN lag_seconds <= 900 THEN 'likely' WHEN lag_seconds > 900 THEN 'doubtful'
        ELSE 'none' END AS confidence
FROM recorded LEFT JOIN calls ON account_id = ab_reference AND received_at <= first_at
QUALIFY row_number() OVER (
    PARTITION BY ab_reference, ab_subscription ORDER BY received_at DESC, message_id DESC
) = 1
