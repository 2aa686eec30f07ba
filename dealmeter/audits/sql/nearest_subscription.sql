SELECT contract_id, customer_number, ab_subscription,
    (epoch_us(created_at) - epoch_us(recorded_at)) // 1000000 AS lag_seconds,
    coalesce(text_field_2 = ab_subscription, false) AS agrees
FROM {{numbered_contracts}}
LEFT JOIN billing_ledger ON ab_reference = customer_number AND recorded_at <= created_at
WHERE is_usage AND customer_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY contract_id ORDER BY recorded_at DESC, ab_subscription DESC
) = 1
