WITH waiting AS (
    SELECT ab_reference, count(DISTINCT ab_subscription) AS n_subscriptions,
        min(recorded_at) AS oldest_at
    FROM billing_ledger
    WHERE lower(ab_contract_assoc_complete) = 'false'
    GROUP BY ab_reference
)
SELECT *,
    (SELECT CAST(make_timestamp(epoch_us(max(recorded_at))) AS DATE) FROM billing_ledger)
        - CAST(make_timestamp(epoch_us(oldest_at)) AS DATE) AS age_days,
    CASE WHEN ab_reference IN (SELECT customer_number FROM {{numbered_contracts}} WHERE is_usage)
        THEN 'ready'
        WHEN ab_reference IN (SELECT customer_number FROM {{numbered_contracts}})
        THEN 'other_register'
        WHEN ab_reference IN (SELECT customer_number FROM core_customer) THEN 'no_contract'
        ELSE 'no_customer' END AS reason
FROM waiting
