-- Each account's newest pending ledger row.
SELECT ab_reference, ab_subscription
FROM billing_ledger
WHERE lower(ab_contract_assoc_complete) = 'false'
QUALIFY row_number() OVER (
    PARTITION BY ab_reference ORDER BY recorded_at DESC, ab_subscription DESC
) = 1
