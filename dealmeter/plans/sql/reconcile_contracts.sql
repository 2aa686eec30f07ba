WITH patched AS (
    SELECT ab_reference, ab_subscription AS patched_subscription, count(*) AS n
    FROM {{contract_patches}}
    GROUP BY ALL
)
SELECT ab_subscription, ab_reference,
    if(n > 0, 'true', ab_contract_assoc_complete) AS ab_contract_assoc_complete,
    recorded_at, coalesce(n, 0) AS n_contracts, patched_subscription
FROM billing_ledger LEFT JOIN patched USING (ab_reference)
