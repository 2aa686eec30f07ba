WITH waiting AS (
    SELECT ab_reference, count(DISTINCT ab_subscription) AS n_subscriptions
    FROM billing_ledger
    WHERE lower(ab_contract_assoc_complete) = 'false'
    GROUP BY ab_reference
)
SELECT ab_reference, 'true' AS ab_contract_assoc_complete, n_subscriptions,
    count(*) AS n_contracts, n_subscriptions * count(*) AS n_pairs
FROM waiting JOIN {{contract_patches}} USING (ab_reference)
GROUP BY ab_reference, n_subscriptions
