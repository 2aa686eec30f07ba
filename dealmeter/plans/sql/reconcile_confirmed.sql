WITH replies AS (
    SELECT ab_reference, CAST('0x' || left(md5(request_key), 15) AS BIGINT) % 20 <> 0 AS ok
    FROM {{contract_patches}}
), tally AS (
    SELECT ab_reference, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected
    FROM replies
    GROUP BY ab_reference
)
SELECT ab_subscription, ab_reference,
    CASE WHEN rejected = 0 AND lower(ab_contract_assoc_complete) = 'false' THEN 'true'
        ELSE ab_contract_assoc_complete END AS ab_contract_assoc_complete,
    recorded_at, coalesce(accepted, 0) AS n_accepted, coalesce(rejected, 0) AS n_rejected
FROM billing_ledger LEFT JOIN tally USING (ab_reference)
