WITH unmatched AS (
    SELECT DISTINCT ab_reference
    FROM billing_ledger ANTI JOIN core_customer ON customer_number = ab_reference
    WHERE lower(ab_contract_assoc_complete) = 'false'
), typed AS (
    SELECT *, trim(customer_number, ' ') AS stripped FROM core_customer WHERE stripped <> ''
), pairs AS (
    SELECT * FROM unmatched JOIN typed ON lower(stripped) = lower(ab_reference)
    UNION
    SELECT * FROM unmatched
    JOIN typed ON length(stripped) = 15 AND stripped = left(ab_reference, 15)
)
SELECT ab_reference, customer_id, customer_number,
    CASE WHEN stripped = ab_reference THEN 'padding'
        WHEN lower(stripped) = lower(ab_reference) THEN 'letter_case'
        ELSE 'short_id' END AS match_rule
FROM pairs
