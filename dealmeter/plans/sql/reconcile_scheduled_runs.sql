WITH dated_rows AS (
    SELECT *, date_trunc('quarter', make_timestamp(epoch_us(recorded_at))) AS began
    FROM billing_ledger
    WHERE lower(ab_contract_assoc_complete) = 'false'
), dated_contracts AS (
    SELECT contract_id, customer_number AS ab_reference,
        date_trunc('quarter', make_timestamp(epoch_us(created_at))) AS began
    FROM {{numbered_contracts}}
    WHERE is_usage
), openings AS (
    SELECT ab_reference, min(began) AS opened FROM dated_contracts GROUP BY ab_reference
), runs AS (
    SELECT ab_reference, ab_subscription, greatest(began, opened) AS closes
    FROM dated_rows JOIN openings USING (ab_reference)
    QUALIFY row_number() OVER (
        PARTITION BY ab_reference, closes ORDER BY recorded_at DESC, ab_subscription DESC
    ) = 1
)
SELECT CAST(closes + INTERVAL 3 MONTH AS DATE) AS run_date, contract_id, ab_reference,
    ab_subscription
FROM runs JOIN dated_contracts USING (ab_reference)
WHERE began <= closes
