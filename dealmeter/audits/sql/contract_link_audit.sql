SELECT contract_id, customer_number, text_field_2,
    CASE WHEN coalesce(text_field_2, '') = '' THEN 'blank'
        WHEN EXISTS (
            SELECT 1 FROM billing_ledger
            WHERE ab_subscription = text_field_2 AND ab_reference = customer_number
        ) THEN 'linked'
        WHEN text_field_2 IN (SELECT ab_subscription FROM billing_ledger) THEN 'other_account'
        ELSE 'unknown' END AS link_state
FROM {{numbered_contracts}}
WHERE is_usage
