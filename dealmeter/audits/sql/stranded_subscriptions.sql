SELECT ab_reference, ab_subscription, min(recorded_at) AS recorded_at,
    CASE WHEN bool_or(lower(ab_contract_assoc_complete) = 'false') THEN 'superseded'
        WHEN bool_or(lower(ab_contract_assoc_complete) = 'true') THEN 'completed_unlinked'
        ELSE 'bad_flag' END AS reason
FROM billing_ledger
ANTI JOIN {{numbered_contracts}}
    ON customer_number = ab_reference AND text_field_2 = ab_subscription
ANTI JOIN {{newest_pending}} USING (ab_reference, ab_subscription)
GROUP BY ab_reference, ab_subscription
