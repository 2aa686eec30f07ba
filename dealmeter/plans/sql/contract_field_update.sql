SELECT contract_id, c.customer_id, c.text_field_2 AS old_value,
    coalesce(ab_subscription, c.text_field_2) AS text_field_2,
    CASE WHEN ab_subscription IS NULL THEN 'untouched'
        WHEN c.text_field_2 = ab_subscription THEN 'same'
        WHEN coalesce(c.text_field_2, '') = '' THEN 'filled' ELSE 'overwritten' END AS action
FROM core_contract c LEFT JOIN {{contract_patches}} USING (contract_id)
