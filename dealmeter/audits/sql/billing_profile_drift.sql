WITH compared AS (
    SELECT billing_customer_id, unnest(['organization', 'email', 'zip']) AS field_name, account_id,
        unnest([b.organization, b.email, b.zip]) AS billing_value,
        unnest([a.account_name, a.email, a.zip]) AS crm_value
    FROM {{scan_billing_customers}} b JOIN crm_account a ON a.account_id = b.reference
)
SELECT *
FROM compared
WHERE crm_value IS NOT NULL AND crm_value IS DISTINCT FROM billing_value
    AND (field_name <> 'email' OR lower(crm_value) IS DISTINCT FROM lower(billing_value))
