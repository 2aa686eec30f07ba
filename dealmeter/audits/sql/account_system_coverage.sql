WITH mentions AS (
    SELECT account_id, 'crm' AS place FROM crm_account
    UNION ALL SELECT reference, 'billing' FROM {{scan_billing_customers}}
    UNION ALL SELECT ab_reference, 'ledger'
        FROM (SELECT DISTINCT ab_reference, ab_subscription FROM billing_ledger)
    UNION ALL SELECT customer_number, 'finance' FROM core_customer
    UNION ALL SELECT customer_number, 'contract' FROM {{numbered_contracts}}
)
SELECT account_id, bool_or(place = 'crm') AS in_crm,
    count(*) FILTER (place = 'billing') AS n_billing_customers,
    count(*) FILTER (place = 'ledger') AS n_subscriptions,
    count(*) FILTER (place = 'finance') AS n_finance_customers,
    count(*) FILTER (place = 'contract') AS n_contracts
FROM mentions
WHERE account_id <> ''
GROUP BY account_id
