SELECT account_id, min(billing_customer_id) AS billing_customer_id,
    count(reference) AS n_matches, count(reference) = 0 AS is_new
FROM crm_account LEFT JOIN {{scan_billing_customers}} ON reference = account_id
GROUP BY account_id
