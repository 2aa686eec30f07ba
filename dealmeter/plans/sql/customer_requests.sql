SELECT reference, 'customer:' || reference AS request_key, 'Accounts' AS first_name,
    'Payable' AS last_name, email, account_name AS organization, street AS address, city, state,
    zip, 'US' AS country, phone, 'en-US' AS locale
FROM {{deal_readiness}}
JOIN {{match_customers}} USING (account_id)
JOIN {{customer_profiles}} USING (opportunity_id)
WHERE is_won AND status = 'ready' AND is_new
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY opportunity_id) = 1
