SELECT o.opportunity_id, a.account_id AS reference, a.account_name,
    coalesce(a.email, c.email, 'noemail@example.com') AS email,
    CASE WHEN a.email IS NOT NULL THEN 'account' WHEN c.email IS NOT NULL THEN 'contact'
        ELSE 'default' END AS email_source,
    coalesce(street, '123 No St.') AS street, coalesce(city, 'NoTown') AS city,
    coalesce(state, 'NS') AS state, coalesce(zip, '55555') AS zip,
    coalesce(country, 'US') AS country, coalesce(phone, '555-555-5555') AS phone
FROM opportunity o
JOIN crm_account a ON a.account_id = o.account_id
LEFT JOIN {{scan_crm_records}} q ON q.kind = 'quote' AND q.record_id = o.quote_id
LEFT JOIN {{scan_crm_records}} c ON c.kind = 'contact' AND c.record_id = q.contact_id
WHERE o.quote_id IS NOT NULL
