SELECT 'existing' AS origin, *, NULL AS phone FROM {{scan_billing_customers}}
UNION ALL
SELECT 'created', CAST('0x' || left(md5(request_key), 15) AS BIGINT) AS reply, reference,
    organization, email, zip, phone
FROM {{customer_requests}}
WHERE reply % 20 <> 0
