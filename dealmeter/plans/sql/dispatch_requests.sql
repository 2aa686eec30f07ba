WITH sent AS (
    SELECT request_key, 'customer' AS kind FROM {{customer_requests}}
    UNION ALL
    SELECT request_key, 'contract_patch' FROM {{contract_patches}}
)
SELECT request_key, kind, reply % 20 <> 0 AS ok,
    CASE WHEN ok THEN reply END AS created_id,
    CASE WHEN NOT ok THEN 'Rejected: turned down by the dry run' END AS error
FROM (SELECT *, CAST('0x' || left(md5(request_key), 15) AS BIGINT) AS reply FROM sent)
