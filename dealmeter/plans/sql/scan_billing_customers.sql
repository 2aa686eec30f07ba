SELECT TRY_CAST(record ->> '$.customer.id' AS BIGINT) AS billing_customer_id,
    record ->> '$.customer.reference' AS reference,
    record ->> '$.customer.organization' AS organization,
    record ->> '$.customer.email' AS email,
    record ->> '$.customer.zip' AS zip
FROM {{response_records}}
WHERE kind = 'billing' AND json_type(record, '$.customer.id') IN ('BIGINT', 'UBIGINT')
    AND billing_customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY billing_customer_id ORDER BY received_at DESC, message_id DESC, place DESC
) = 1
