WITH calls AS (
    SELECT message_id, received_at, opportunity_id, o.account_id, quote_id, a.email AS own_email
    FROM {{decode_webhooks}}
    JOIN {{deal_readiness}} USING (opportunity_id)
    JOIN opportunity o USING (opportunity_id)
    JOIN crm_account a ON a.account_id = o.account_id
    WHERE status = 'ready'
), reads AS (
    SELECT kind, received_at, message_id, place,
        if(kind = 'billing', record ->> '$.customer.id', record ->> '$.Id') AS record_id,
        CASE kind WHEN 'quote' THEN record ->> '$.SBQQ__PrimaryContact__c'
            WHEN 'contact' THEN record ->> '$.Email'
            ELSE record ->> '$.customer.reference' END AS value
    FROM {{response_records}}
    WHERE kind IN ('quote', 'contact') AND record_id <> '' OR kind = 'billing'
        AND json_type(record, '$.customer.id') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(record_id AS BIGINT) IS NOT NULL
), seen AS (
    SELECT c.message_id AS call_id, kind, record_id, value
    FROM calls c JOIN reads r ON (r.received_at, r.message_id) < (c.received_at, c.message_id)
    QUALIFY row_number() OVER (
        PARTITION BY c.message_id, kind, record_id
        ORDER BY r.received_at DESC, r.message_id DESC, place DESC
    ) = 1
), informed AS (
    SELECT calls.*, c.value AS contact_email,
        (SELECT min(TRY_CAST(record_id AS BIGINT)) FROM seen
            WHERE call_id = message_id AND kind = 'billing' AND value = account_id) AS found_id,
        CAST('0x' || left(md5('customer:' || account_id), 15) AS BIGINT) AS reply
    FROM calls
    LEFT JOIN seen q ON q.call_id = message_id AND q.kind = 'quote' AND q.record_id = quote_id
    LEFT JOIN seen c ON c.call_id = message_id AND c.kind = 'contact' AND c.record_id = q.value
)
SELECT message_id, opportunity_id, account_id,
    coalesce(own_email, contact_email, 'noemail@example.com') AS email,
    CASE WHEN own_email IS NOT NULL THEN 'account' WHEN contact_email IS NOT NULL THEN 'contact'
        ELSE 'default' END AS email_source,
    CASE WHEN found_id IS NOT NULL THEN 'found' WHEN reply % 20 = 0 THEN 'rejected'
        WHEN row_number() OVER (
            PARTITION BY account_id, found_id ORDER BY received_at, message_id
        ) = 1 THEN 'created' ELSE 'reused' END AS action,
    coalesce(found_id, if(reply % 20 = 0, NULL, reply)) AS billing_customer_id
FROM informed
