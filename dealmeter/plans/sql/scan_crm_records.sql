SELECT kind, record ->> '$.Id' AS record_id,
    CASE WHEN kind = 'quote' THEN record ->> '$.SBQQ__PrimaryContact__c' END AS contact_id,
    CASE WHEN kind = 'contact' THEN record ->> '$.Email' END AS email,
    message_id
FROM {{response_records}}
WHERE kind IN ('quote', 'contact') AND (record ->> '$.Id') <> ''
QUALIFY row_number() OVER (
    PARTITION BY kind, record_id ORDER BY received_at DESC, message_id DESC, place DESC
) = 1
