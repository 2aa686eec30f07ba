SELECT contract_id, customer_id, ab_reference, ab_subscription,
    'contract_patch:' || contract_id || ':' || ab_subscription AS request_key,
    '/api/v1.0/contracts/' || contract_id || '/' AS path,
    CAST(json_object('text_field2', ab_subscription) AS VARCHAR) AS body
FROM {{numbered_contracts}} JOIN {{newest_pending}} ON ab_reference = customer_number
WHERE is_usage
