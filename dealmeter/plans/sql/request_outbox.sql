WITH cleared AS (
    SELECT opportunity_id FROM {{provision_won_deals}} WHERE status <> 'customer_failed'
)
SELECT 'event' AS kind, request_key, opportunity_id AS target_id, body FROM {{publish_won_events}}
UNION ALL
SELECT 'customer', request_key, reference, CAST(to_json(struct_pack(
    reference, first_name, last_name, email, organization, address, city, state, zip, country,
    phone, locale
)) AS VARCHAR)
FROM {{customer_requests}}
UNION ALL
SELECT 'price_point', request_key, component_id, CAST(json_object(
    'name', name, 'pricing_scheme', pricing_scheme, 'prices', json(prices),
    'use_site_exchange_rate', use_site_exchange_rate
) AS VARCHAR)
FROM {{price_points}} JOIN cleared USING (opportunity_id)
WHERE is_valid
UNION ALL
SELECT 'subscription', request_key, customer_reference, CAST(json_object(
    'product_handle', product_handle, 'customer_reference', customer_reference,
    'components', json(components)
) AS VARCHAR)
FROM {{subscription_requests}} JOIN cleared USING (opportunity_id)
UNION ALL
SELECT 'contract_patch', request_key, CAST(contract_id AS VARCHAR), body FROM {{contract_patches}}
