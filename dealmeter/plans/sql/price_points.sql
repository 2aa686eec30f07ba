SELECT opportunity_id, product_name, component_id,
    'price_point:' || opportunity_id || ':' || product_name AS request_key,
    account_name || '_' || (
        45205 + CAST('0x' || left(md5(opportunity_id || ':' || product_name), 8) AS BIGINT) % 940274
    ) AS name,
    'volume' AS pricing_scheme, false AS use_site_exchange_rate,
    '[' || string_agg(json_object(
        'starting_quantity', CAST(starting_quantity AS VARCHAR),
        'ending_quantity', CAST(ending_quantity AS VARCHAR),
        'unit_price', CAST(unit_price AS VARCHAR)
    ), ',' ORDER BY tier_no) || ']' AS prices,
    count(*) AS n_tiers,
    count(*) FILTER (ending_quantity < starting_quantity) = 0 AS is_valid
FROM {{price_tiers}} JOIN crm_account USING (account_id)
GROUP BY opportunity_id, product_name, component_id, account_name
