SELECT opportunity_id, product_name, page_no, (n_tiers + 199) // 200 AS n_pages,
    200 * page_no - 199 AS first_tier_no, least(200, n_tiers - first_tier_no + 1) AS n_page_tiers,
    component_id, request_key, name, pricing_scheme, use_site_exchange_rate,
    '[' || array_to_string(tiers[first_tier_no:200 * page_no], ',') || ']' AS prices,
    n_tiers, is_valid
FROM (
    SELECT * EXCLUDE (prices), json_extract(prices, '$[*]') AS tiers,
        unnest(generate_series(1, (n_tiers + 199) // 200)) AS page_no
    FROM {{price_points}}
)
