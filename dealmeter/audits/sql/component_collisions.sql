SELECT opportunity_id, component_id, count(*) AS n_products,
    string_agg(product_name, ' | ' ORDER BY product_name) AS product_names,
    count(DISTINCT prices) = 1 AS same_prices
FROM {{price_points}}
GROUP BY opportunity_id, component_id
HAVING count(*) > 1
