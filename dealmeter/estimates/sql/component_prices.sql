-- Every price of each billing component.
SELECT component_id, list(unit_price) AS prices
FROM {{priced_rates}} JOIN component_map USING (product_name)
GROUP BY component_id
