SELECT opportunity_id, account_id, product_name, component_id, row_number() OVER ladder AS tier_no,
    lower_bound AS starting_quantity, lead(lower_bound) OVER ladder - 1 AS ending_quantity,
    unit_price
FROM {{priced_rates}} JOIN component_map USING (product_name)
WHERE opportunity_id IN (
    SELECT opportunity_id FROM {{deal_readiness}} WHERE is_won AND status <> 'skipped_no_sku'
)
WINDOW ladder AS (PARTITION BY opportunity_id, product_name ORDER BY lower_bound, rate_id)
