SELECT opportunity_id, product_name, component_id, n_tiers, count(*) OVER alike AS n_ladders,
    count(DISTINCT account_id) OVER alike AS n_accounts
FROM {{price_points}} JOIN opportunity USING (opportunity_id)
WHERE is_valid
WINDOW alike AS (PARTITION BY component_id, prices)
QUALIFY n_ladders > 1 AND row_number() OVER (alike ORDER BY opportunity_id, product_name) = 1
