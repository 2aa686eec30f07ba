WITH stepped AS (
    SELECT *, lag(unit_price) OVER (PARTITION BY opportunity_id, product_name ORDER BY tier_no)
        AS price_before
    FROM {{price_tiers}}
), found AS (
    SELECT *, 'inverted' AS defect FROM stepped WHERE ending_quantity < starting_quantity
    UNION ALL SELECT *, 'late_start' FROM stepped WHERE tier_no = 1 AND starting_quantity > 1
    UNION ALL SELECT *, 'price_rise' FROM stepped WHERE unit_price > price_before
    UNION ALL SELECT *, 'not_positive' FROM stepped WHERE unit_price <= 0
)
SELECT opportunity_id, product_name, defect, count(*) AS n_tiers, min(tier_no) AS first_tier_no
FROM found
GROUP BY ALL
