WITH asked AS (
    SELECT opportunity_id, product_name, CAST(unnest([1, 100, 1000, 10000]) AS BIGINT) AS quantity
    FROM {{price_points}}
    WHERE is_valid
)
SELECT a.*, tier_no, unit_price, quantity * CAST(unit_price AS DECIMAL(38, 6)) AS charge
FROM asked a
LEFT JOIN {{price_tiers}} t ON t.opportunity_id = a.opportunity_id
    AND t.product_name = a.product_name
    AND quantity BETWEEN starting_quantity AND coalesce(ending_quantity, quantity)
