WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY created_at, order_id) AS place,
        count(*) OVER (PARTITION BY quote_id) AS n_orders
    FROM sales_order
    WHERE quote_id IS NOT NULL
), prices AS (
    SELECT quote_id, product_id, lower_bound, min(unit_price) FILTER (place = 1) AS first_price,
        min(unit_price) FILTER (place = n_orders) AS last_price
    FROM ranked JOIN {{listed_schedules}} USING (order_id) JOIN consumption_rate USING (schedule_id)
    WHERE n_orders > 1 AND product_id IS NOT NULL AND rate_name IS NOT NULL
        AND lower_bound IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN first_price IS NULL THEN 'added' WHEN last_price IS NULL THEN 'removed'
    ELSE 'repriced' END AS change_kind
FROM prices
WHERE first_price IS DISTINCT FROM last_price
