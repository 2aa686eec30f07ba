WITH deals AS (
    SELECT * FROM opportunity JOIN {{first_orders}} USING (quote_id)
), entries AS (
    SELECT opportunity_id, line.product_id AS product_id, order_id, true AS is_sold
    FROM (SELECT *, unnest(opportunity_lines) AS line FROM deals)
    UNION ALL
    SELECT opportunity_id, product_id, order_id, false FROM deals JOIN order_item USING (order_id)
)
SELECT opportunity_id, product_id, order_id,
    count(*) FILTER (is_sold) AS n_sold, count(*) FILTER (NOT is_sold) AS n_ordered
FROM entries
WHERE product_id IS NOT NULL
GROUP BY ALL
HAVING n_sold <> n_ordered
