-- The earliest order of each quote.
SELECT *
FROM sales_order
WHERE quote_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY created_at, order_id) = 1
