-- Each order item with each distinct schedule that it lists.
SELECT DISTINCT *
FROM (
    SELECT order_item_id, order_id, product_id, unnest(schedule_ids) AS schedule_id FROM order_item
)
WHERE schedule_id <> ''
