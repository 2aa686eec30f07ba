WITH calls AS (
    SELECT opportunity_id, received_at, order_id,
        epoch_us(created_at) - epoch_us(received_at) <= 30000000 AS finds_order
    FROM {{decode_webhooks}}
    JOIN opportunity USING (opportunity_id)
    LEFT JOIN {{first_orders}} USING (quote_id)
    WHERE quote_id IS NOT NULL
)
SELECT opportunity_id, count(*) AS n_webhooks, min(received_at) AS first_received_at, order_id,
    CASE WHEN order_id IS NULL THEN 'no_order'
        WHEN arg_min(finds_order, received_at) THEN 'in_time'
        WHEN bool_or(finds_order) THEN 'found_on_repeat' ELSE 'missed' END AS verdict
FROM calls
GROUP BY opportunity_id, order_id
