SELECT message_id, opportunity_id, o.quote_id, order_id, created_at
FROM {{decode_webhooks}}
JOIN opportunity o USING (opportunity_id)
LEFT JOIN sales_order s ON s.quote_id = o.quote_id
    AND epoch_us(created_at) - epoch_us(received_at) BETWEEN -86400000000 AND 30000000
WHERE o.quote_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY created_at, order_id) = 1
