SELECT w.opportunity_id, change_seq, message_id,
    (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS delay_seconds,
    CASE WHEN message_id IS NULL THEN 'missing' WHEN delay_seconds <= 60 THEN 'prompt'
        ELSE 'delayed' END AS delivery
FROM {{won_transitions}} w
LEFT JOIN {{decode_webhooks}} h ON h.opportunity_id = w.opportunity_id AND received_at >= changed_at
QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY received_at, message_id) = 1
