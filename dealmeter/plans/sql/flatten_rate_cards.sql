SELECT o.opportunity_id, f.order_id, i.order_item_id, s.schedule_id, r.rate_id, o.account_id,
    a.account_name, i.product_id, p.product_name, r.rate_name, r.lower_bound, r.unit_price
FROM opportunity o
JOIN {{first_orders}} f ON f.quote_id = o.quote_id
JOIN order_item i ON i.order_id = f.order_id
LEFT JOIN {{listed_schedules}} s ON s.order_item_id = i.order_item_id
LEFT JOIN consumption_rate r ON r.schedule_id = s.schedule_id
LEFT JOIN crm_account a ON a.account_id = o.account_id
LEFT JOIN crm_product p ON p.product_id = i.product_id
