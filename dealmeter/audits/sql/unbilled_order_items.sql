WITH judged AS (
    SELECT d.opportunity_id, i.order_item_id, i.order_id, i.product_id, CASE
        WHEN i.order_id NOT IN (SELECT order_id FROM {{first_orders}}) THEN 'later_order'
        WHEN a.account_name IS NULL THEN 'no_account'
        WHEN p.product_name IS NULL THEN 'no_product'
        WHEN i.order_item_id NOT IN (SELECT order_item_id FROM {{listed_schedules}})
        THEN 'no_schedule'
        WHEN i.order_item_id NOT IN (SELECT order_item_id FROM {{priced_rates}}) THEN 'no_rates'
        WHEN p.product_name NOT IN (SELECT product_name FROM component_map) THEN 'unmapped'
        WHEN NOT l.is_valid THEN 'invalid_ladder' END AS reason
    FROM {{deal_readiness}} d
    JOIN opportunity o ON o.opportunity_id = d.opportunity_id
    JOIN sales_order s ON s.quote_id = o.quote_id
    JOIN order_item i ON i.order_id = s.order_id
    LEFT JOIN crm_account a ON a.account_id = d.account_id
    LEFT JOIN crm_product p ON p.product_id = i.product_id
    LEFT JOIN {{price_points}} l
        ON l.opportunity_id = d.opportunity_id AND l.product_name = p.product_name
    WHERE d.is_won AND d.status <> 'skipped_no_sku'
)
SELECT * FROM judged WHERE reason IS NOT NULL
