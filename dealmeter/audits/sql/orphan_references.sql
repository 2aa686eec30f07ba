WITH checked (link, id, is_found) AS (
    SELECT 'opportunity.account_id', account_id,
        account_id IN (SELECT account_id FROM crm_account) FROM opportunity
    UNION ALL SELECT 'billing_ledger.ab_reference', ab_reference,
        ab_reference IN (SELECT account_id FROM crm_account) FROM billing_ledger
    UNION ALL SELECT 'opportunity.opportunity_lines', line.product_id,
        line.product_id IN (SELECT product_id FROM crm_product)
        FROM (SELECT unnest(opportunity_lines) AS line FROM opportunity)
    UNION ALL SELECT 'order_item.product_id', product_id,
        product_id IN (SELECT product_id FROM crm_product) FROM order_item
    UNION ALL SELECT 'sales_order.quote_id', quote_id,
        quote_id IN (SELECT quote_id FROM opportunity) FROM sales_order
    UNION ALL SELECT 'order_item.order_id', order_id,
        order_id IN (SELECT order_id FROM sales_order) FROM order_item
    UNION ALL SELECT 'consumption_rate.schedule_id', schedule_id,
        schedule_id IN (SELECT schedule_id FROM {{listed_schedules}}) FROM consumption_rate
    UNION ALL SELECT 'core_contract.customer_id', CAST(customer_id AS VARCHAR),
        customer_id IN (SELECT customer_id FROM core_customer) FROM core_contract
    UNION ALL SELECT 'core_customer.customer_number', customer_number,
        customer_number IN (SELECT account_id FROM crm_account) FROM core_customer
), links (link) AS (
    VALUES ('opportunity.account_id'), ('billing_ledger.ab_reference'),
        ('opportunity.opportunity_lines'), ('order_item.product_id'), ('sales_order.quote_id'),
        ('order_item.order_id'), ('consumption_rate.schedule_id'), ('core_contract.customer_id'),
        ('core_customer.customer_number')
)
SELECT l.link, count(c.link) AS n_references,
    count(c.link) FILTER (coalesce(id, '') = '') AS n_blank,
    count(c.link) FILTER (id <> '' AND is_found IS NOT TRUE) AS n_dangling
FROM links l LEFT JOIN checked c ON c.link = l.link
GROUP BY l.link
