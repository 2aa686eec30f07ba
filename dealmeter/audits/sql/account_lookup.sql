WITH chosen AS (
    SELECT account_id FROM opportunity WHERE account_id IS NOT NULL
    GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1
), deals AS (
    SELECT * FROM opportunity JOIN chosen USING (account_id)
), placed AS (
    SELECT order_id, opportunity_id FROM sales_order JOIN deals USING (quote_id)
), payers AS (
    SELECT * FROM core_customer JOIN chosen ON account_id = customer_number
)
SELECT 'opportunity' AS record_type, opportunity_id AS record_id, account_id AS parent_id FROM deals
UNION SELECT 'order', order_id, opportunity_id FROM placed
UNION SELECT 'order_item', order_item_id, order_id FROM order_item JOIN placed USING (order_id)
UNION SELECT 'subscription', ab_subscription, account_id
    FROM billing_ledger JOIN chosen ON account_id = ab_reference
UNION SELECT 'customer', CAST(customer_id AS VARCHAR), account_id FROM payers
UNION SELECT 'contract', CAST(contract_id AS VARCHAR), CAST(customer_id AS VARCHAR)
    FROM core_contract JOIN payers USING (customer_id)
