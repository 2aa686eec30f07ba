SELECT opportunity_id, order_item_id, rate_id, account_id, account_name, product_name, rate_name,
    lower_bound, unit_price
FROM {{flatten_rate_cards}}
WHERE account_name IS NOT NULL AND product_name IS NOT NULL AND rate_name IS NOT NULL
    AND lower_bound IS NOT NULL AND unit_price IS NOT NULL
