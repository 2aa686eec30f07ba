SELECT opportunity_id, account_id,
    coalesce(lower(stage_name) = 'closed won' AND lower(opp_type) = 'new logo', false) AS is_won,
    CASE WHEN NOT qualifies THEN 'skipped_no_sku'
        WHEN quote_id IS NULL THEN 'no_quote'
        WHEN quote_id NOT IN (SELECT quote_id FROM {{first_orders}}) THEN 'no_order'
        WHEN opportunity_id NOT IN (SELECT opportunity_id FROM {{priced_rates}})
        THEN 'no_priced_lines' ELSE 'ready' END AS status
FROM opportunity JOIN {{sku_gate}} USING (opportunity_id)
