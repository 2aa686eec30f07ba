WITH created AS (
    SELECT opportunity_id, component_id, CAST('0x' || left(md5(request_key), 15) AS BIGINT) AS id
    FROM {{price_points}}
    WHERE is_valid AND id % 20 <> 0
)
SELECT opportunity_id, 'subscription:' || opportunity_id AS request_key,
    'monthly-usage' AS product_handle, account_id AS customer_reference,
    '[' || coalesce(string_agg(
        json_object('component_id', component_id, 'enabled', true, 'price_point_id', id),
        ',' ORDER BY id
    ) FILTER (id IS NOT NULL), '') || ']' AS components,
    count(id) AS n_components
FROM {{deal_readiness}} LEFT JOIN created USING (opportunity_id)
WHERE is_won AND status = 'ready'
GROUP BY opportunity_id, account_id
