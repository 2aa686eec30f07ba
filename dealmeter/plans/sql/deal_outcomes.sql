-- How provisioning would end for each deal if it were asked for.
WITH accepted_ladders AS (
    SELECT opportunity_id, 'price_point:' || opportunity_id || ':' || product_name AS request_key
    FROM {{priced_rates}} JOIN component_map USING (product_name)
    WHERE CAST('0x' || left(md5(request_key), 15) AS BIGINT) % 20 <> 0
    GROUP BY opportunity_id, product_name
    HAVING count(DISTINCT lower_bound) = count(*)
), replies AS (
    SELECT d.*, m.is_new,
        m.is_new AND CAST('0x' || left(md5('customer:' || account_id), 15) AS BIGINT) % 20 = 0
            AS is_blocked,
        CAST('0x' || left(md5('subscription:' || opportunity_id), 15) AS BIGINT) AS reply,
        (SELECT count(*) FROM accepted_ladders l WHERE l.opportunity_id = d.opportunity_id) AS n
    FROM {{deal_readiness}} d LEFT JOIN {{match_customers}} m USING (account_id)
)
SELECT opportunity_id, account_id, is_won, status = 'ready' AS is_ready, is_new AS new_customer,
    CASE WHEN status <> 'ready' THEN status WHEN is_blocked THEN 'customer_failed'
        WHEN reply % 20 = 0 THEN 'subscription_failed' ELSE 'success' END AS outcome,
    if(is_blocked, 0, n) AS n_components,
    CASE WHEN outcome = 'success' THEN CAST(reply AS VARCHAR) END AS ab_subscription
FROM replies
