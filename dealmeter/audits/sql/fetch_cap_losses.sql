WITH items AS (
    SELECT * FROM order_item
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) <= 200
), schedules AS (
    SELECT DISTINCT order_id, schedule_id
    FROM {{listed_schedules}} SEMI JOIN items USING (order_item_id)
    QUALIFY dense_rank() OVER (PARTITION BY order_id ORDER BY schedule_id) <= 200
), kept AS (
    SELECT order_id, rate_id FROM schedules JOIN consumption_rate USING (schedule_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rate_id) <= 200
), reachable AS (
    SELECT DISTINCT order_id, rate_id
    FROM {{listed_schedules}} JOIN consumption_rate USING (schedule_id)
), counted AS (
    SELECT opportunity_id,
        (SELECT count(*) FROM order_item i WHERE i.order_id = f.order_id) AS n_items,
        (SELECT count(*) FROM reachable r WHERE r.order_id = f.order_id) AS n_rates,
        (SELECT count(*) FROM kept k WHERE k.order_id = f.order_id) AS n_kept,
        (SELECT max(rate_id) FROM kept k WHERE k.order_id = f.order_id) AS last_rate_id
    FROM opportunity JOIN {{first_orders}} f USING (quote_id)
)
SELECT *, n_kept < n_rates AS truncated FROM counted
