WITH checked AS (
    SELECT *, CASE
        WHEN schedule_id NOT IN (SELECT schedule_id FROM {{listed_schedules}}) THEN 'orphan'
        WHEN rate_name IS NULL THEN 'no_name'
        WHEN lower_bound IS NULL THEN 'no_bound'
        WHEN unit_price IS NULL THEN 'no_price'
        WHEN lower_bound < 0 OR unit_price < 0 THEN 'negative' END AS flaw
    FROM consumption_rate
)
SELECT rate_id, schedule_id, CASE WHEN flaw IS NOT NULL THEN flaw
    WHEN row_number() OVER (PARTITION BY schedule_id, lower_bound, flaw ORDER BY rate_id) > 1
    THEN 'repeated_bound' ELSE 'ok' END AS verdict
FROM checked
