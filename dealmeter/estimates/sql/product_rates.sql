-- The rates that have a bound, each with the least product that lists its schedule.
SELECT schedule_id, rate_id, min(product_id) AS product_id, lower_bound, unit_price
FROM consumption_rate JOIN {{listed_schedules}} USING (schedule_id)
WHERE lower_bound IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
