-- The deal of every row of the change feed, by day.
SELECT CAST(make_timestamp(epoch_us(changed_at)) AS DATE) AS changed_day,
    list(opportunity_id) AS deals
FROM opportunity_change
GROUP BY changed_day
