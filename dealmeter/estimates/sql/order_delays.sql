-- The seconds from each win to its first order, by month.
SELECT CAST(date_trunc('month', make_timestamp(epoch_us(won_at))) AS DATE) AS won_month,
    list((epoch_us(created_at) - epoch_us(won_at)) / 1e6) AS delays
FROM opportunity JOIN {{first_orders}} USING (quote_id)
WHERE won_at IS NOT NULL
GROUP BY won_month
