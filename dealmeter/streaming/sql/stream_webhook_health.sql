SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(*) AS n_webhooks,
    count(*) FILTER (w.opportunity_id IS NULL) AS n_bad,
    count(*) FILTER (w.opportunity_id IS NOT NULL AND o.opportunity_id IS NULL) AS n_unknown
FROM {{decode_webhooks}} w LEFT JOIN opportunity o ON o.opportunity_id = w.opportunity_id
GROUP BY hour_start
