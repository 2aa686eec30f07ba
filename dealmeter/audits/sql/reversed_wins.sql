WITH wins AS (
    SELECT opportunity_id, count(*) AS n_wins FROM {{won_transitions}} GROUP BY opportunity_id
), held AS (
    SELECT ab_reference, count(DISTINCT ab_subscription) AS n FROM billing_ledger GROUP BY ALL
)
SELECT opportunity_id,
    CASE WHEN lower(s.stage_name) = 'closed lost' THEN 'lost'
        WHEN lower(s.stage_name) IS DISTINCT FROM 'closed won' THEN 'reopened'
        WHEN n_wins > 1 THEN 'won_again' END AS finding,
    n_wins, s.stage_name AS current_stage, account_id, coalesce(n, 0) AS n_subscriptions
FROM wins
JOIN {{stream_deal_state}} s USING (opportunity_id)
LEFT JOIN opportunity USING (opportunity_id)
LEFT JOIN held ON ab_reference = account_id
WHERE finding IS NOT NULL
