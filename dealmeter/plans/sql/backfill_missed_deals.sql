SELECT opportunity_id, d.account_id, won_at, outcome AS status, ab_subscription
FROM {{deal_outcomes}} d
JOIN opportunity USING (opportunity_id)
ANTI JOIN {{decode_webhooks}} USING (opportunity_id)
WHERE is_won
