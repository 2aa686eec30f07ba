SELECT opportunity_id, account_id, new_customer, outcome AS status, n_components, ab_subscription
FROM {{deal_outcomes}}
WHERE is_won AND is_ready
