SELECT message_id, opportunity_id,
    if(opportunity_id IS NULL, 'bad_event', coalesce(outcome, 'no_opportunity')) AS status,
    CASE WHEN outcome = 'success' THEN account_id END AS ab_reference,
    ab_subscription,
    CASE WHEN outcome = 'success' THEN n_components END AS n_components
FROM {{decode_webhooks}} LEFT JOIN {{deal_outcomes}} USING (opportunity_id)
