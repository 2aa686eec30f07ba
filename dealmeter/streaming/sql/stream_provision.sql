SELECT DISTINCT opportunity_id, ab_reference, ab_subscription,
    'FALSE' AS ab_contract_assoc_complete, n_components
FROM {{provision_webhooks}}
WHERE status = 'success'
