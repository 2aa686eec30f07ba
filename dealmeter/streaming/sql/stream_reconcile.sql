SELECT ab_subscription, ab_reference, ab_contract_assoc_complete, recorded_at
FROM {{reconcile_contracts}}
