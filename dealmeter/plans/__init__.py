"""Batch jobs, and the tables that they are built from.

Every function takes a session and a ``source`` of input tables. Those that write also take an
``output`` folder, and are safe to rerun on it; without one they make a trial run.
"""

from dealmeter.plans.customers import (
    billing_customer_append,
    customer_profiles,
    customer_requests,
    match_customers,
)
from dealmeter.plans.cycle import (
    deal_to_contract_cycle,
    dispatch_requests,
    request_outbox,
)
from dealmeter.plans.messages import (
    decode_webhooks,
    scan_billing_customers,
    scan_crm_records,
)
from dealmeter.plans.pricing import (
    deal_readiness,
    flatten_rate_cards,
    price_point_pages,
    price_points,
    price_tiers,
    priced_rates,
    sku_gate,
)
from dealmeter.plans.provisioning import (
    backfill_missed_deals,
    provision_webhooks,
    provision_won_deals,
    provisioning_funnel,
    subscription_requests,
)
from dealmeter.plans.rates import refresh_rates, validate_rates
from dealmeter.plans.reconciliation import (
    completion_staging,
    contract_field_update,
    contract_patches,
    reconcile_confirmed,
    reconcile_contracts,
    retry_rejected_patches,
)
from dealmeter.plans.rereads import (
    load_crm_responses,
    provision_from_responses,
    revise_rejected_requests,
)
from dealmeter.plans.schedule import reconcile_scheduled_runs
from dealmeter.plans.warehouse import ledger_append, warehouse_export_reload
from dealmeter.plans.wins import (
    opportunity_upsert,
    publish_won_events,
    stage_history,
    won_transitions,
)

__all__ = [
    "backfill_missed_deals",
    "billing_customer_append",
    "completion_staging",
    "contract_field_update",
    "contract_patches",
    "customer_profiles",
    "customer_requests",
    "deal_readiness",
    "deal_to_contract_cycle",
    "decode_webhooks",
    "dispatch_requests",
    "flatten_rate_cards",
    "ledger_append",
    "load_crm_responses",
    "match_customers",
    "opportunity_upsert",
    "price_point_pages",
    "price_points",
    "price_tiers",
    "priced_rates",
    "provision_from_responses",
    "provision_webhooks",
    "provision_won_deals",
    "provisioning_funnel",
    "publish_won_events",
    "reconcile_confirmed",
    "reconcile_contracts",
    "reconcile_scheduled_runs",
    "refresh_rates",
    "request_outbox",
    "retry_rejected_patches",
    "revise_rejected_requests",
    "scan_billing_customers",
    "scan_crm_records",
    "sku_gate",
    "stage_history",
    "subscription_requests",
    "validate_rates",
    "warehouse_export_reload",
    "won_transitions",
]
