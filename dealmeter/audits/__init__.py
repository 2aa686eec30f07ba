"""Read-only audits for missing, duplicate and incorrectly linked records in the integration."""

from dealmeter.audits.accounts import (
    account_lookup,
    account_system_coverage,
    billing_profile_drift,
    duplicate_account_groups,
)
from dealmeter.audits.feeds import (
    missed_webhooks,
    order_wait_misses,
    response_quality_daily,
    reversed_wins,
)
from dealmeter.audits.ladders import (
    component_collisions,
    ladder_defects,
    shared_ladders,
    stale_price_points,
    unmapped_products,
    volume_charge_preview,
)
from dealmeter.audits.ledger import (
    contract_link_audit,
    near_miss_references,
    nearest_subscription,
    pending_backlog,
    stranded_subscriptions,
)
from dealmeter.audits.links import orphan_references
from dealmeter.audits.orders import (
    fetch_cap_losses,
    ignored_order_changes,
    sold_versus_ordered,
    unbilled_order_items,
)
from dealmeter.audits.subscriptions import (
    subscription_origins,
    surplus_subscriptions,
    unearned_webhooks,
)

__all__ = [
    "account_lookup",
    "account_system_coverage",
    "billing_profile_drift",
    "component_collisions",
    "contract_link_audit",
    "duplicate_account_groups",
    "fetch_cap_losses",
    "ignored_order_changes",
    "ladder_defects",
    "missed_webhooks",
    "near_miss_references",
    "nearest_subscription",
    "order_wait_misses",
    "orphan_references",
    "pending_backlog",
    "response_quality_daily",
    "reversed_wins",
    "shared_ladders",
    "sold_versus_ordered",
    "stale_price_points",
    "stranded_subscriptions",
    "subscription_origins",
    "surplus_subscriptions",
    "unbilled_order_items",
    "unearned_webhooks",
    "unmapped_products",
    "volume_charge_preview",
]
