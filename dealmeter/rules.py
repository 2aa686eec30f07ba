"""Business rules and constants used by the jobs."""

from __future__ import annotations

import json
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ProfileDefaults:
    """Default values for billing details that are null on the CRM account."""

    email: str = "noemail@example.com"
    street: str = "123 No St."
    city: str = "NoTown"
    state: str = "NS"
    zip: str = "55555"
    country: str = "US"
    phone: str = "555-555-5555"


@dataclass(frozen=True)
class CustomerConstants:
    """Fixed values set on every new billing customer, regardless of its account data."""

    first_name: str = "Accounts"
    last_name: str = "Payable"
    country: str = "US"
    locale: str = "en-US"


@dataclass(frozen=True)
class Rules:
    """Business rules that identify wins, usage-billed products and usage contracts.

    Attributes:
        won_stage: Stage of a won deal. Stages and types match case-insensitively, without trimming.
        lost_stage: Stage of a lost deal.
        new_customer_type: Deal type that is provisioned when won.
        sku_token: Case-sensitive substring of a product code that indicates usage billing.
        register_token: Case-insensitive substring of a register name indicating usage contracts.
        product_handle: The billing product that every subscription is created on.
        order_wait_seconds: How long after a webhook the deal's order may still be created.
        order_lookback_seconds: How much older than a webhook a streamed order may be.
        prompt_webhook_seconds: Maximum expected delay between a win and its webhook.
        provisioning_seconds: Maximum expected delay between a webhook and its ledger row.
        burst_gap_seconds: Maximum gap between consecutive webhooks in the same burst.
        crm_row_limit: Maximum number of rows the CRM returns per query.
    """

    won_stage: str = "Closed Won"
    lost_stage: str = "Closed Lost"
    new_customer_type: str = "New Logo"
    sku_token: str = "CASH"
    register_token: str = "cash"
    product_handle: str = "monthly-usage"
    order_wait_seconds: int = 30
    order_lookback_seconds: int = 24 * 60 * 60
    prompt_webhook_seconds: int = 60
    provisioning_seconds: int = 15 * 60
    burst_gap_seconds: int = 10 * 60
    crm_row_limit: int = 200
    profile_defaults: ProfileDefaults = field(default_factory=ProfileDefaults)
    customer_constants: CustomerConstants = field(default_factory=CustomerConstants)

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object. Omitted fields use their defaults."""
        values = json.loads(text)
        return cls(
            profile_defaults=ProfileDefaults(**values.pop("profile_defaults", {})),
            customer_constants=CustomerConstants(
                **values.pop("customer_constants", {})
            ),
            **values,
        )


DEFAULT_RULES = Rules()
