"""Schemas of the input tables.

The CRM account id is the join key across systems: it is the billing customer's ``reference``, the
ledger's ``ab_reference`` and the finance customer's ``customer_number``.
"""

SCHEMAS = {
    # The CRM's change feed. change_seq defines the order; rows that share one are duplicates.
    "opportunity_change": (
        "change_seq bigint, opportunity_id string, stage_name string, opp_type string, "
        "changed_at timestamp"
    ),
    # One row per sales deal, with its product line items.
    "opportunity": (
        "opportunity_id string, account_id string, stage_name string, opp_type string, "
        "quote_id string, won_at timestamp, "
        "opportunity_lines array<struct<line_id: string, product_id: string>>"
    ),
    "crm_account": (
        "account_id string, account_name string, email string, street string, city string, "
        "state string, zip string, country string, phone string"
    ),
    "crm_product": "product_id string, product_name string, product_code string",
    # Configuration: maps each product name to the billing component that it is priced on.
    "component_map": "product_name string, component_id string",
    "sales_order": "order_id string, quote_id string, created_at timestamp",
    "order_item": (
        "order_item_id string, order_id string, product_id string, schedule_ids array<string>"
    ),
    # The price tiers of each schedule. A tier has a lower quantity bound but no upper bound.
    "consumption_rate": (
        "rate_id string, schedule_id string, rate_name string, lower_bound bigint, "
        "unit_price decimal(18,6)"
    ),
    # Raw JSON as it was received. Rows that share a message_id are duplicates.
    "api_message": "message_id bigint, kind string, received_at timestamp, payload string",
    # Raw responses to CRM queries. Rows that share a response_id are duplicates.
    "crm_response": "response_id bigint, entity string, received_at timestamp, payload string",
    # The work queue of created subscriptions. It has no primary key.
    "billing_ledger": (
        "ab_subscription string, ab_reference string, ab_contract_assoc_complete string, "
        "recorded_at timestamp"
    ),
    "core_customer": "customer_id bigint, customer_number string",
    # text_field_2 is the free-text field that the subscription id is written to.
    "core_contract": (
        "contract_id bigint, customer_id bigint, register_id bigint, register_name string, "
        "text_field_2 string, created_at timestamp"
    ),
}
