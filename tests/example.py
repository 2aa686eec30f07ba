"""A small synthetic dataset whose expected results can be computed by hand.

O1 and O2 are closed-won opportunities for the new account A1. O3 is closed-won for A2, an existing
billing customer. O1's order has two mapped plans, an unmapped plan and a service. O2's order has
the same plan twice, which produces invalid price tiers. O4 has no usage-billed products, and O5 is
ready but still open.
"""

from __future__ import annotations

import json
from decimal import Decimal

from tests.support import timestamp_at, make_webhook

USAGE_LINES = [{"line_id": "L1", "product_id": "P1"}]
SERVICE_LINES = [{"line_id": "L2", "product_id": "P4"}]
WON = ("Closed Won", "New Logo")
OPEN = ("Proposal", "New Logo")


def make_response(message_id: int, kind: str, *records: dict) -> tuple:
    """Build an api_message row with the given records as its JSON payload."""
    payload = list(records) if kind == "billing" else {"records": records}
    return (message_id, kind, timestamp_at(message_id), json.dumps(payload))


EXAMPLE = {
    "opportunity_change": [
        (1, "O1", *OPEN, timestamp_at(1)),
        (2, "O3", *OPEN, timestamp_at(2)),
        (3, "O4", *OPEN, timestamp_at(3)),
        (4, "O1", *WON, timestamp_at(4)),
        (5, "O3", *WON, timestamp_at(5)),
        (6, "O4", *WON, timestamp_at(6)),
    ],
    "opportunity": [
        ("O1", "A1", *WON, "Q1", timestamp_at(4), USAGE_LINES),
        ("O2", "A1", *WON, "Q2", timestamp_at(4), USAGE_LINES),
        ("O3", "A2", *WON, "Q3", timestamp_at(5), USAGE_LINES),
        ("O4", "A2", *WON, "Q3", timestamp_at(6), SERVICE_LINES),
        ("O5", "A2", *OPEN, "Q3", None, USAGE_LINES),
    ],
    "crm_account": [
        ("A1", "Acme", None, "1 Main St", None, "", None, "CA"),
        ("A2", "Bolt", "ap@bolt.example"),
    ],
    "crm_product": [
        ("P1", "Plan 1", "X-CASH-1"),
        ("P2", "Plan 2", "STD-2"),
        ("P3", "Plan 3", "cash-3"),
        ("P4", "Setup", None),
    ],
    "component_map": [("Plan 1", "1001"), ("Plan 2", "1002")],
    "sales_order": [
        ("R1", "Q1", timestamp_at(10)),
        ("R2", "Q2", timestamp_at(10)),
        ("R3", "Q3", timestamp_at(10)),
    ],
    "order_item": [
        ("I1", "R1", "P1", ["S1"]),
        ("I2", "R1", "P2", ["S2"]),
        ("I3", "R1", "P3", ["S2"]),
        ("I4", "R1", "P4", None),
        ("I5", "R2", "P1", ["S1"]),
        ("I6", "R2", "P1", ["S2"]),
        ("I7", "R3", "P1", ["S2"]),
    ],
    "consumption_rate": [
        ("T1", "S1", "High", 501, Decimal("3.25")),
        ("T2", "S1", "Low", 1, Decimal("5")),
        ("T3", "S1", "Middle", 101, Decimal("4")),
        ("T4", "S2", "Flat", 1, Decimal("9.99")),
    ],
    "api_message": [
        make_webhook(1, "O1", 5),
        make_webhook(2, "O1", 50),
        make_webhook(3, "O5", 60),
        make_webhook(4, "O4", 70),
        make_webhook(5, "O9", 80),
        (6, "webhook", timestamp_at(90), '{"body": "cut sh'),
        make_response(7, "quote", {"Id": "Q1", "SBQQ__PrimaryContact__c": "C1"}),
        make_response(8, "contact", {"Id": "C1", "Email": "pat@acme.example"}),
        make_response(9, "billing", {"customer": {"id": 7, "reference": "A2"}}),
    ],
    "billing_ledger": [
        ("9", "A1", "FALSE", timestamp_at(-100)),
        ("10", "A1", "false", timestamp_at(-100)),
        ("8", "A1", None, timestamp_at(-200)),
        ("20", "A2", "FALSE", timestamp_at(-100)),
        ("30", "A3", "FALSE", timestamp_at(-100)),
    ],
    "core_customer": [(1, "A1"), (2, "A2")],
    "core_contract": [
        (10, 1, 1, "Cash Metered", "old", timestamp_at(0)),
        (11, 1, 2, "Legacy CASH", None, timestamp_at(100)),
        (12, 1, 3, "Services", None, timestamp_at(200)),
        (20, 2, 1, "Cash Metered", "20", timestamp_at(300)),
    ],
}
