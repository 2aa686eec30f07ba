"""Random input tables that satisfy only the key and nullability constraints.

All data is synthetic, and much of it is deliberately malformed. Values come from small pools, so
ties, shared keys, hot keys and boundary timestamps are common.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from tests.support import timestamp_at

STAGES = ["Closed Won"] * 6 + [
    "closed won",
    "Closed Won ",
    "Closed Lost",
    "Proposal",
    "",
    None,
]
TYPES = ["New Logo"] * 8 + ["NEW LOGO", " New Logo", "Renewal", None]
TEXTS = [
    "Acme",
    'a "b", c\\',
    " pad ",
    "two\nlines",
    "cr\r\nlf\r",
    "日本 🌿",
    "#x",
    "\\N",
    "",
    None,
]
PRODUCT_NAMES = [
    "Meter",
    "Meter Lite",
    "meter",
    "Meter ",
    "Café ～",
    "Café 🌿",
    "a:b",
    "",
]
KINDS = ["webhook"] * 4 + ["quote", "contact", "rate", "billing", "Webhook"]
FLAGS = ["FALSE", "FALSE", "false", "true", "TRUE", " false", "0", "", None]
REGISTERS = ["Cash Metered", "legacy CASH", " cash ", "Cache", "", None]
BOUNDS = [1, 1, 0, 2, 100, 101, 1000, 1001, 10000, 10001, -5, 2**40, 2**63 - 1, None]
PRICES = [
    "4",
    "4",
    "0.25",
    "0.000001",
    "0",
    "-1.5",
    "999999999999.999999",
    "123456789012.345678",
]

# Offsets at and around the boundaries of wait windows, bursts, hours, days and quarters.
SECONDS = [
    0,
    -0.000001,
    30,
    30.000001,
    60,
    60.999999,
    61,
    600,
    1200.000001,
    3600,
    86400,
    -86400,
]
DAYS = [0, 0, 0, 1, 67, 68, 90, 181, -92, -366]

CRM_LINKS = {
    "AccountId": "crm_account",
    "OpportunityId": "opportunity",
    "Product2Id": "crm_product",
    "OrderId": "sales_order",
    "SBQQ__OrderItem__c": "order_item",
}
CRM_DATES = [
    "2025-03-01T12:00:00.000+0000",
    "2024-02-29T23:59:59.999-0330",
    "2025-02-30T12:00:00.000+0000",
    "2025-03-01",
    None,
]

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "<html>",
    '{"records": null}',
    '{"records": "[]"}',
    '{"records": {"Id": "q1"}}',
    '{"Records": [{"Id": "q1"}]}',
    '{"records": [{"Id": "q1"}]} trailing',
    '{"records": [{"Id": "q1"}], "done": tr',
    '[{"records": [{"Id": "q1"}]}]',
    "{'records': []}",
    '{"body": {"Opportunity_Id": "o1"}}',
    '{"body": 5}',
    '{"body": ""}',
    '{"body": "null"}',
    '{"body": "[{\\"Opportunity_Id\\": \\"o1\\"}]"}',
    '{"body": "{\\"Opportunity_Id\\": \\"o1\\"} x"}',
    '{"body": "{\\"Opportunity_Id\\": \\"o1\\"}"},{}',
    '{"body": "{\\"opportunity_id\\": \\"o1\\"}"}',
    '{"Body": "{\\"Opportunity_Id\\": \\"o1\\"}"}',
]


class _RandomDataGenerator(random.Random):
    def key(self, ids: list, *invalid_ids):
        """Sample ``ids`` with a one-third skew to the first; occasionally return an invalid ID."""
        if invalid_ids and self.random() < 0.12:
            return self.choice(invalid_ids)
        return ids[0] if self.random() < 1 / 3 else self.choice(ids)

    def instant(self) -> dt.datetime:
        return timestamp_at(self.choice(SECONDS), days=self.choice(DAYS))

    def few(self, factory, max_size: int = 3) -> list | None:
        if self.random() < 0.05:
            return None
        return [factory() for _ in range(self.choice([0, 1, 1, 1, 2, max_size]))]

    def with_copies(self, records: list) -> list:
        with_duplicates = records + self.choices(records, k=len(records) // 5)
        self.shuffle(with_duplicates)
        return with_duplicates


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    choice = rng.choice
    deals = [f"o{n}" for n in range(250)] + ["O1", "o1 ", 'o"\\', "o🌿", "o～", ""]
    accounts = [f"Account{n // 2:08d}{n % 2}AA" for n in range(60)] + [
        "Account00000099",
        "a",
        "",
    ]
    products = [f"p{n}" for n in range(14)]
    quotes = [f"q{n}" for n in range(70)] + [""]
    orders = [f"r{n}" for n in range(150)] + ["r🌿", "r～"]
    schedules = [f"s{n}" for n in range(90)]
    rates = [f"t{n}" for n in range(750)]
    customers = list(range(1, 90))
    subscriptions = [str(n) for n in range(1, 130)] + ["12 ", "12.0", 'x"', ""]

    def maybe_corrupt_id(account: str) -> str | None:
        return choice(
            [account] * 5 + [f" {account} ", account.lower(), account[:15], "  ", None]
        )

    def make_email() -> str | None:
        address = f"m{rng.randrange(45)}@example.com"
        return choice(
            [
                address,
                address,
                f" {address.upper()}",
                "NoEmail@example.com",
                "x",
                "",
                None,
            ]
        )

    def make_phone() -> str | None:
        number = f"{rng.randrange(45):04d}"
        return choice(
            [f"555-{number}", f"(555) {number}", number, "555.555.5555", None]
        )

    def make_line_item() -> dict | None:
        line_item = {"line_id": "l", "product_id": rng.key(products, None, "", "p?")}
        return choice([line_item] * 9 + [None])

    def make_price() -> Decimal | None:
        return choice([*map(Decimal, PRICES), None])

    def make_payload(kind: str) -> str | None:
        if rng.random() < 0.25:
            return choice(MALFORMED_PAYLOADS)
        if kind.lower() == "webhook":
            deal = rng.key(deals, "unknown", None, 5, ["o1"], True)
            return json.dumps(
                {"path": [1], "body": json.dumps({"x": 1, "Opportunity_Id": deal})}
            )
        records = rng.few(
            lambda: choice([make_record(kind)] * 12 + [None, 1, "x", [], {}]), 6
        )
        document = records if kind == "billing" else {"done": True, "records": records}
        return json.dumps(
            document, ensure_ascii=choice([True, False]), indent=choice([None, 1])
        )

    def make_record(kind: str) -> dict:
        contact = choice([f"c{rng.randrange(20)}"] * 6 + ["", None])
        if kind == "quote":
            return {"Id": choice([*quotes, None]), "SBQQ__PrimaryContact__c": contact}
        if kind == "contact":
            return {"Id": contact, choice(["Email"] * 5 + ["email"]): make_email()}
        if kind == "billing":
            details = {
                "organization": choice(TEXTS),
                "email": make_email(),
                "zip": choice(TEXTS),
            }
            customer_id = choice(
                [rng.randrange(45)] * 6 + [2**63 - 1, 2**63, 1.5, None]
            )
            return {
                "customer": {
                    "id": customer_id,
                    "reference": maybe_corrupt_id(choice(accounts)),
                    **details,
                }
            }
        return {
            "Id": choice(
                [
                    choice(rates[:40]),
                    choice(rates[:40]),
                    f"new{rng.randrange(20)}",
                    "",
                    None,
                ]
            ),
            "SBQQ__OrderItemConsumptionSchedule__c": rng.key(schedules, "", None),
            "Name": choice(TEXTS),
            "SBQQ__LowerBound__c": choice(
                [1, 101.0, -0.0, 1e16, 2**53 + 1, None, 1.5, "1", 1e19]
            ),
            "SBQQ__Price__c": choice(
                [4, 0.25, 0.1234565, -0.1234565, 1e-9, None, "4", True, 1e12]
            ),
        }

    record_ids = {
        "opportunity": deals[:30],
        "opportunity_line": [f"l{n}" for n in range(60)],
        "crm_account": accounts,
        "crm_product": products,
        "sales_order": orders[:30],
        "order_item": [f"i{n}" for n in range(30)],
        "consumption_schedule": schedules,
        "consumption_rate": rates[:60],
        "Opportunity": deals,
    }

    def make_crm_response(response_id: int) -> tuple:
        entity = choice([*record_ids])
        payload = json.dumps({"records": rng.few(lambda: make_crm_record(entity), 6)})
        return (
            response_id,
            entity,
            rng.instant(),
            choice([payload, payload, payload, choice(MALFORMED_PAYLOADS)]),
        )

    def make_crm_record(entity: str) -> dict:
        entity_by_field = {"Id": entity, **CRM_LINKS}
        keys = {
            field: rng.key(record_ids[target], None, "")
            for field, target in entity_by_field.items()
        }
        return {
            **make_record("rate"),
            **keys,
            "SBQQ__Quote__c": "q1",
            "CreatedDate": choice(CRM_DATES),
        }

    kinds = rng.choices(KINDS, k=1100)
    return {
        "opportunity_change": rng.with_copies(
            [
                (
                    7 * n - 99,
                    rng.key(deals, "gone"),
                    choice(STAGES[3:]),
                    choice(TYPES),
                    rng.instant(),
                )
                for n in range(1500)
            ]
        ),
        "opportunity": [
            (
                deal,
                rng.key(accounts, None, "nobody"),
                choice(STAGES),
                choice(TYPES),
                choice([*quotes, None, None, "q?"]),
                choice([rng.instant(), rng.instant(), None]),
                rng.few(make_line_item, 5),
            )
            for deal in deals
        ],
        "crm_account": [
            (
                account,
                choice(TEXTS),
                make_email(),
                *rng.choices(TEXTS, k=5),
                make_phone(),
            )
            for account in accounts
        ],
        "crm_product": [
            (
                product,
                [*PRODUCT_NAMES, None][n % 9],
                ["X-CASH", "CASH", "cash", None][n % 4],
            )
            for n, product in enumerate(products)
        ],
        "component_map": [
            ("Meter", "7"),
            ("Meter Lite", "7"),
            ("Café ～", "8"),
            ("a:b", "8"),
            ("", 'q"'),
            ("Unsold", "9"),
        ],
        "sales_order": [
            (order, rng.key(quotes, None, "q!"), rng.instant()) for order in orders
        ],
        "order_item": [
            (
                f"i{n}",
                rng.key(orders, "r?", ""),
                rng.key(products, None, "p?"),
                rng.few(lambda: choice([*schedules, *schedules, "s?", "", None])),
            )
            for n in range(750)
        ],
        "consumption_rate": [
            (
                rate,
                rng.key(schedules, "s!", ""),
                choice(TEXTS),
                choice(BOUNDS),
                make_price(),
            )
            for rate in rates
        ],
        "api_message": rng.with_copies(
            [
                (n, kind, rng.instant(), make_payload(kind))
                for n, kind in enumerate(kinds)
            ]
        ),
        "billing_ledger": rng.with_copies(
            [
                (
                    choice(subscriptions),
                    rng.key(accounts, "nobody"),
                    choice(FLAGS),
                    rng.instant(),
                )
                for _ in range(300)
            ]
        ),
        "core_customer": [
            (customer_id, maybe_corrupt_id(rng.key(accounts)))
            for customer_id in customers
        ],
        "core_contract": [
            (
                n - 5,
                rng.key(customers, None, 999),
                choice([1, None]),
                choice(REGISTERS),
                choice([choice(subscriptions), choice(subscriptions), choice(TEXTS)]),
                rng.instant(),
            )
            for n in range(300)
        ],
        "crm_response": rng.with_copies([make_crm_response(n) for n in range(500)]),
    }
