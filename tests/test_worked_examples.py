"""Reports run on variations of the example dataset and checked against hand-computed rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from dealmeter import audits, plans
from tests.example import EXAMPLE, OPEN, USAGE_LINES, WON, make_response
from tests.support import timestamp_at, created_id, physical_plan, rows, make_webhook


@pytest.fixture
def report(spark, make_source):
    """Run a job on the example dataset with table overrides and collect the selected columns."""

    def run(job, columns: str = "", **overrides: list[tuple]) -> list[tuple]:
        return rows(
            job(spark, make_source(**{**EXAMPLE, **overrides})), *columns.split()
        )

    return run


def extend_example_tables(**tables: list[tuple]) -> dict[str, list[tuple]]:
    return {name: [*EXAMPLE[name], *extra_rows] for name, extra_rows in tables.items()}


def test_readiness_reports_first_failed_check(report):
    deals = [
        ("a", "A1", *WON, "Q1", None, USAGE_LINES),
        ("b", "A1", "closed won", "NEW LOGO"),
        ("c", "A1", "Closed Won ", "New Logo", None, None, USAGE_LINES),
        ("d", "A9", None, None, "Q9", None, USAGE_LINES),
        ("e", "A9", *OPEN, "Q1", None, USAGE_LINES),
        ("f", "A1", *WON, "Q3", None, USAGE_LINES),
    ]
    tied_empty_order = extend_example_tables(
        sales_order=[("R0", "Q3", timestamp_at(10))]
    )

    assert report(plans.deal_readiness, opportunity=deals, **tied_empty_order) == [
        ("a", "A1", True, "ready"),
        ("b", "A1", True, "skipped_no_sku"),
        ("c", "A1", False, "no_quote"),
        ("d", "A9", False, "no_order"),
        ("e", "A9", False, "no_priced_lines"),
        ("f", "A1", True, "no_priced_lines"),
    ]


def test_rate_card_keeps_items_and_schedules_without_rates(report):
    actual = report(
        plans.flatten_rate_cards,
        "order_item_id schedule_id rate_id product_name account_name",
        sales_order=[("R9", "Q1", timestamp_at(10)), ("R1", "Q1", timestamp_at(10))],
        order_item=[
            ("I1", "R1", "P1", ["S2", "S2", "", None]),
            ("I2", "R1", "P9", ["S9"]),
            ("I3", "R1", None, [""]),
            ("I4", "R9", "P1", ["S2"]),
        ],
    )

    assert actual == [
        ("I1", "S2", "T4", "Plan 1", "Acme"),
        ("I2", "S9", None, None, "Acme"),
        ("I3", None, None, None, "Acme"),
    ]


def test_rate_card_joins_lines_only_once(spark, example):
    assert (
        physical_plan(plans.flatten_rate_cards(spark, example)).count("FileScan") == 4
    )


def test_profile_falls_back_to_contact_then_placeholders(report):
    assert report(plans.customer_profiles, "opportunity_id email email_source state")[
        :3
    ] == [
        ("O1", "pat@acme.example", "contact", ""),
        ("O2", "noemail@example.com", "default", ""),
        ("O3", "ap@bolt.example", "account", "NS"),
    ]


def test_subscription_lists_accepted_price_points_sorted_by_id(
    spark, example, output, remote
):
    sender = remote.sender("price_point:O3")

    accepted_row, invalid_row, rejected_row = rows(
        plans.subscription_requests(spark, example, output, sender=sender)
    )

    expected_ids = sorted(
        created_id(f"price_point:O1:Plan {plan_number}") for plan_number in (1, 2)
    )
    assert [
        entry["price_point_id"] for entry in json.loads(accepted_row[4])
    ] == expected_ids
    assert invalid_row == ("O2", "subscription:O2", "monthly-usage", "A1", "[]", 0)
    assert rejected_row == ("O3", "subscription:O3", "monthly-usage", "A2", "[]", 0)


def test_funnel_counts_messages_and_deals(spark, example, output, remote):
    expected_counts = [
        ("all", 6, 4),
        ("bad_event", 1, 0),
        ("no_opportunity", 1, 1),
        ("skipped_no_sku", 1, 1),
        ("success", 3, 2),
    ]

    funnel_df = plans.provisioning_funnel(
        spark, example, output, sender=remote.sender()
    )

    assert rows(funnel_df) == [
        (month, *row, row[1] / 6)
        for month in ("2025-01", "all")
        for row in expected_counts
    ]


def test_response_quality_counts_each_message_once(report):
    full_page = make_response(1, "quote", *[{}] * 200)
    messages = [
        full_page,
        full_page,
        make_response(2, "quote"),
        (3, "quote", timestamp_at(), "{"),
        (4, "billing", timestamp_at(-1), "{}"),
    ]

    assert report(audits.response_quality_daily, api_message=messages) == [
        (dt.date(2024, 12, 31), "billing", 1, 0, 1, 0, 0, 0),
        (dt.date(2025, 1, 1), "quote", 3, 1, 1, 1, 1, 200),
    ]


def test_backlog_reports_pending_reason_per_account(report):
    overrides = extend_example_tables(
        billing_ledger=[
            ("40", "A4", "FALSE", timestamp_at(days=2)),
            ("50", "A5", "False", timestamp_at(days=1)),
        ],
        core_customer=[(4, "A4"), (5, "A5")],
        core_contract=[(50, 5, 3, "Services", None, timestamp_at())],
    )

    assert report(audits.pending_backlog, **overrides) == [
        ("A1", 2, timestamp_at(-100), 3, "ready"),
        ("A2", 1, timestamp_at(-100), 3, "ready"),
        ("A3", 1, timestamp_at(-100), 3, "no_customer"),
        ("A4", 1, timestamp_at(days=2), 0, "no_contract"),
        ("A5", 1, timestamp_at(days=1), 1, "other_register"),
    ]


def test_lexicographically_smaller_subscription_id_is_superseded_on_tie(report):
    overrides = extend_example_tables(
        billing_ledger=[("7", "A1", "TRUE", timestamp_at(-300))]
    )

    assert report(audits.stranded_subscriptions, **overrides) == [
        ("A1", "10", timestamp_at(-100), "superseded"),
        ("A1", "7", timestamp_at(-300), "completed_unlinked"),
        ("A1", "8", timestamp_at(-200), "bad_flag"),
    ]


def test_contracts_are_checked_against_ledger(report):
    overrides = extend_example_tables(
        core_contract=[(21, 2, 1, "cash", "9", timestamp_at(-101))]
    )

    assert report(audits.contract_link_audit, **overrides) == [
        (10, "A1", "old", "unknown"),
        (11, "A1", None, "blank"),
        (20, "A2", "20", "linked"),
        (21, "A2", "9", "other_account"),
    ]
    assert report(audits.nearest_subscription, **overrides) == [
        (10, "A1", "9", 100, False),
        (11, "A1", "9", 200, False),
        (20, "A2", "20", 400, True),
        (21, "A2", None, None, False),
    ]


def test_near_misses_detect_padding_case_and_short_ids(report):
    account_id = "Account00000001AAA"
    id_variants = [
        f" {account_id} ",
        account_id.lower(),
        account_id[:15],
        account_id[:15].lower(),
        " ",
    ]

    actual = report(
        audits.near_miss_references,
        "customer_id match_rule",
        billing_ledger=[("1", account_id, "false", timestamp_at())],
        core_customer=list(enumerate(id_variants)),
    )

    assert actual == [(0, "padding"), (1, "letter_case"), (2, "short_id")]


def test_coverage_compares_accounts_across_systems(report):
    assert report(audits.account_system_coverage) == [
        ("A1", True, 0, 3, 1, 3),
        ("A2", True, 1, 1, 1, 1),
        ("A3", False, 0, 1, 0, 0),
    ]


def test_blank_and_dangling_references_are_counted_separately(report):
    links = report(
        audits.orphan_references,
        **extend_example_tables(core_customer=[(3, ""), (4, "a1")]),
    )

    assert [n_references for _, n_references, *_ in links] == [
        5,
        4,
        4,
        4,
        5,
        5,
        7,
        7,
        3,
    ]
    assert [link for link in links if link[2:] != (0, 0)] == [
        ("billing_ledger.ab_reference", 5, 0, 1),
        ("core_customer.customer_number", 4, 1, 1),
    ]


def test_unbilled_items_report_first_applicable_reason(report):
    overrides = extend_example_tables(
        sales_order=[("R4", "Q1", timestamp_at(20))],
        order_item=[
            ("I8", "R4", "P1", ["S1"]),
            ("I9", "R1", "P9"),
            ("IA", "R1", "P1", ["S9"]),
        ],
    )
    overrides["crm_account"] = EXAMPLE["crm_account"][:1]

    assert report(audits.unbilled_order_items, "order_item_id reason", **overrides) == [
        ("I3", "unmapped"),
        ("I4", "no_schedule"),
        ("I5", "invalid_ladder"),
        ("I6", "invalid_ladder"),
        ("I7", "no_account"),
        ("I8", "later_order"),
        ("I9", "no_product"),
        ("IA", "no_rates"),
    ]


def test_reports_all_defects_in_single_price_ladder(report):
    tiers = [("T2", 5, 2), ("T1", 5, 1), ("T3", 9, 0)]

    actual = report(
        audits.ladder_defects,
        "defect first_tier_no",
        order_item=EXAMPLE["order_item"][:1],
        consumption_rate=[
            (rate_id, "S1", "x", lower_bound, Decimal(price))
            for rate_id, lower_bound, price in tiers
        ],
    )

    assert actual == [
        ("inverted", 1),
        ("late_start", 1),
        ("not_positive", 3),
        ("price_rise", 2),
    ]


@pytest.mark.parametrize(
    ("names", "same"), [(("Plan 1", "Plan 2"), False), (("Plan 2", "Plan 3"), True)]
)
def test_products_mapped_to_same_component_collide(report, names, same):
    actual = report(
        audits.component_collisions, component_map=[(name, "7") for name in names]
    )

    assert actual == [("O1", "7", 2, " | ".join(names), same)]


def test_detects_identical_price_ladders_across_products(report):
    actual = report(
        audits.shared_ladders, component_map=[("Plan 1", "7"), ("Plan 2", "7")]
    )

    assert actual == [("O1", "Plan 2", "7", 1, 2, 2)]


def test_sold_and_ordered_counts_are_compared(report):
    assert report(audits.sold_versus_ordered) == [
        *(("O1", product, "R1", 0, 1) for product in ("P2", "P3", "P4")),
        ("O2", "P1", "R2", 1, 2),
        ("O4", "P1", "R3", 0, 1),
        ("O4", "P4", "R3", 1, 0),
    ]


def test_reports_changes_between_first_and_last_order(report):
    overrides = extend_example_tables(
        order_item=[("I8", "R3", "P4", ["S2"]), ("I9", "R3", "P2", ["S2"])]
    )
    overrides["sales_order"] = [
        ("R1", "Q1", timestamp_at(10)),
        ("R2", "Q1", timestamp_at(20)),
        ("R3", "Q1", timestamp_at(20)),
    ]

    assert report(
        audits.ignored_order_changes, "product_id lower_bound change_kind", **overrides
    ) == [
        ("P1", 1, "repriced"),
        ("P1", 101, "removed"),
        ("P1", 501, "removed"),
        ("P3", 1, "removed"),
        ("P4", 1, "added"),
    ]


def test_wins_and_webhooks_are_matched_in_both_directions(report):
    overrides = extend_example_tables(api_message=[make_webhook(10, "O3", 4)])

    assert report(audits.missed_webhooks, **overrides) == [
        ("O1", 4, 1, 1, "prompt"),
        ("O3", 5, None, None, "missing"),
        ("O4", 6, 4, 64, "delayed"),
    ]
    assert report(audits.unearned_webhooks, **overrides) == [
        (3, "O5", timestamp_at(60), None, "never_won"),
        (10, "O3", timestamp_at(4), timestamp_at(5), "before_win"),
    ]


def test_order_wait_includes_thirty_second_boundary(report):
    overrides = extend_example_tables(api_message=[make_webhook(10, "O2")])
    overrides["sales_order"] = [
        ("R1", "Q1", timestamp_at(80)),
        ("R3", "Q3", timestamp_at(100)),
    ]

    assert report(audits.order_wait_misses, **overrides) == [
        ("O1", 2, timestamp_at(5), "R1", "found_on_repeat"),
        ("O2", 1, timestamp_at(0), None, "no_order"),
        ("O4", 1, timestamp_at(70), "R3", "in_time"),
        ("O5", 1, timestamp_at(60), "R3", "missed"),
    ]


def test_classifies_reversed_wins_as_lost_reopened_or_won_again(report):
    later_changes = [
        ("O1", "Closed Lost", None),
        ("O3", None, None),
        ("O4", *OPEN),
        ("O4", *WON),
    ]
    overrides = extend_example_tables(
        opportunity_change=[
            (seq, *change, timestamp_at())
            for seq, change in enumerate(later_changes, 7)
        ]
    )

    assert report(audits.reversed_wins, **overrides) == [
        ("O1", "lost", 1, "Closed Lost", "A1", 3),
        ("O3", "reopened", 1, None, "A2", 1),
        ("O4", "won_again", 2, "Closed Won", "A2", 1),
    ]


def test_drift_ignores_email_case_and_missing_crm_values(report):
    case_mismatch_customer = {
        "id": 7,
        "reference": "A2",
        "organization": "bolt",
        "email": "AP@BOLT.example",
    }
    billing_response = make_response(
        1,
        "billing",
        {"customer": case_mismatch_customer},
        {"customer": {"id": 8, "reference": "A2", "zip": "1"}},
    )

    assert report(audits.billing_profile_drift, api_message=[billing_response]) == [
        (7, "organization", "A2", "bolt", "Bolt"),
        (8, "email", "A2", None, "ap@bolt.example"),
        (8, "organization", "A2", None, "Bolt"),
    ]


def test_groups_accounts_transitively_by_email_and_phone_ignoring_placeholders(report):
    contact_details = {
        "a": (" X@y.example", "555-555-5555"),
        "b": ("x@y.example", "555-0101"),
        "c": ("noemail@example.com", "(555) 0101"),
        "d": ("noemail@example.com", "555-555-5555"),
    }
    accounts = [
        (account_id, "", email, *[None] * 5, phone)
        for account_id, (email, phone) in contact_details.items()
    ]

    actual = report(audits.duplicate_account_groups, crm_account=accounts)

    assert actual == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_subscriptions_are_attributed_only_to_ready_deals(report):
    ledger = [
        ("1", "A1", None, timestamp_at(90)),
        ("2", "A2", None, timestamp_at(2000)),
        ("3", "A2", None, timestamp_at(0)),
    ]

    assert report(audits.subscription_origins, billing_ledger=ledger) == [
        ("A1", "1", 2, "O1", 40, "likely"),
        ("A2", "2", 3, "O5", 1940, "doubtful"),
        ("A2", "3", None, None, None, "none"),
    ]


def test_single_subscription_is_not_reported_as_surplus(report):
    account_ids = ["A1"] * 2 + ["A2"] * 3 + ["A3"] * 2 + ["A4"]
    ledger = [
        (str(subscription_id), account_id, None, timestamp_at())
        for subscription_id, account_id in enumerate(account_ids)
    ]

    assert report(audits.surplus_subscriptions, billing_ledger=ledger * 2) == [
        ("A1", 2, 1, 2, "repeated_webhooks"),
        ("A2", 3, 2, 2, "unexplained"),
        ("A3", 2, 0, 0, "no_webhook_logged"),
    ]
