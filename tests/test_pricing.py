"""Tests for price tiers, price points and customer requests against hand-computed results."""

from __future__ import annotations

import json
from decimal import Decimal

from dealmeter import Rules, plans
from dealmeter.sources.tables import Tables
from tests.example import EXAMPLE
from tests.support import timestamp_at, physical_plan, rows

TIER_COLUMNS = (
    "product_name",
    "tier_no",
    "starting_quantity",
    "ending_quantity",
    "unit_price",
)


def test_tier_ends_before_next_tier_starts(spark, example):
    tiers_df = plans.price_tiers(spark, example)

    assert rows(tiers_df.where("opportunity_id = 'O1'"), *TIER_COLUMNS) == [
        ("Plan 1", 1, 1, 100, Decimal("5")),
        ("Plan 1", 2, 101, 500, Decimal("4")),
        ("Plan 1", 3, 501, None, Decimal("3.25")),
        ("Plan 2", 1, 1, None, Decimal("9.99")),
    ]
    assert rows(tiers_df.select("opportunity_id").distinct()) == [
        ("O1",),
        ("O2",),
        ("O3",),
    ]


def test_unnamed_rate_extends_previous_tier_and_amendments_are_ignored(
    spark, make_source
):
    tables = {
        **EXAMPLE,
        "consumption_rate": [
            *EXAMPLE["consumption_rate"][:2],
            ("T3", "S1", None, 101, Decimal(4)),
        ],
        "sales_order": [("R1", "Q1", timestamp_at(1)), ("R2", "Q1", timestamp_at(2))],
    }

    assert rows(plans.price_tiers(spark, make_source(**tables)), *TIER_COLUMNS) == [
        ("Plan 1", 1, 1, 500, Decimal("5")),
        ("Plan 1", 2, 501, None, Decimal("3.25")),
    ]


def test_price_points_are_in_wire_format(spark, example):
    price_points = {
        row.request_key: row for row in plans.price_points(spark, example).collect()
    }

    assert price_points["price_point:O1:Plan 1"].name == "Acme_370811"
    assert price_points["price_point:O1:Plan 2"].prices == (
        '[{"starting_quantity":"1","ending_quantity":null,"unit_price":"9.990000"}]'
    )
    assert [key for key, row in price_points.items() if not row.is_valid] == [
        "price_point:O2:Plan 1"
    ]
    invalid_tiers = json.loads(price_points["price_point:O2:Plan 1"].prices)
    assert [tier["ending_quantity"] for tier in invalid_tiers] == [
        "0",
        "100",
        "500",
        None,
    ]


def test_sku_token_is_configurable_and_case_sensitive(spark, example):
    assert rows(plans.sku_gate(spark, example).where("NOT qualifies")) == [
        ("O4", 0, False)
    ]
    lowercase_token_df = plans.sku_gate(spark, example, rules=Rules(sku_token="cash"))
    assert lowercase_token_df.where("qualifies").isEmpty()


def test_customer_requests_are_deduplicated_per_new_account(spark, example):
    (request,) = plans.customer_requests(spark, example).collect()

    assert request.asDict() == {
        "reference": "A1",
        "request_key": "customer:A1",
        "first_name": "Accounts",
        "last_name": "Payable",
        "email": "pat@acme.example",
        "organization": "Acme",
        "address": "1 Main St",
        "city": "NoTown",
        "state": "",
        "zip": "55555",
        "country": "US",
        "phone": "555-555-5555",
        "locale": "en-US",
    }


def test_priced_rates_pushes_down_filter_and_uses_only_inner_joins(spark, typical):
    plan = physical_plan(plans.priced_rates(spark, typical))

    assert "IsNotNull(rate_name)" in plan
    assert not any(
        token in plan for token in ("Outer", "LeftAnti", "Union", "opportunity_lines")
    )


def test_source_accepts_mapping_of_warehouse_dataframes(spark, example):
    tables = Tables(spark, example)
    warehouse_dfs = {
        name: tables.read(name).toDF(*map(str.upper, tables.read(name).columns))
        for name in ("opportunity", "crm_product")
    }

    assert rows(plans.sku_gate(spark, warehouse_dfs)) == rows(
        plans.sku_gate(spark, example)
    )
