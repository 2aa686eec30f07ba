"""Hand-computed test cases for audits that take parameters or have no SQL definition."""

from __future__ import annotations

from decimal import Decimal

from dealmeter import Rules, audits
from dealmeter.audits import ladders
from tests.awkward import generate_edge_case_tables
from tests.example import EXAMPLE, make_response
from tests.support import get_sql_definition_rows, rows


def test_row_limit_truncates_rates_at_each_step(spark, example):
    losses = audits.fetch_cap_losses(spark, example, rules=Rules(crm_row_limit=2))

    assert rows(losses.where("opportunity_id < 'O4'")) == [
        ("O1", 4, 4, 2, "T2", True),
        ("O2", 2, 4, 2, "T2", True),
        ("O3", 1, 1, 1, "T4", False),
    ]


def test_volume_charge_prices_all_units_at_reached_tier(spark, example):
    preview = audits.volume_charge_preview(spark, example, quantities=[0, 100, 101])

    first_ladder = preview.where("opportunity_id = 'O1' AND product_name = 'Plan 1'")
    assert rows(first_ladder, "quantity", "tier_no", "charge") == [
        (0, None, None),
        (100, 1, Decimal(500)),
        (101, 2, Decimal(404)),
    ]


def test_looks_up_account_by_id(spark, example):
    assert rows(audits.account_lookup(spark, example, account_id="A3")) == [
        ("subscription", "30", "A3")
    ]


def test_nearest_name_is_independent_of_page_size(spark, awkward, monkeypatch):
    monkeypatch.setattr(ladders, "MAPPED_NAMES_PER_PAGE", 1)

    expected = sorted(get_sql_definition_rows(awkward, "unmapped_products"))
    assert rows(audits.unmapped_products(spark, awkward)) == expected


def test_empty_component_map_yields_no_suggestions(spark, make_source):
    unmapped = audits.unmapped_products(
        spark, make_source(**{**EXAMPLE, "component_map": []})
    )

    assert rows(unmapped)[0] == ("Plan 1", 5, 2, None, None, None)


def make_rate_record(
    rate_id: str, schedule_id: str, lower_bound: int | None, price: float
) -> dict:
    return {
        "Id": rate_id,
        "SBQQ__OrderItemConsumptionSchedule__c": schedule_id,
        "Name": "renamed",
        "SBQQ__LowerBound__c": lower_bound,
        "SBQQ__Price__c": price,
    }


def test_newer_rate_responses_make_price_points_stale(spark, make_source):
    response = make_response(
        1,
        "rate",
        make_rate_record("T4", "S2", None, 9.99),
        make_rate_record("T3", "S1", 101, 4),
    )
    source = make_source(**{**EXAMPLE, "api_message": [response]})

    assert rows(audits.stale_price_points(spark, source)) == [
        ("O1", "Plan 2", "removed", 1, 0),
        ("O2", "Plan 1", "repaired", 4, 3),
        ("O3", "Plan 1", "removed", 1, 0),
    ]


def test_stale_price_points_match_requests_changed_by_rate_refresh(
    spark, awkward, make_source
):
    refreshed_rates = get_sql_definition_rows(awkward, "refresh_rates")
    refreshed_source = make_source(
        **{**generate_edge_case_tables(seed=1), "consumption_rate": refreshed_rates}
    )
    before, after = (
        set(
            get_sql_definition_rows(
                source, "price_points", "opportunity_id", "product_name", "prices"
            )
        )
        for source in (awkward, refreshed_source)
    )
    changed_keys = {row[:2] for row in before ^ after}

    stale = audits.stale_price_points(spark, awkward)

    assert rows(stale, "opportunity_id", "product_name") == sorted(changed_keys) != []
