"""Sketches stay within their error bounds, and models generalize to held-out rows."""

from __future__ import annotations

import hashlib
import math
import statistics
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealmeter import estimates, plans
from dealmeter.estimates.customer_search import search_customers
from dealmeter.rules import ProfileDefaults
from dealmeter.sources.tables import Tables
from tests.example import make_response
from tests.support import get_sql_definition_rows, physical_plan, rows


@pytest.fixture
def large(data_dir):
    return data_dir / "sf0.1"


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(
    values: list, quantiles: list, probabilities: list[float], tolerance: float
) -> None:
    values = sorted(values)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) / len(values) <= probability + tolerance
        assert bisect_right(values, estimate) / len(values) >= probability - tolerance


def test_order_delays(spark, source):
    delays = sorted(get_sql_definition_rows(source, "order_delays"))

    actual = rows(estimates.approx_order_delay(spark, source))

    for row, (month, values) in zip(actual, delays, strict=True):
        assert row[:3] == (month, len(values), sum(value > 30 for value in values))
        assert_quantiles(values, row[3:], [0.5, 0.9, 0.99], 0.005)


def test_price_bands(spark, source):
    prices = sorted(get_sql_definition_rows(source, "component_prices"))

    actual = rows(estimates.approx_price_bands(spark, source))

    for row, (component, values) in zip(actual, prices, strict=True):
        assert (*row[:3], row[-1]) == (component, len(values), min(values), max(values))
        assert_quantiles(values, row[3:-1], [0.05, 0.5, 0.95], 0.01)


def test_active_deals(spark, source):
    daily_deals = sorted(get_sql_definition_rows(source, "changed_deals"))

    actual = rows(estimates.approx_active_deals(spark, source))

    for row, (day, deals) in zip(actual, daily_deals, strict=True):
        trailing_deals = set().union(
            *(ids for other_day, ids in daily_deals if 0 <= (day - other_day).days < 30)
        )
        assert row[:2] == (day, len(deals))
        assert row[2:] == pytest.approx(
            (len(set(deals)), len(trailing_deals)), rel=0.05, abs=2
        )


def test_noisy_deals(spark, source):
    exact_counts = get_sql_definition_rows(source, "feed_counts")

    actual = rows(estimates.approx_noisy_deals(spark, source))

    for feed in ("changes", "webhooks"):
        counts = {deal: count for name, deal, count in exact_counts if name == feed}
        total = sum(counts.values())
        heavy_hitters = {deal: rest for name, deal, *rest in actual if name == feed}
        assert {deal for deal, count in counts.items() if count >= 0.01 * total} <= set(
            heavy_hitters
        )
        for deal, (estimate, n_rows) in heavy_hitters.items():
            assert n_rows == total
            assert abs(estimate - counts[deal]) <= 0.005 * total <= counts[deal]


def test_noisy_deal_thresholds_hold_at_high_cardinality(spark, empty):
    deal_id_expr = "CASE WHEN id % 100 = 0 THEN 'loud' WHEN id % 202 = 1 THEN 'quiet' ELSE string(id) END"
    changes = spark.range(0, 400_000, 1, 7).selectExpr(
        f"{deal_id_expr} AS opportunity_id"
    )
    tables = Tables(spark, empty)
    source = {
        "opportunity_change": tables.opportunity_change.unionByName(changes, True),
        "api_message": tables.api_message,
    }

    assert rows(estimates.approx_noisy_deals(spark, source), "opportunity_id") == [
        ("loud",)
    ]


def md5_starts_with(text: str, hex_digits: str) -> bool:
    return hashlib.md5(text.encode()).hexdigest()[0] in hex_digits


def split_rates(source) -> tuple[list[Decimal], list[tuple]]:
    """Return the training prices and the rates excluded from the training set."""
    rates = sorted(
        get_sql_definition_rows(source, "product_rates"), key=lambda row: row[1]
    )
    training = {
        row for row in rates if (row[4] or 0) > 0 and not md5_starts_with(row[0], "012")
    }
    return [row[4] for row in training], [
        row[1:] for row in rates if row not in training
    ]


def test_win_scores_rank_held_out_deals(spark, typical):
    scored = rows(estimates.learned_win_scores(spark, typical), "label", "win_score")
    won_scores, lost_scores = (
        [score for label, score in scored if label == target] for target in (1, 0)
    )

    u_statistic = (
        sum(
            bisect_left(lost_scores, score) + bisect_right(lost_scores, score)
            for score in won_scores
        )
        / 2
    )

    assert u_statistic / len(won_scores) / len(lost_scores) > 0.7


def test_scores_every_deal_outside_training_set(spark, awkward):
    labels = dict(get_sql_definition_rows(awkward, "deal_labels"))

    scored = rows(estimates.learned_win_scores(spark, awkward))

    assert {deal: label for deal, label, _ in scored} == {
        deal: label
        for deal, label in labels.items()
        if label is None or md5_starts_with(deal, "0123")
    }
    assert all(0 <= score <= 1 for *_, score in scored)


def test_win_scores_are_null_without_lost_deals_in_training_set(spark, example):
    assert set(rows(estimates.learned_win_scores(spark, example), "win_score")) == {
        (None,)
    }


def test_returns_best_match_per_account(spark, make_source):
    # Each case: the account's name, email and zip, then the customer's reference, name, email and zip.
    cases = {
        "reference": ("A", None, None, "reference", "B", None, None),
        "short_reference-id": (None, None, None, " short_reference", None, None, None),
        "looseReference": (None, None, None, "LOOSEREFERENCE-old", None, None, None),
        "name_and_email": (
            "Oak, Inc.",
            "a@oak.example",
            None,
            None,
            "OAK",
            " A@oak.example",
            None,
        ),
        "email": ("Elm", "a@elm.example", None, "", "Other", "a@elm.example", None),
        "name_and_zip": ("Ash Co-op", None, "111-22", None, "Ash Ltd", None, "111"),
        "first_word_and_domain": (
            "Fir A",
            "a@f.example",
            None,
            None,
            "Fir B",
            "b@f.example",
            "",
        ),
        "similar_name_and_zip": (
            "Chestnut",
            None,
            "222",
            None,
            "Chetsnut",
            None,
            "222",
        ),
        "first_word_and_zip": ("Yew Foods", None, "333", None, "Yew Care", None, "333"),
        "name": ("松 Works", None, "55555", None, "松 works", None, "55555"),
        "placeholders": (
            "Ltd",
            "noemail@example.com",
            "",
            None,
            "Ltd",
            "noemail@example.com",
            "",
        ),
    }
    customer_fields = ("reference", "organization", "email", "zip")
    customers = [
        {"customer": {"id": customer_id, **dict(zip(customer_fields, case[3:]))}}
        for customer_id, case in enumerate(cases.values())
    ]
    duplicate_customer = {"customer": {"id": 99, "reference": "reference"}}
    source = make_source(
        crm_account=[
            (key, name, email, None, None, None, zip_code)
            for key, (name, email, zip_code, *_) in cases.items()
        ],
        api_message=[make_response(1, "billing", *customers, duplicate_customer)],
    )

    matches = {
        key: rest for key, *rest in rows(estimates.fuzzy_customer_search(spark, source))
    }

    assert matches.pop("reference") == [0, "reference", 2, False]
    assert matches.pop("short_reference-id") == [1, "short_reference", 1, True]
    assert matches.pop("looseReference") == [2, "loose_reference", 1, True]
    assert matches.pop("name") == [9, "name", 1, False]
    assert matches.pop("placeholders") == [None, None, 0, False]
    assert matches == {
        key: [list(cases).index(key), key, 1, True] for key in list(cases)[3:-2]
    }


def test_fuzzy_search_never_overrides_exact_reference_match(spark, awkward):
    exact_matches = plans.match_customers(spark, awkward)
    fuzzy_matches = estimates.fuzzy_customer_search(spark, awkward)

    reference_matches = fuzzy_matches.where("match_rule = 'reference'").drop(
        "match_rule", "likely_double"
    )
    assert rows(reference_matches) == rows(
        exact_matches.where("NOT is_new").drop("is_new")
    )
    assert fuzzy_matches.count() == exact_matches.count()
    assert "SortMergeJoin [rank" in physical_plan(fuzzy_matches)


def test_fuzzy_search_matches_customers_with_masked_references(spark, typical):
    accounts = Tables(spark, typical).crm_account
    customers = plans.scan_billing_customers(spark, typical)
    account_by_customer = dict(rows(customers, "billing_customer_id", "reference"))
    masked_customers = customers.withColumn("reference", F.lit(None).cast("string"))

    matches = rows(search_customers(accounts, masked_customers, ProfileDefaults()))

    linked_accounts = set(account_by_customer.values())
    is_correct = [
        account_by_customer.get(row[1]) == row[0]
        for row in matches
        if row[0] in linked_accounts
    ]
    assert statistics.fmean(is_correct) > 0.93
