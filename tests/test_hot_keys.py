"""The generic relational operators return exact results and distribute hot keys across tasks."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealmeter import audits, plans
from dealmeter.relational import ordered
from dealmeter.relational.joins import (
    anti_join,
    one_to_many_join,
    lookup_join,
    mark_matches,
    semi_join,
)
from dealmeter.relational.keyed import first_per_key, last_per_key, limit_per_key
from dealmeter.relational.linkage import find_connected_components
from dealmeter.relational.ordered import (
    AsOfJoinSide,
    as_of_join,
    compute_window_measures,
)
from dealmeter.scratch import materialize
from tests.example import EXAMPLE
from tests.support import timestamp_at, physical_plan, rows, use_tiny_slices


def make_skewed_df(spark, n_rows: int):
    """Build a DataFrame with a unique ``id``, where a third of the rows have ``key`` -1."""
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id"
    )


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast disabled and a 20 KB skewed-partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return session


@pytest.mark.parametrize("max_cuts", [5, 50_000])
def test_sliced_windows_match_native_windows(spark, monkeypatch, max_cuts):
    use_tiny_slices(monkeypatch)
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    df = make_skewed_df(spark, 4_000).withColumn("rank", F.col("id") % 7)
    sparse_id = F.when(F.col("id") % 97 == 0, F.col("id"))
    measures = {
        "place": ordered.row_number(),
        "last_rare": ordered.previous_non_null(sparse_id),
        "next_id": ordered.next_value(F.col("id")),
    }
    window = Window.partitionBy("key").orderBy("rank", "id")
    expected = df.select(
        "*",
        F.row_number().over(window),
        F.last(sparse_id, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead("id").over(window),
    )

    assert rows(compute_window_measures(df, ["key"], ["rank", "id"], measures)) == rows(
        expected
    )


def test_query_planning_succeeds_with_max_slice_boundaries(spark, monkeypatch):
    use_tiny_slices(monkeypatch)
    df = spark.range(4 * ordered.MAX_CUTS).selectExpr("id < 0 AS key", "id")

    numbered = compute_window_measures(
        materialize(df), ["key"], ["id"], {"place": ordered.row_number()}
    )

    assert numbered.where("place = id + 1").count() == 4 * ordered.MAX_CUTS


def get_max_window_size(df, drop_copies: bool = False) -> int:
    window_size = ordered.WindowMeasure(
        within=F.row_number().over,
        summary=F.count,
        across=lambda size, window: F.max(size).over(window),
        combine=lambda row_number, _: row_number,
    )
    numbered = compute_window_measures(
        df, ["key"], ["id"], {"place": window_size}, drop_copies
    )
    return numbered.agg(F.max("place")).first()[0]


def test_hot_key_is_split_across_window_partitions(spark):
    assert (
        get_max_window_size(make_skewed_df(spark, 900_000)) < 4 * ordered.MIN_SLICE_ROWS
    )


def test_heavily_duplicated_rows_are_deduplicated_only_on_request(spark):
    duplicates = spark.range(300_000).selectExpr(
        "CAST(5 AS bigint) AS key", "CAST(5 AS bigint) AS id"
    )
    df = make_skewed_df(spark, 9_000).union(duplicates)

    assert get_max_window_size(df, drop_copies=True) == 3_000
    assert (
        compute_window_measures(
            df, ["key"], ["id"], {"place": ordered.row_number()}
        ).count()
        == 309_000
    )


def test_items_sharing_a_schedule_keep_their_tiers_at_scale(spark, make_source):
    items = [(f"I{i}", "R1", "P1", ["S2"]) for i in range(40_000)]
    items += [("J1", "R2", "P1", ["S1"]), ("J2", "R2", "P1", ["S1"])]
    source = make_source(**{**EXAMPLE, "order_item": items})

    tiers = plans.price_tiers(spark, source)

    tier_stats = tiers.groupBy("opportunity_id").agg(
        F.count_distinct("tier_no"), F.max("tier_no")
    )
    assert rows(tier_stats) == [("O1", 40_000, 40_000), ("O2", 6, 6)]
    assert "_slice" in physical_plan(tiers)
    defects = rows(
        audits.ladder_defects(spark, source), "opportunity_id", "defect", "n_tiers"
    )
    assert defects == [("O1", "inverted", 39_999), ("O2", "inverted", 3)]
    pages = rows(
        plans.price_point_pages(spark, source).where("n_pages = 200"),
        "page_no",
        "prices",
    )
    (_, all_prices), _ = rows(
        plans.price_points(spark, source), "opportunity_id", "prices"
    )
    assert [tier for _, page in pages for tier in json.loads(page)] == json.loads(
        all_prices
    )
    assert [tier["ending_quantity"] for tier in json.loads(all_prices)] == [
        "0"
    ] * 39_999 + [None]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, monkeypatch, forward):
    use_tiny_slices(monkeypatch)
    rng = random.Random(3)
    left_rows = [
        (rng.choice("aaabcx"), timestamp_at(rng.randrange(-20, 20)), n)
        for n in range(200)
    ]
    right_rows = [
        (rng.choice("aaabcy"), timestamp_at(rng.randrange(-15, 15)), n % 50)
        for n in range(80)
    ] * 2

    def find_nearest(key, timestamp):
        candidates = [
            (right_ts, right_id)
            for right_key, right_ts, right_id in right_rows
            if right_key == key
        ]
        if forward:
            return min(
                (row for row in candidates if row[0] >= timestamp), default=(None, None)
            )
        return max(
            (row for row in candidates if row[0] <= timestamp), default=(None, None)
        )

    matched = as_of_join(
        AsOfJoinSide(
            spark.createDataFrame(left_rows, "key string, t timestamp, p int"), "t", "p"
        ),
        AsOfJoinSide(
            spark.createDataFrame(right_rows, "key string, u timestamp, m int"),
            "u",
            "m",
        ),
        on="key",
        forward=forward,
    )

    assert rows(matched) == [
        (*row, *find_nearest(*row[:2])) for row in sorted(left_rows)
    ]


def test_skew_join_optimization_applies_between_aggregations(shuffling):
    facts = make_skewed_df(shuffling, 90_000).withColumn(
        "load", F.md5(F.col("id").cast("string"))
    )
    key_counts = facts.groupBy("key").count()
    result = (
        lookup_join(facts, key_counts, "key")
        .groupBy("key")
        .agg(F.sum("count"), F.max("load"))
    )

    assert rows(result)[0][:2] == (-1, 30_000**2)
    assert "skew=true" in physical_plan(result)


def test_one_to_many_join_splits_hot_key_on_child_side(shuffling):
    parents = shuffling.range(-2, 1000).toDF("key")
    children = make_skewed_df(shuffling, 90_000).withColumn(
        "load", F.md5(F.col("id").cast("string"))
    )
    result = one_to_many_join(parents, children, "key")

    assert rows(result) == rows(parents.join(children, "key", "left"))
    assert "skew=true" in physical_plan(result)


def test_null_keys_never_match_and_duplicate_keys_do_not_fan_out(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    right = spark.createDataFrame([("a",), ("a",), (None,)], "key string")

    assert rows(semi_join(left, right, "key")) == [("a",), ("a",)]
    assert rows(anti_join(left, right, "key")) == [(None,), ("b",)]
    assert [
        is_match for _, is_match in rows(mark_matches(left, right, "key", "hit"))
    ] == [0, 1, 1, 0]


def test_per_key_selection_reduces_rows_before_shuffle(spark):
    df = make_skewed_df(spark, 30).where("key = -1")
    first = first_per_key(df, ["key"], ["id"])
    limited = limit_per_key(df, ["key"], ["id"], 2)

    assert rows(first) == [(-1, 0)]
    assert rows(last_per_key(df, ["key"], ["id"])) == [(-1, 27)]
    assert rows(limited) == [(-1, 0), (-1, 3)]
    assert "partial_min_by" in physical_plan(first)
    assert "Partial" in physical_plan(limited)


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        (member, f"c{index + offset}")
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "hot") for member in range(2000, 2500)]
    edges += [(rng.randrange(300), f"k{rng.randrange(400)}") for _ in range(400)]

    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    component_members = [
        sorted(node for node in nodes if isinstance(node, int)) for nodes in components
    ]

    actual = find_connected_components(
        spark.createDataFrame(edges, "member int, link_key string")
    )

    assert rows(actual) == sorted(
        (member, min_id) for min_id, *others in component_members for member in others
    )
