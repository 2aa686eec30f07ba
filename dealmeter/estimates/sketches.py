"""Quantiles, distinct counts and heavy hitters from mergeable sketches.

Each task aggregates its rows into a sketch of bounded size, and only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions import times
from dealmeter.functions.predicates import all_not_null
from dealmeter.operators import ladders
from dealmeter.operators.deals import enrich_deals
from dealmeter.relational.joins import lookup_join, skew_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.sources.tables import Source, Tables
from dealmeter.sources.webhooks import get_webhooks_with_deal_id

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2^14 registers give distinct counts a standard error of 0.8 percent.
HLL_REGISTER_BITS = 14
TRAILING_DAYS = 30

# Minimum share of a feed for a deal to be reported. Count error is at most 3.5 / SKETCH_COUNTERS of
# the feed, so every deal with at least 1 percent is reported and none with less than 0.5 percent.
HEAVY_HITTER_THRESHOLD = 0.0075
SKETCH_COUNTERS = 4_096
MERGE_GROUPS = 256


def approx_order_delay(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate quantiles of the delay in seconds from a win to its first order, per UTC month.

    ``n_over_wait`` is the exact count of deals whose delay exceeds the configured wait.
    """
    tables = Tables(spark, source)
    first_orders = tables.sales_order.groupBy("quote_id").agg(
        F.min("created_at").alias("ordered_at")
    )
    delay = times.micros_between("won_at", "ordered_at") / times.MICROS_PER_SECOND
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        skew_join(
            tables.opportunity.where(all_not_null("won_at")), first_orders, "quote_id"
        )
        .groupBy(times.utc_month("won_at").alias("won_month"))
        .agg(
            F.count("*").alias("n_deals"),
            F.count_if(delay > rules.order_wait_seconds).alias("n_over_wait"),
            _quantiles(delay, levels).alias("quantiles"),
        )
        .select("won_month", "n_deals", "n_over_wait", "quantiles.*")
    )


def approx_price_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the typical unit price range per billing component across all deals.

    The count, minimum and maximum are exact, and each quantile is an observed price.
    """
    tables = Tables(spark, source)
    deals = tables.opportunity.select("opportunity_id", "account_id", "quote_id")
    rates = ladders.get_ladder_rates(enrich_deals(deals, tables), tables)
    component_rates = ladders.map_components(rates, tables.component_map)
    prices = materialize(component_rates.select("component_id", "unit_price"))

    price = F.col("unit_price")
    levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    price_as_double = price.cast("double")
    estimates = prices.groupBy("component_id").agg(
        _quantiles(price_as_double, levels).alias("quantiles")
    )
    # The sketch stores doubles, which lose precision, so look up the original price per quantile.
    quantile_prices = (
        F.min(F.when(price_as_double == F.col("quantiles")[name], price)).alias(name)
        for name in levels
    )
    return (
        lookup_join(
            prices.groupBy("component_id", price).count(), estimates, "component_id"
        )
        .groupBy("component_id")
        .agg(
            F.sum("count").alias("n_rates"),
            F.min(price).alias("min_price"),
            *quantile_prices,
            F.max(price).alias("max_price"),
        )
    )


def approx_active_deals(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of changed deals per UTC day and trailing 30-day window."""
    changes = Tables(spark, source).opportunity_change
    daily_sketches = changes.groupBy(times.utc_day("changed_at").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("opportunity_id"), HLL_REGISTER_BITS).alias(
            "sketch"
        ),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_DAYS - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("changed_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "deals_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("deals_30d"),
        )
        .where(F.col("n_rows").isNotNull())
    )


def approx_noisy_deals(spark: SparkSession, source: Source) -> DataFrame:
    """Find deals that make up about 1 percent or more of the change feed or of the webhooks."""
    tables = Tables(spark, source)
    change_heavy_hitters = _find_heavy_hitters(tables.opportunity_change, "changes")
    webhook_heavy_hitters = _find_heavy_hitters(
        get_webhooks_with_deal_id(tables.api_message), "webhooks"
    )
    return change_heavy_hitters.unionByName(webhook_heavy_hitters)


def _quantiles(value: Column, levels: dict[str, float]) -> Column:
    """Aggregate ``value`` into a struct with one named approximate quantile per level."""
    quantiles = F.percentile_approx(value, list(levels.values()), QUANTILE_ACCURACY)
    return F.struct(
        *(quantiles[index].alias(name) for index, name in enumerate(levels))
    )


def _find_heavy_hitters(df: DataFrame, feed: str) -> DataFrame:
    """Find frequent deals, merging top-k sketches in two stages so no one task merges them all."""
    counters = F.lit(SKETCH_COUNTERS)
    max_items = F.lit(int(2 / HEAVY_HITTER_THRESHOLD))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("opportunity_id"), counters
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), counters)
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return (
        df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
        .groupBy(F.lit(feed).alias("feed"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("n_feed_rows"))
        .select(
            "feed", F.inline(top_k).alias("opportunity_id", "est_rows"), "n_feed_rows"
        )
        .where(F.col("est_rows") >= F.col("n_feed_rows") * HEAVY_HITTER_THRESHOLD)
    )
