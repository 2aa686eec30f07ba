"""Upsert newly fetched rates into the rate table and validate its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.operators.rate_cards import RATE_VALUE_COLUMNS, explode_item_schedules
from dealmeter.relational.joins import lookup_join, mark_matches
from dealmeter.relational.keyed import last_per_key
from dealmeter.sources.responses import RECORD_VERSION_ORDER


def merge_rate_reads(rates: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each rate's latest valid record, replacing the whole row, and add an ``action``."""
    values = F.struct("schedule_id", *RATE_VALUE_COLUMNS)
    valid_updates = updates.where(F.col("problem").isNull())
    latest_updates = last_per_key(
        valid_updates.select("rate_id", values.alias("new"), *RECORD_VERSION_ORDER),
        ["rate_id"],
        RECORD_VERSION_ORDER,
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted").when(new != old, "updated").otherwise("kept")
    )
    return (
        rates.select("rate_id", values.alias("old"))
        .join(latest_updates, "rate_id", "full")
        .withColumn("rate", F.coalesce(new, old))
        .select("rate_id", "rate.*", action.alias("action"))
    )


def check_rates(rates: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation check that the rate fails, or ``ok``."""
    tier_key = ["schedule_id", "lower_bound"]
    validation_error = (
        F.when(F.col("rate_name").isNull(), "no_name")
        .when(F.col("lower_bound").isNull(), "no_bound")
        .when(F.col("unit_price").isNull(), "no_price")
        .when((F.col("lower_bound") < 0) | (F.col("unit_price") < 0), "negative")
    )
    duplicate_bounds = (
        rates.where(validation_error.isNull())
        .groupBy(*tier_key)
        .agg(F.min("rate_id").alias("kept_id"), F.count("*").alias("rivals"))
        .where(F.col("rivals") > 1)
    )
    verdict = F.coalesce(
        F.when(~F.col("is_listed"), "orphan"),
        validation_error,
        F.when(F.col("rate_id") != F.col("kept_id"), "repeated_bound"),
        F.lit("ok"),
    )
    flagged_rates = mark_matches(
        rates, explode_item_schedules(items), "schedule_id", "is_listed"
    )
    return lookup_join(flagged_rates, duplicate_bounds, tier_key).select(
        *rates.columns, verdict.alias("verdict")
    )
