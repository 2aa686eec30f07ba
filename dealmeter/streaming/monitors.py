"""Streaming monitors for the webhook endpoint.

Both deduplicate messages by keeping their IDs in Spark's state store. By default the state never
expires, so no late rows are dropped. A ``lateness`` such as ``"7 days"`` sets a watermark instead,
which bounds the state and drops rows that arrive later than that.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealmeter.functions.times import add_seconds, utc_hour
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.sinks.store import Output, Store
from dealmeter.sources.tables import Source, Tables
from dealmeter.sources.webhooks import decode_messages
from dealmeter.streaming.feeds import REPLAY_FEED, Feed, StreamJob

COUNT_COLUMNS = ("n_webhooks", "n_bad", "n_unknown")
HEALTH_SCHEMA = "hour_start timestamp, n_webhooks bigint, n_bad bigint, n_unknown bigint, batch_id bigint"
SLOT_SCHEMA = (
    "opportunity_id string, slot_start timestamp, first_at timestamp, last_at timestamp, "
    "n_webhooks bigint, batch_id bigint"
)


def stream_webhook_health(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feed: Feed = REPLAY_FEED,
    lateness: str | None = None,
) -> DataFrame:
    """Count total, undecodable and unknown webhooks per UTC hour into ``webhook_health``."""
    tables = Tables(spark, source)
    store = Store(spark, output)
    health_table = store.snapshot_table("webhook_health", HEALTH_SCHEMA)

    def write_batch(webhooks: DataFrame, batch_id: int) -> None:
        counts = count_per_hour(webhooks, tables.opportunity)
        health_table.rewrite(
            lambda totals: add_counts_idempotently(totals, counts, batch_id)
        )

    _build_monitor_job("count_webhooks", write_batch, lateness).run(tables, store, feed)
    return health_table.read().drop("batch_id")


def stream_webhook_bursts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feed: Feed = REPLAY_FEED,
    rules: Rules = DEFAULT_RULES,
    lateness: str | None = None,
) -> DataFrame:
    """Detect bursts of two or more webhooks for one deal, including ongoing bursts.

    The stream counts each deal's webhooks per tumbling window (slot) into ``webhook_slots``. Slot
    length equals the maximum gap within a burst, so a slot never spans two bursts, and each burst
    is a sequence of slots. Unlike a session window, this spreads a hot key over many tasks and
    needs no watermark to emit results.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    slots_table = store.upsert_table(
        "webhook_slots", SLOT_SCHEMA, lambda df: df.distinct()
    )

    def write_batch(webhooks: DataFrame, batch_id: int) -> None:
        counts = count_per_slot(webhooks, rules.burst_gap_seconds)
        slots_table.upsert(
            counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    _build_monitor_job("find_bursts", write_batch, lateness).run(tables, store, feed)
    return merge_slots(slots_table.read(), rules.burst_gap_seconds).where(
        F.col("n_webhooks") > 1
    )


def count_per_hour(webhooks: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Count deduplicated webhooks per hour, pre-aggregating by deal before the join."""
    deal_id = F.col("opportunity_id")
    webhook_count = F.col("count")
    deal_counts = webhooks.groupBy(
        utc_hour("received_at").alias("hour_start"), deal_id
    ).count()
    known_deals = opportunities.select(deal_id, F.lit(True).alias("is_known"))
    return (
        deal_counts.join(known_deals, "opportunity_id", "left")
        .groupBy("hour_start")
        .agg(
            F.sum(webhook_count).alias("n_webhooks"),
            F.sum(F.when(deal_id.isNull(), webhook_count)).alias("n_bad"),
            F.sum(
                F.when(deal_id.isNotNull() & F.col("is_known").isNull(), webhook_count)
            ).alias("n_unknown"),
        )
        .fillna(0)
    )


def add_counts_idempotently(
    totals: DataFrame, counts: DataFrame, batch_id: int
) -> DataFrame:
    """Add a micro-batch's counts to the hours whose totals don't include that batch yet."""
    applied = totals.where(F.col("batch_id") >= batch_id)
    pending = counts.join(applied, "hour_start", "left_anti").withColumn(
        "batch_id", F.lit(batch_id)
    )
    return (
        totals.unionByName(pending)
        .groupBy("hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            F.max("batch_id").alias("batch_id"),
        )
    )


def count_per_slot(webhooks: DataFrame, slot_seconds: int) -> DataFrame:
    """Return the webhook count and the first and last arrival times per deal and slot."""
    slot_start = F.window("received_at", f"{slot_seconds} seconds").start.alias(
        "slot_start"
    )
    return (
        webhooks.where(F.col("opportunity_id").isNotNull())
        .groupBy("opportunity_id", slot_start)
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("n_webhooks"),
        )
    )


def merge_slots(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Sum slot counts across batches and merge each deal's slots into bursts.

    The window has one row per slot, so the time range bounds its size even for a hot key.
    """
    aggregations = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_webhooks").alias("n_webhooks"),
    )
    deal_window = Window.partitionBy("opportunity_id").orderBy("first_at")
    is_new_burst = F.col("first_at") > add_seconds(
        F.lag("last_at").over(deal_window), gap_seconds
    )
    return (
        slots.groupBy("opportunity_id", "slot_start")
        .agg(*aggregations)
        .withColumn("is_break", is_new_burst)
        .withColumn("burst", F.count_if("is_break").over(deal_window))
        .groupBy("opportunity_id", "burst")
        .agg(*aggregations)
        .drop("burst")
    )


def _build_monitor_job(
    name: str, write_batch: Callable[[DataFrame, int], None], lateness: str | None
) -> StreamJob:
    prepare = partial(_deduplicate_webhook_stream, lateness=lateness)
    return StreamJob(name, ["api_message"], write_batch, prepare)


def _deduplicate_webhook_stream(messages: DataFrame, lateness: str | None) -> DataFrame:
    """Decode and deduplicate webhooks, emitting each in the first batch that contains it.

    Duplicates are first dropped per input partition, so that they never all shuffle to one task.
    """
    dedup_columns = ("message_id", "received_at", "opportunity_id")
    webhooks = decode_messages(messages).select(
        *dedup_columns, F.spark_partition_id().alias("part")
    )
    if lateness is not None:
        webhooks = webhooks.withWatermark("received_at", lateness)
    return webhooks.dropDuplicates().drop("part").dropDuplicates()
