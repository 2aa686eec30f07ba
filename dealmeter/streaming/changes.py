"""Streaming jobs over the CRM change feed.

Each deal's latest change is stored in a table rather than in a keyed stateful operator. Such an
operator would send all of a deal's new changes to one task, while a table lets a micro-batch use
the same skew-resistant operators as the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import is_won
from dealmeter.functions.wire import EVENT
from dealmeter.operators.changes import (
    find_closed_won_transitions,
    encode_events,
    get_latest_changes,
)
from dealmeter.plans.wins import won_events
from dealmeter.relational.joins import lookup_join, semi_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.senders import Sender
from dealmeter.sinks.store import Output, Store
from dealmeter.sources.schemas import SCHEMAS
from dealmeter.sources.tables import Source, Tables
from dealmeter.streaming.feeds import REPLAY_FEED, Feed, StreamJob

CHANGE_SCHEMA = SCHEMAS["opportunity_change"]


def stream_deal_state(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feed: Feed = REPLAY_FEED,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert each deal's current stage into the ``deal_state`` table as changes arrive.

    Changes may be late, duplicated or out of order; the highest ``change_seq`` takes precedence.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    state = store.upsert_table("deal_state", CHANGE_SCHEMA, get_latest_changes)
    StreamJob("track_deals", ["opportunity_change"], state.upsert).run(
        tables, store, feed
    )
    return (
        state.read()
        .select("opportunity_id", "change_seq", "stage_name", "opp_type", "changed_at")
        .withColumn("is_won", is_won(rules))
    )


def stream_won_events(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feed: Feed = REPLAY_FEED,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Detect won deals as changes arrive, and queue their provisioning events in the outbox.

    Micro-batches must arrive in ``change_seq`` order. Rows within a batch may be unordered, and any
    change may be redelivered later. If a ``sender`` is given, the events are also sent. Returns all
    events recorded so far.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    last_seen = store.upsert_table(
        "last_seen_changes", CHANGE_SCHEMA, get_latest_changes
    )
    events_table = won_events(store)

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        previous = materialize(
            last_seen.read(lambda df: semi_join(df, changes, "opportunity_id"))
        )
        events = materialize(
            encode_events(detect_new_wins(previous, changes, rules), tables.opportunity)
        )
        events_table.append_new(events)
        if sender is None:
            store.outbox.add(EVENT, events)
        else:
            store.courier(sender).deliver(EVENT, events)
        # Update the deal state only after its events are persisted, so a batch retry loses none.
        last_seen.upsert(changes, batch_id)

    StreamJob("detect_wins", ["opportunity_change"], write_batch).run(
        tables, store, feed
    )
    return events_table.read().drop("target_id", "origin_id")


def detect_new_wins(previous: DataFrame, changes: DataFrame, rules: Rules) -> DataFrame:
    """Return the closed-won transitions in ``changes`` that follow the deal's ``previous`` change.

    ``previous`` holds each deal's last processed change, which supplies the prior stage. Changes at
    or before it are replays and are ignored.
    """
    wins = find_closed_won_transitions(changes.unionByName(previous), rules)
    high_water_marks = previous.select(
        "opportunity_id", F.col("change_seq").alias("reached")
    )
    is_new = F.col("reached").isNull() | (F.col("change_seq") > F.col("reached"))
    return (
        lookup_join(wins, high_water_marks, "opportunity_id")
        .where(is_new)
        .drop("reached")
    )
