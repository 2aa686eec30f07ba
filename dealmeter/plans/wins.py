"""Jobs on the CRM change feed: detecting wins, publishing win events, and tracking stages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealmeter.functions.predicates import all_not_null
from dealmeter.functions.wire import EVENT
from dealmeter.operators import changes
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.senders import Sender
from dealmeter.sinks.outbox import REQUEST_SCHEMA, RequestDispatcher
from dealmeter.sinks.store import Output, Store
from dealmeter.sinks.tables import AppendTable
from dealmeter.sources.schemas import SCHEMAS
from dealmeter.sources.tables import Source, Tables

EVENT_SCHEMA = (
    f"opportunity_id string, change_seq bigint, changed_at timestamp, {REQUEST_SCHEMA}"
)


def won_events(store: Store) -> AppendTable:
    """Return the append-only table of win events."""
    return store.append_table("won_events", EVENT_SCHEMA, ["change_seq"])


def detect_events(feed: DataFrame, opportunities: DataFrame, rules: Rules) -> DataFrame:
    """Build a provisioning event for each win in a change feed.

    The window and the slice summaries for large deals reuse a scan and a shuffle only if they apply
    the same filters. Changes with a null deal key are therefore dropped first, and the wins are
    materialized before joining; otherwise each join pushes its own null filter into one branch.
    """
    valid_changes = feed.where(all_not_null(*changes.DEAL_KEY))
    wins = materialize(changes.find_closed_won_transitions(valid_changes, rules))
    return changes.encode_events(wins, opportunities)


def publish_events(
    tables: Tables, store: Store, dispatcher: RequestDispatcher, rules: Rules
) -> DataFrame:
    """Store and publish the events for the whole feed. Return all stored events with ``ok``."""
    events_table = won_events(store)
    events_table.append_new(
        detect_events(tables.opportunity_change, tables.opportunity, rules)
    )
    dispatcher.deliver(EVENT, events_table.read())
    return store.outbox.attach_created_ids(EVENT, events_table.read(), narrow=False)


def publish_won_events(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish one provisioning event for each time a new-customer deal was won.

    Returns one row per event; ``ok`` indicates whether it was accepted. A rerun publishes only new
    or previously rejected events.
    """
    store = Store(spark, output)
    events = publish_events(Tables(spark, source), store, store.courier(sender), rules)
    return events.select("opportunity_id", "change_seq", "request_key", "body", "ok")


def won_transitions(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the updates that move a new-customer deal to the won stage, numbered per deal."""
    feed = Tables(spark, source).opportunity_change
    return changes.number_wins(changes.find_closed_won_transitions(feed, rules))


def stage_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build each deal's stage periods from the change feed; the last period is open-ended."""
    return changes.build_stage_periods(
        Tables(spark, source).opportunity_change.drop("opp_type")
    )


def opportunity_upsert(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert the change feed into the stored opportunity snapshot.

    Source deals missing from the ``opportunities`` table are added first. Each row stores its last
    applied ``change_seq``, so replaying older changes has no effect. Returns every deal with the
    action taken in this run: ``inserted``, ``updated`` or ``kept``.
    """
    tables = Tables(spark, source)
    schema = f"{SCHEMAS['opportunity']}, change_seq bigint"
    snapshot_table = Store(spark, output).snapshot_table("opportunities", schema)
    apply_feed = partial(changes.apply_changes, changes=tables.opportunity_change)
    merged = snapshot_table.rewrite_copy(
        tables.opportunity, "opportunity_id", apply_feed
    )
    return merged.select(
        "opportunity_id",
        "account_id",
        "quote_id",
        "stage_name",
        "opp_type",
        "change_seq",
        "action",
    )
