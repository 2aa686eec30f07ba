"""Derive wins, stage periods and the current state of each deal from the CRM change feed.

A deal's changes are ordered by ``change_seq`` only, and its first change is its insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.functions import wire
from dealmeter.functions.predicates import equals_ignore_case, is_won, all_not_null
from dealmeter.relational.joins import skew_join
from dealmeter.relational.keyed import last_per_key
from dealmeter.relational.ordered import (
    next_value,
    previous_non_null,
    row_number,
    compute_window_measures,
)
from dealmeter.rules import Rules
from dealmeter.scratch import materialize

DEAL_KEY = ("opportunity_id",)
CHANGE_ORDER = ("change_seq",)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each deal."""
    return last_per_key(changes, DEAL_KEY, CHANGE_ORDER)


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into a deal snapshot that has a ``change_seq``, adding an ``action`` column.

    A deal takes the stage and type of its latest change only if it is newer than the snapshot row.
    """
    update_cols = ("stage_name", "opp_type", "change_seq")
    latest = get_latest_changes(changes.select("opportunity_id", *update_cols))
    change = F.col("change")
    is_newer = F.coalesce(change.change_seq > F.col("change_seq"), change.isNotNull())
    has_changed = F.struct("stage_name", "opp_type") != change.dropFields("change_seq")
    action = (
        F.when(F.col("is_known").isNull(), "inserted")
        .when(is_newer & has_changed, "updated")
        .otherwise("kept")
    )
    updates = {
        name: F.when(is_newer, change[name]).otherwise(F.col(name))
        for name in update_cols
    }
    incoming = latest.select("opportunity_id", F.struct(*update_cols).alias("change"))
    return (
        snapshot.withColumn("is_known", F.lit(True))
        .join(incoming, "opportunity_id", "full")
        .withColumn("action", action)
        .withColumns(updates)
        .select(*snapshot.columns, "action")
    )


def find_closed_won_transitions(changes: DataFrame, rules: Rules) -> DataFrame:
    """Return the updates that move a new-customer deal to the won stage, with ``previous_stage``.

    Inserts and type-only changes are excluded. A deal that is reopened and won again produces
    another row. Duplicate changes count once.
    """
    measures = {"before": previous_non_null(F.struct("stage_name"))}
    history = compute_window_measures(
        changes, DEAL_KEY, CHANGE_ORDER, measures, drop_copies=True
    )
    previous_stage = F.col("before.stage_name")
    is_win = (
        F.col("before").isNotNull()
        & is_won(rules)
        & ~equals_ignore_case(previous_stage, rules.won_stage)
    )
    return history.where(is_win).select(
        "opportunity_id",
        "change_seq",
        "changed_at",
        previous_stage.alias("previous_stage"),
    )


def number_wins(wins: DataFrame) -> DataFrame:
    """Add ``win_no``, the 1-based sequence number of each win within its deal."""
    return compute_window_measures(
        materialize(wins), DEAL_KEY, CHANGE_ORDER, {"win_no": row_number()}
    )


def encode_events(wins: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Build one provisioning request for each win of a deal that still exists."""
    matched = skew_join(
        wins, opportunities.select("opportunity_id"), "opportunity_id", "left_semi"
    )
    opportunity_id = F.col("opportunity_id")
    return matched.select(
        "opportunity_id",
        "change_seq",
        "changed_at",
        wire.request_key(wire.EVENT, "opportunity_id", "change_seq"),
        opportunity_id.alias("target_id"),
        opportunity_id.alias("origin_id"),
        wire.to_json_body(F.struct(opportunity_id.alias("Opportunity_Id"))).alias(
            "body"
        ),
    )


def build_stage_periods(changes: DataFrame) -> DataFrame:
    """Collapse a deal's consecutive changes with the same stage (case-insensitive) into one row."""
    change_measures = {
        "before": previous_non_null(F.struct("stage_name")),
        "next_seq": next_value(F.col("change_seq")),
        "change_no": row_number(),
    }
    valid_changes = changes.where(all_not_null(*DEAL_KEY))
    history = compute_window_measures(
        valid_changes, DEAL_KEY, CHANGE_ORDER, change_measures, drop_copies=True
    )
    # A period runs from one boundary to the next. There is a boundary at each stage change, plus a
    # closing boundary after the deal's last change.
    change_no = F.col("change_no")
    is_start = (change_no == 1) | ~F.lower("stage_name").eqNullSafe(
        F.lower("before.stage_name")
    )
    positions = F.array(
        F.when(is_start, change_no), F.when(F.col("next_seq").isNull(), change_no + 1)
    )
    start = F.struct("stage_name", "change_seq", "changed_at")
    boundaries = (
        history.withColumn("place", F.explode(positions))
        .where(F.col("place").isNotNull())
        .select(
            *DEAL_KEY,
            "place",
            F.when(F.col("place") == change_no, start).alias("start"),
        )
    )
    period_measures = {
        "period_no": row_number(),
        "next": next_value(F.struct("place", "start")),
    }
    periods = compute_window_measures(
        materialize(boundaries), DEAL_KEY, ["place"], period_measures
    )
    return periods.where(F.col("start").isNotNull()).select(
        "opportunity_id",
        "period_no",
        "start.stage_name",
        F.col("start.change_seq").alias("from_seq"),
        F.col("next.start.change_seq").alias("to_seq"),
        F.col("start.changed_at").alias("valid_from"),
        F.col("next.start.changed_at").alias("valid_to"),
        (F.col("next.place") - F.col("place")).alias("n_changes"),
    )
