"""Window functions and as-of joins that handle skewed groups.

A plain window sends all rows for a key to one task, which a hot key, such as a deal stuck in an
automation loop, can overload. This module samples the rows to choose boundaries that
range-partition each large group into slices. The window runs within each slice, and one summary row
per slice propagates values across boundaries. Sampling affects only the boundaries, not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dealmeter.functions.evaluation import evaluate_once
from dealmeter.scratch import materialize

# Slices hold about MIN_SLICE_ROWS rows, or more if needed to stay within MAX_CUTS boundaries.
# This caps the size of the sample, the boundaries and the summaries regardless of table size.
MIN_SLICE_ROWS = 10_000
MAX_CUTS = 50_000
SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        within: Computes the window function within a single slice.
        summary: Aggregates a slice into its summary value, given the rows' sort key.
        across: Computes a slice's carry-over value from the group's other slice summaries.
        combine: Merges the results of ``within`` and ``across`` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null ``value`` among the group's preceding rows."""

    def last_non_null_before(column: Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(_preceding_rows_frame(window))

    return WindowMeasure(
        within=lambda window: last_non_null_before(value, window),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=last_non_null_before,
        combine=F.coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Build a ``lead`` measure, null for a group's last row. ``value`` must never be null."""
    return WindowMeasure(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda first_value, window: F.lead(first_value).over(window),
        combine=F.coalesce,
    )


def row_number() -> WindowMeasure:
    """Build a measure for the 1-based row number within each group."""
    return WindowMeasure(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda _: F.count("*"),
        across=lambda row_count, window: F.sum(row_count).over(
            _preceding_rows_frame(window)
        ),
        combine=lambda row_num, offset: row_num + F.coalesce(offset, F.lit(0)),
    )


def compute_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
    drop_copies: bool = False,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``keys`` and sorted by ``order``.

    ``df`` is read several times, so it should be a scan or a materialized result. Rows that tie on
    ``order`` can't be split across slices, so it should be unique within each group. Set
    ``drop_copies`` to remove exact duplicates first.
    """
    sort_key = F.struct(*order)
    boundaries = _sample_slice_boundaries(df, keys, sort_key)
    if drop_copies:
        df = df.distinct()
    if boundaries is None:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {name: measure.within(group_window) for name, measure in measures.items()}
        )

    sliced = _assign_slices(df, keys, sort_key, boundaries)
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_measures = {f"_carried_{name}": measure for name, measure in measures.items()}
    carry_values = (
        sliced.where("_is_cut")
        .groupBy(*slice_keys)
        .agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in carry_measures.items()
            )
        )
        .withColumns(
            {
                name: measure.across(F.col(name), summary_window)
                for name, measure in carry_measures.items()
            }
        )
    )
    result_cols = (
        measure.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, measure in measures.items()
    )
    return (
        sliced.withColumns(
            {name: measure.within(slice_window) for name, measure in measures.items()}
        )
        .join(F.broadcast(carry_values), slice_keys, "left")
        .select(*df.columns, *result_cols)
    )


@dataclass(frozen=True)
class AsOfJoinSide:
    """One side of an as-of join: a DataFrame and the names of its timestamp and id columns."""

    rows: DataFrame
    time: str
    id: str


def as_of_join(
    left: AsOfJoinSide, right: AsOfJoinSide, on: str, forward: bool = False
) -> DataFrame:
    """Add to each left row the time and id of the nearest right row with the same join key.

    The match is the latest right row at or before the left row, with ties broken by largest id.
    With ``forward``, it is the earliest at or after it, with ties broken by smallest id. Unmatched
    rows get nulls. Both sides are unioned and sorted, which avoids a per-key Cartesian product.
    """
    direction, tie_break = (-1, F.min) if forward else (1, F.max)
    right_rows = (
        right.rows.groupBy(on, right.time)
        .agg(tie_break(right.id).alias(right.id))
        .select(
            on,
            (F.unix_micros(right.time) * direction).alias("_time"),
            F.lit(False).alias("_is_probe"),
            F.struct(right.time, right.id).alias("_mark"),
        )
    )
    left_rows = left.rows.withColumns(
        {"_time": F.unix_micros(left.time) * direction, "_is_probe": F.lit(True)}
    )
    unioned = materialize(left_rows.unionByName(right_rows, allowMissingColumns=True))
    order = ["_time", "_is_probe", left.id]
    matched = compute_window_measures(
        unioned, [on], order, {"_nearest": previous_non_null(F.col("_mark"))}
    )
    return matched.where("_is_probe").select(*left.rows.columns, "_nearest.*")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class _SliceBoundaries(NamedTuple):
    """The sorted boundaries (``_cuts``) of each large group, and the maximum count per group."""

    by_group: DataFrame
    most: int


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> _SliceBoundaries | None:
    """Use every nth sampled row per group as a boundary; return ``None`` if no group needs one."""
    n_rows = df.count()
    if n_rows <= MIN_SLICE_ROWS:
        return None
    rows_per_slice = max(MIN_SLICE_ROWS, n_rows / MAX_CUTS)
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
    boundaries = (
        df.select(*keys, sort_key.alias("_cut"))
        .sample(SAMPLES_PER_SLICE / rows_per_slice, seed=0)
        .withColumn("_place", row_num)
        .where(F.col("_place") % SAMPLES_PER_SLICE == 0)
        .limit(MAX_CUTS)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
    )
    # The boundaries are used twice, so collect them to the driver to avoid resampling.
    collected = boundaries.toArrow()
    boundary_counts = [len(group) for group in collected["_cuts"]]
    if not boundary_counts:
        return None
    by_group = df.sparkSession.createDataFrame(collected, boundaries.schema)
    return _SliceBoundaries(by_group, max(boundary_counts))


def _assign_slices(
    df: DataFrame, keys: Sequence[str], sort_key: Column, boundaries: _SliceBoundaries
) -> DataFrame:
    """Add ``_slice``, the count of the group's boundaries at or before the row, and ``_is_cut``.

    Uses an unrolled binary search, which stays within codegen and reads the broadcast boundaries in
    place. Each step references the previous one several times, so the steps must not be inlined.
    """
    df = df.join(F.broadcast(boundaries.by_group), list(keys), "left")
    df = df.withColumns({"_position": sort_key, "_slice": F.lit(0)})
    for bit in reversed(range(boundaries.most.bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        is_boundary_reached = F.get("_cuts", candidate_slice - 1) <= F.col("_position")
        updated_slice = F.when(is_boundary_reached, candidate_slice).otherwise(
            F.col("_slice")
        )
        df = df.withColumn("_slice", evaluate_once(updated_slice))
    return df.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop(
        "_cuts", "_position"
    )
