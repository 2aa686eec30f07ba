"""Equi-joins that handle skewed join keys.

No broadcast hints are used. Spark broadcasts a side whose measured size is small enough, and
otherwise shuffles both sides and splits skewed partitions across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JoinKeys = str | Sequence[str]


def skew_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark won't split a skewed partition if the join shares its shuffle with an adjacent
    aggregation or join on the same key, as in the common "aggregate per account, then join back".
    Recomputing the join keys before and after the join gives it its own shuffles.

    Either side of an inner join can be split, but only the left side of other join types.
    """
    keys = _as_list(on)
    joined = _reset_partitioning(left, keys).join(
        _reset_partitioning(right, keys), keys, how
    )
    return _reset_partitioning(joined, keys)


def lookup_join(df: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Left join ``lookup``, which must have one row per key; unmatched rows get nulls."""
    return skew_join(df, lookup, on, "left")


def semi_join(df: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return skew_join(df, _distinct_keys(other, on), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key is null or doesn't exist in ``other``."""
    return skew_join(df, _distinct_keys(other, on), on, "left_anti")


def mark_matches(
    df: DataFrame, other: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the join key exists in ``other``."""
    other_keys = _distinct_keys(other, on).withColumn(flag_col, F.lit(True))
    return lookup_join(df, other_keys, on).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def one_to_many_join(
    parents: DataFrame, children: DataFrame, on: JoinKeys
) -> DataFrame:
    """Left join ``children`` to ``parents``, handling skew on the right side as well."""
    matched = skew_join(parents, children, on)
    return matched.unionByName(
        anti_join(parents, children, on), allowMissingColumns=True
    )


def _as_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _distinct_keys(df: DataFrame, on: JoinKeys) -> DataFrame:
    return df.select(*_as_list(on)).distinct()


def _reset_partitioning(df: DataFrame, keys: list[str]) -> DataFrame:
    """Wrap ``keys`` in a no-op expression to hide their partitioning from the planner."""
    for key in keys:
        df = df.withColumn(key, F.expr(f"greatest(`{key}`, `{key}`)"))
    return df
