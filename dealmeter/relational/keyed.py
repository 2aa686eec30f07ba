"""First, last and top-N rows per key. Rows are reduced before the shuffle to avoid skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``."""
    return _select_row_per_key(df, keys, order, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order``."""
    return _select_row_per_key(df, keys, order, F.max_by)


def limit_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, sorted by ``order``.

    Spark also applies the limit before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_num).where(F.col("_place") <= n).drop("_place")


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
