"""Mix sources to target weights with proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The mixture is
a sequence of slots, and ``pfair`` assigns one block to each. In any prefix of the mixture, each
source deviates from its exact share by less than one block, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmeter.llm.corpus import deduplicate_by_id, text_or_empty
from dealmeter.llm.pfair import schedule_slots
from dealmeter.scratch import materialize

# All source weights are sent to every task, so the number of sources is capped.
MAX_SOURCES = 100_000
MIN_SLICES = 256
_SOURCE_SCHEMA = "source string, source_no long, chars long, target_weight double"


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_chars: int = 8192,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents (``doc_id``, ``source``, ``text``) to match the target source weights.

    ``weights`` are relative shares of the character count; unlisted sources get zero weight. By
    default each source is weighted by its size, capped at the average source size. The mixture
    ends as soon as any source would need more than ``epochs`` passes over its documents.

    Returns one row per document chunk in each block and epoch: ``doc_id``, ``source``, ``epoch``,
    ``start`` and ``length`` (character range in the document), ``block`` (index in its source),
    ``block_offset``, ``target_weight``, ``release``, ``deadline``, ``slot`` and ``selected``
    (whether the chunk is in the mixture). Read the selected chunks ordered by ``slot`` and
    ``block_offset``.

    Each document's size includes one separator character, so null and empty texts still get a
    position. Long documents span multiple blocks. A null source is treated as ``""``. Unselected
    chunks have a null release, deadline and slot. Deadline ties are broken by ascending source
    name. Rows with a null id are dropped, and the rest are deduplicated by id. Empty input returns
    an empty result. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    if min(block_chars, epochs) < 1 or any(
        weight < 0 for weight in (weights or {}).values()
    ):
        raise ValueError(
            "block_chars and epochs must be positive, and no weight negative"
        )
    doc_sizes = materialize(
        deduplicate_by_id(docs.select("doc_id", "text", "source")).select(
            "doc_id",
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
            (F.length(text_or_empty()).cast("long") + 1).alias("size"),
        )
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("chars"), F.count("*").alias("docs")
    )
    totals = sorted(totals.take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )

    block_counts = [
        math.ceil(Fraction(epochs * row.chars, block_chars)) for row in totals
    ]
    if weights is None:
        avg_blocks = sum(block_counts) // max(1, len(block_counts))
        source_weights = [min(count, avg_blocks) for count in block_counts]
    else:
        source_weights = [Fraction(str(weights.get(row.source, 0))) for row in totals]
    total_weight = sum(source_weights) or 1
    n_slots = min(
        (
            count * total_weight // weight
            for count, weight in zip(block_counts, source_weights)
            if weight
        ),
        default=0,
    )

    source_rows = [
        (row.source, source_no, row.chars, float(weight / total_weight))
        for source_no, (row, weight) in enumerate(zip(totals, source_weights))
    ]
    n_slices = max([MIN_SLICES, *(math.isqrt(row.docs) for row in totals)])
    positioned_docs = _add_cumulative_position(doc_sizes, n_slices, seed).join(
        _create_lookup_table(docs, source_rows, _SOURCE_SCHEMA), "source"
    )
    # Force a sort-merge join: Spark would underestimate the slots table from its few input rows
    # and broadcast it.
    slots = schedule_slots(docs.sparkSession, source_weights, n_slots).hint("merge")
    return (
        _split_into_blocks(positioned_docs, block_chars, epochs)
        .join(slots, ["source_no", "block"], "left")
        .select(
            *("doc_id", "source", "epoch", "start", "length", "block", "block_offset"),
            *("target_weight", "release", "deadline", "slot"),
            F.col("slot").isNotNull().alias("selected"),
        )
    )


def _add_cumulative_position(
    doc_sizes: DataFrame, n_slices: int, seed: int
) -> DataFrame:
    """Add ``position``, the document's character offset within its shuffled source.

    The running total is computed within hash slices and then across the slice totals, so no window
    partition holds much more than the square root of a source's row count.
    """

    def sum_preceding_sizes(keys: list[str], order_by: list[Column | str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    keys = ["source", "slice"]
    sliced_docs = doc_sizes.withColumn("slice", F.pmod(doc_hash, F.lit(n_slices)))
    slice_sizes = sliced_docs.groupBy(*keys).agg(F.sum("size").alias("size"))
    slice_offsets = slice_sizes.select(
        *keys, sum_preceding_sizes(["source"], ["slice"]).alias("base")
    )
    doc_offsets = sliced_docs.withColumn(
        "within", sum_preceding_sizes(keys, [doc_hash, "doc_id"])
    ).join(slice_offsets, keys)
    return doc_offsets.select(
        *doc_sizes.columns, (F.col("base") + F.col("within")).alias("position")
    )


def _split_into_blocks(docs: DataFrame, block_chars: int, epochs: int) -> DataFrame:
    """Explode each document into one row per epoch and overlapping block."""
    doc_start = F.col("epoch") * F.col("chars") + F.col("position")
    doc_end = doc_start + F.col("size")
    block_size = F.lit(block_chars)
    block_start = F.col("block") * block_size
    chunk_start = F.greatest(doc_start, block_start)
    return (
        docs.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn(
            "block",
            F.explode(
                F.sequence(_div(doc_start, block_size), _div(doc_end - 1, block_size))
            ),
        )
        .withColumns(
            {
                "start": chunk_start - doc_start,
                "length": F.least(doc_end, block_start + block_size) - chunk_start,
                "block_offset": chunk_start - block_start,
            }
        )
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _create_lookup_table(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small broadcast lookup table in the Spark session of ``df``."""
    column_names = [field.split()[0] for field in schema.split(",")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    return F.broadcast(df.sparkSession.createDataFrame(pa.table(columns), schema))
