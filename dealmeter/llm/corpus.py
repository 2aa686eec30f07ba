"""Shared helpers for deduplicating, filtering, sampling and mapping over documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmeter.scratch import materialize

# Broadcast up to this many ids to avoid shuffling the document text.
MAX_BROADCAST_IDS = 2_000_000
ROWS_PER_SLICE = 256

TextMapper = Callable[[bytes], tuple]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among rows with the same id, the one with the greatest text
    is kept, with ties broken by source, language and size.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        docs.select("doc_id").groupBy("doc_id").count().where(F.col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return docs
    sort_key = F.struct(
        *(
            name
            for name in ("text", "source", "lang", "n_chars")
            if name in docs.columns
        )
    )
    deduplicated = (
        keep_documents(docs, duplicate_ids)
        .select("doc_id", F.struct("*").alias("row"), sort_key.alias("rank"))
        .groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
    )
    return drop_documents(docs, duplicate_ids).union(
        materialize(deduplicated.select("row.*"))
    )


def keep_documents(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``doc_ids``."""
    return _join_on_doc_id(docs, doc_ids, "left_semi")


def drop_documents(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``doc_ids``."""
    return _join_on_doc_id(docs, doc_ids, "left_anti")


def uniform_hash(seed: int) -> Column:
    """Hash ``doc_id`` and the seed to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(2**53)


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash, adding ``labels[label_col]`` as ``label``.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    """
    valid_labels = (
        labels.where(F.col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("int")).alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", F.col("label").cast("int"))
    )
    # Downsample first so that the exact limit doesn't collect max_rows rows from every task.
    downsampled = valid_labels.where(
        uniform_hash(0) * valid_labels.count() < 2 * max_rows
    )
    sampled = materialize(
        downsampled.orderBy(uniform_hash(0), "doc_id").limit(max_rows)
    )
    return deduplicate_by_id(docs.join(F.broadcast(sampled), "doc_id"))


def map_texts(
    docs: DataFrame, mapper_factory: Callable[[], TextMapper], fields: str
) -> DataFrame:
    """Replace ``text`` with the ``fields`` that a Python function computes from its UTF-8 bytes.

    ``mapper_factory`` runs once per task and returns that function. Null text is treated as empty.
    Only one slice of a batch is held as Python objects at a time.
    """
    passthrough_schema = docs.drop("text").schema
    added_schema = StructType.fromDDL(fields)
    added_types = to_arrow_schema(added_schema).types
    names = [*passthrough_schema.names, *added_schema.names]

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_SLICE):
                *passthrough, texts = batch.slice(start, ROWS_PER_SLICE).columns
                values = zip(*(mapper(text.as_py()) for text in texts))
                yield pa.record_batch(
                    [*passthrough, *map(pa.array, values, added_types)], names=names
                )

    input_df = docs.select(
        *passthrough_schema.names, text_or_empty().cast("binary").alias("text")
    )
    return input_df.mapInArrow(
        map_batches, StructType([*passthrough_schema, *added_schema])
    )


def _join_on_doc_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    distinct_ids = materialize(doc_ids.select("doc_id").distinct())
    if distinct_ids.count() <= MAX_BROADCAST_IDS:
        distinct_ids = F.broadcast(distinct_ids)
    return docs.join(distinct_ids, docs["doc_id"] == distinct_ids["doc_id"], how)
