"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last returns the retained documents with their input schema.

All stages drop rows with a null ``doc_id``, deduplicate by ``doc_id``, and return an empty result
for empty input. Text is never truncated, regardless of length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.llm.corpus import drop_documents, deduplicate_by_id
from dealmeter.llm.exact_duplicates import find_exact_duplicates
from dealmeter.llm.mixing import mix_sources
from dealmeter.llm.near_duplicates import find_near_duplicates
from dealmeter.llm.packing import pack_documents
from dealmeter.llm.quality_classifier import classify_quality
from dealmeter.llm.queries import END_ID, PACKING_TOKENIZER, read_table, tokenizer_path
from dealmeter.scratch import create_scratch_folder, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including null and blank texts."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(
        docs, classify_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the highest id."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest id per cluster."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(docs, find_near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that start within the source mixture, untruncated and in mixture order.

    Sources larger than the average source size are downsampled to that size.
    """
    docs = deduplicate_by_id(docs)
    doc_starts = mix_sources(docs).where(F.col("selected") & (F.col("start") == 0))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return (
        rows.join(doc_starts, "doc_id").orderBy("slot", "block_offset").select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per chunk with its token ids."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_ID)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is written as Parquet and read by the next stage. A stage's intermediate tables are
    freed as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        output_uri = (output_dir / name).uri
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_uri)
        docs = spark.read.schema(result.schema).parquet(output_uri)
    return docs


def _drop_rejected(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    return drop_documents(docs, filter_results.where(~F.col("kept")))
