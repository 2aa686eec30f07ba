"""Queries that run each operator on full input tables with its production parameters.

The data directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) and ``conversations.parquet``
(conv_id, turn, role, text).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.evaluation import evaluate_once
from dealmeter.llm.chat_threads import render_conversations, thread_messages
from dealmeter.llm.exact_duplicates import find_exact_duplicates
from dealmeter.llm.minhash import MinHash
from dealmeter.llm.mixing import mix_sources
from dealmeter.llm.near_duplicates import find_near_duplicates
from dealmeter.llm.packing import pack_documents
from dealmeter.llm.quality_classifier import classify_quality
from dealmeter.llm.quality_rules import apply_quality_rules, learn_quality_rules
from dealmeter.llm.secret_scan import PATTERNS, scan_secrets
from dealmeter.llm.token_counts import count_tokens
from dealmeter.llm.toxicity import fit_toxicity, score_toxicity

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets are at least 85% similar."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=3, percent=85)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 4096-token context window."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation in reply order, with quoted text removed."""
    return render_conversations(
        thread_messages(read_table(spark, data_dir, "conversations"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave the sources evenly, capping each source's weight at the mean source size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
        "evidence",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and a decision list learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, choosing the highest id as the one to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "n_chunks"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences, with a checksum of each segment's token ids."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    segments = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer, END_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier that is co-trained on content and page metadata."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", evaluate_once(F.col("spans")).alias("found")
    ).select(
        "doc_id",
        *(
            F.array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )
