"""Helpers for building small test corpora."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.definitions import render_sql_definition

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchor block component count digest kept label length lines number position recipe row
    score size slot spans start words""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "a\x00b   c\x1cd 😀 İ ǅ",
    "x" * 70_000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ki lo mu ne pa qui ro sa te vi".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
    ).strip()


def make_table(spark: SparkSession, records: Sequence[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from records, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = {
        name: [record[index] for record in records] for index, name in enumerate(names)
    }
    df = spark.createDataFrame(pa.table(columns), schema)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame. By default, IDs start at 0 and metadata is null."""
    ids, sources = ids or range(len(texts)), sources or [None] * len(texts)
    records = [
        (doc_id, text, None, source, None)
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return make_table(
        spark,
        records,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def labels(
    spark: SparkSession, label_column: str, values: Sequence[int | None]
) -> DataFrame:
    """Build a labels DataFrame with document IDs starting at 0."""
    return make_table(
        spark, list(enumerate(values)), f"doc_id long, {label_column} int"
    )


def read_stored_column(data_dir: Path, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by ``doc_id``."""
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def run_sql_definition(data_dir: Path, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB on the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(data_dir / "documents.parquet"))
        return pa.table(connection.sql(render_sql_definition(name)).arrow())
