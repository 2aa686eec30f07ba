"""Tests that each pipeline stage is applied to the full output of the previous stage."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dealmeter.llm.mixing import mix_sources
from tests.llm.support import make_documents, labels, generate_text
from tests.support import rows


@pytest.fixture
def folder(spark, tmp_path):
    labels(spark, "quality", [0] * 10 + [1] * 20).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return tmp_path


def test_each_stage_removes_expected_documents(spark, folder):
    # The low-quality documents are synthetic.
    texts = [
        generate_text(doc_id, 600).replace(" ", " | " if doc_id < 10 else " ")
        for doc_id in range(100)
    ]
    texts += [
        None,
        "",
        texts[10],
        texts[11] + " postscript",
        generate_text(200, 20_000),
        texts[15],
        "no id",
    ]
    sources = [
        [None, "books", "web", "web", "web", "web"][i % 6] for i in range(len(texts))
    ]
    docs_df = make_documents(spark, texts, [*range(105), 15, None], sources)
    columns = docs_df.columns
    stage_dfs = []
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(folder)).write.parquet(str(folder / name))
        stage_dfs.append(docs_df := spark.read.parquet(str(folder / name)))
        ids_by_stage.append(pq.read_table(folder / name)["doc_id"].to_pylist())

    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = ids_by_stage
    assert all(df.columns == columns for df in stage_dfs[:-1])
    assert sorted(filtered_ids) == [*range(10, 100), 102, 103, 104]
    assert sorted([*exact_dedup_ids, 10]) == sorted(filtered_ids)
    assert sorted([*near_dedup_ids, 103]) == sorted(exact_dedup_ids)
    first_spans_df = mix_sources(stage_dfs[2]).where("selected AND start = 0")
    assert mixed_ids == [
        doc_id
        for _, _, doc_id in rows(first_spans_df, "slot", "block_offset", "doc_id")
    ]
    assert {sources[doc_id] for doc_id in set(near_dedup_ids) - set(mixed_ids)} == {
        "web"
    }
    assert set(packed_ids) == set(mixed_ids)


def test_empty_input_returns_no_sequences(spark, folder):
    make_documents(spark, []).write.parquet(str(folder / "documents.parquet"))

    assert rows(corpus_pipeline.run(spark, str(folder))) == []
