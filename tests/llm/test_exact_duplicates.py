"""Tests for exact deduplication with content-defined chunking, including fingerprint collisions."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmeter.llm import exact_duplicates, queries
from dealmeter.llm.exact_duplicates import Chunker
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    make_documents,
    generate_text,
)
from tests.support import assert_same_table, rows


def test_query_matches_sql_definition(spark, typical):
    result = queries.exact_duplicate_groups(spark, str(typical)).toArrow()

    assert_same_table(result, run_sql_definition(typical, "exact_duplicate_groups"))


@pytest.mark.parametrize("chunker", [Chunker(), Chunker(8, 32, 64, fingerprint_bits=2)])
def test_groups_match_full_text_comparison(spark, chunker):
    long_text = generate_text(0, 20_000)
    other_text = generate_text(1, 2_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text.upper(),
        long_text + " ",
        long_text + other_text,
        other_text + long_text,
        "É",
        "é",
    ]
    texts += [generate_text(seed % 40, 3) for seed in range(100)]
    normalized = [(text or "").encode().lower() for text in texts]
    keep_ids = {text: doc_id for doc_id, text in enumerate(normalized)}

    result_df = exact_duplicates.find_exact_duplicates(
        make_documents(spark, texts), chunker
    )

    assert rows(result_df.drop("n_chunks")) == [
        (
            doc_id,
            keep_ids[text],
            normalized.count(text),
            doc_id == keep_ids[text],
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, text in enumerate(normalized)
    ]


def test_duplicate_ids_count_as_one_document(spark):
    docs_df = make_documents(spark, ["b", "b", "a", "b", "b"], ids=[1, 1, 2, 2, None])

    result_df = exact_duplicates.find_exact_duplicates(docs_df)

    assert rows(result_df, "doc_id", "keep_id", "group_size") == [(1, 2, 2), (2, 2, 2)]


def test_empty_input_returns_no_groups(spark):
    assert rows(exact_duplicates.find_exact_duplicates(make_documents(spark, []))) == []


@settings(deadline=None, database=None)
@given(st.binary(max_size=400))
def test_chunks_reconstruct_text_and_respect_size_limits(text):
    chunks = Chunker(4, 16, 24).chunks(text)

    assert b"".join(chunks) == text
    assert all(0 < len(chunk) <= 24 for chunk in chunks)
    assert all(len(chunk) >= 4 for chunk in chunks[:-1])


def test_chunk_boundaries_depend_on_content_not_offset(monkeypatch):
    text = generate_text(0, 40_000).encode()
    chunks = Chunker().chunks(text)
    monkeypatch.setattr(exact_duplicates, "BYTES_PER_SLAB", 1000)

    assert Chunker().chunks(text) == chunks
    assert (
        len(set(chunks) - set(Chunker().chunks(b"a preface " + text)))
        <= 2
        < len(chunks) / 20
    )
