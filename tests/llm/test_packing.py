"""Tests that packed sequences contain every token exactly once, with little padding."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealmeter.llm import queries
from dealmeter.llm.differencing import partition_items, pack_windows
from dealmeter.llm.encoders import pack_ids
from dealmeter.llm.packing import pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_stored_column,
)
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.tokenizer_path(queries.PACKING_TOKENIZER)


def check_packing_and_get_padding(
    spans, texts: dict, tokenizer_path, capacity: int
) -> float:
    """Assert that the spans exactly cover the documents and sequences; return the padding ratio."""
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_path))
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    spans = spans.collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for span in sorted(spans, key=lambda row: row.start):
        assert span.start == doc_lengths[span.doc_id] and span.doc_tokens == len(
            token_ids[span.doc_id]
        )
        assert span.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[span.doc_id][span.start : span.start + span.length])
        )
        doc_lengths[span.doc_id] += span.length
    for span in sorted(spans, key=lambda row: row.offset):
        assert (
            span.offset == sequence_lengths[span.sequence_id]
            and 0 < span.length <= capacity - span.offset
        )
        sequence_lengths[span.sequence_id] += span.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    return 1 - sequence_lengths.total() / (capacity * len(sequence_lengths))


def test_query_packs_every_token_within_padding_limit(spark, typical, tokenizer_path):
    packed_df = queries.packed_sequences(spark, str(typical))

    assert (
        check_packing_and_get_padding(
            packed_df,
            read_stored_column(typical, "documents", "text"),
            tokenizer_path,
            4096,
        )
        <= 0.02
    )


def test_packs_edge_case_rows_across_batches(spark, tokenizer_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "<|endoftext|>",
        *(generate_text(n, n) for n in range(200)),
    ]
    docs_df = make_documents(
        spark, [*texts, texts[9], "no id"], [*range(len(texts)), 9, None]
    )

    packed_df = pack_documents(
        docs_df, tokenizer_path, end_id=2, capacity=64, windows_per_batch=100
    )

    packed_df = packed_df.withColumn("ids_crc32", F.crc32("token_ids"))
    assert (
        check_packing_and_get_padding(
            packed_df, dict(enumerate(texts)), tokenizer_path, 64
        )
        < 0.03
    )


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    assert (
        rows(pack_documents(make_documents(spark, []), tokenizer_path, end_id=2)) == []
    )


@pytest.mark.parametrize(
    ("ways", "loads"), [(1, [30]), (2, [14, 16]), (3, [8, 11, 11])]
)
def test_differencing_matches_textbook_partitions(ways, loads):
    lengths = [8, 7, 6, 5, 4]

    assert (
        sorted(
            sum(lengths[item] for item in items)
            for items in partition_items(lengths, ways)
        )
        == loads
    )


def test_adds_windows_before_splitting_items():
    assert [len(window) for window in pack_windows([6, 6, 6], 10, max_padding=0.5)] == [
        1,
        1,
        1,
    ]
    assert [len(window) for window in pack_windows([6, 6, 6], 10, max_padding=0.1)] == [
        2,
        2,
    ]


def test_typical_lengths_fill_windows_without_splitting():
    rng = random.Random(0)
    lengths = [min(4096, 150 + int(rng.lognormvariate(6, 1))) for _ in range(5000)]

    windows = pack_windows(lengths, 4096, max_padding=0.02)

    assert sum(map(len, windows)) == len(lengths)
    assert sum(lengths) / (4096 * len(windows)) > 0.995


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=120), st.sampled_from([0, 0.02, 0.3]))
def test_windows_contain_each_token_once_within_padding_limit(lengths, max_padding):
    windows = pack_windows(lengths, 50, max_padding)

    token_positions = [
        (span.item, span.start + offset)
        for window in windows
        for span in window
        for offset in range(span.length)
    ]
    assert sorted(token_positions) == [
        (item, offset) for item, size in enumerate(lengths) for offset in range(size)
    ]
    assert all(0 < sum(span.length for span in window) <= 50 for window in windows)
    assert len(windows) <= math.ceil(sum(lengths) / 50 / (1 - max_padding))
