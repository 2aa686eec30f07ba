"""Tests that chunked encoding produces the same tokens as encoding the full text."""

from __future__ import annotations

import itertools

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from dealmeter.llm import queries
from dealmeter.llm.encoders import TokenizerFile, pack_ids
from dealmeter.llm.token_counts import count_tokens, encode_in_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_stored_column,
)
from tests.support import physical_plan, rows

FRAGMENTS = [" ", "   ", "\n", "\t", " ", "\x1c", "a" * 30, *"▁éÉßÿİΣ😀𐍈漢́.,!'7"]
FRAGMENTS += [
    "the",
    "Inter",
    "nation",
    "'s",
    "'LL",
    "###",
    "<s>",
    "<|endoftext|>",
    "J̌",
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=40, max_size=200).map(
    "".join
)


@pytest.fixture(
    scope="module",
    params=["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"],
)
def encoder(request):
    return TokenizerFile.read(queries.tokenizer_path(request.param)).load()


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_path(queries.COUNTING_TOKENIZER)


def reference_token_counts(model_path, documents: list[tuple]) -> list[tuple]:
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    counts = [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in documents
    ]
    return [
        (doc_id, n_bytes, n_tokens, n_tokens > 4096)
        for doc_id, n_bytes, n_tokens in counts
    ]


def test_query_matches_sentencepiece_counts(spark, typical, model_path):
    documents = sorted(read_stored_column(typical, "documents", "text").items())

    result_df = queries.token_counts(spark, str(typical))

    assert rows(result_df.drop("n_chunks")) == reference_token_counts(
        model_path, documents
    )
    assert "Exchange" not in physical_plan(result_df)


def test_counts_match_reference_for_edge_case_rows_and_long_texts(spark, model_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        "a " * 4095 + "a",
        "a " * 4096 + "a",
        "twice",
        "twice",
    ]
    ids = [None, *range(len(texts) - 3), 99, 99]

    result = rows(count_tokens(make_documents(spark, texts, ids), model_path))

    assert [row[:4] for row in result] == reference_token_counts(
        model_path, list(zip(ids, texts))
    )
    assert max(row[4] for row in result) > 10


def test_empty_input_returns_no_counts(spark, model_path):
    assert rows(count_tokens(make_documents(spark, []), model_path)) == []


@settings(deadline=None, database=None, max_examples=150)
@given(text=TRICKY_TEXTS, chunk=st.integers(9, 60), overlap=st.integers(1, 8))
def test_chunked_encoding_matches_full_text_encoding(encoder, text, chunk, overlap):
    assert list(
        itertools.chain(*encode_in_chunks(encoder, text, chunk, overlap))
    ) == encoder.ids(text)


def test_overlap_expands_when_no_boundary_is_found(encoder):
    text = generate_text(0, 100) + "a" * 3001 + " " * 777 + generate_text(1, 2000)

    token_chunks = list(encode_in_chunks(encoder, text, 200, 50))

    assert list(itertools.chain(*token_chunks)) == encoder.ids(text)
    assert 20 < len(token_chunks) < len(text) // 200 - 10


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        TRICKY_TEXTS | st.text(st.characters(max_codepoint=0x17F)), max_size=3
    )
)
@example(
    texts=[
        f"{chr(codepoint)} a{chr(codepoint)} {chr(codepoint)}b."
        for codepoint in range(0x180)
    ]
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    packed = encoder.packed_ids(pa.array(texts, pa.string()))

    assert packed.to_pylist() == [pack_ids(encoder.ids(text)) for text in texts]
