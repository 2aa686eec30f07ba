"""Pack documents into training sequences with little padding.

Each task tokenizes its documents in input order and packs them one batch at a time using multiway
differencing. Packing needs no shuffle, memory is bounded by the batch size, and any upstream
ordering of the corpus is preserved across batches.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dealmeter.llm.corpus import deduplicate_by_id, text_or_empty
from dealmeter.llm.differencing import Span, pack_windows
from dealmeter.llm.encoders import Encoder, TokenizerFile, pack_ids

ID_BYTES = 4
# Approximate limit on the text tokenized at once. Tokenization uses six times this much memory.
SLICE_BYTES = 16 << 20
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("token_ids", pa.binary())]
)


class _Piece(NamedTuple):
    doc_id: int
    doc_tokens: int
    start: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.02,
    windows_per_batch: int = 1024,
) -> DataFrame:
    """Tokenize each ``text``, append EOS token ``end_id`` and pack into sequences of ``capacity``.

    Returns one row per document piece: ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous from 0) and
    ``token_ids`` (little-endian uint32 values). Every token belongs to exactly one piece.

    A document is split only if it exceeds ``capacity``, or to keep a batch's padding within the
    fraction ``max_padding`` or below one sequence. Sequence ids are unique but not consecutive.
    They depend on the input's partitioning and row order, so pass a materialized table to keep them
    deterministic across task retries.

    A null or empty text produces only the EOS token. Pieces of equal length are taken in row order.
    Rows with a null id are dropped, and the rest are deduplicated by id. Empty input returns an
    empty result.
    """
    if min(capacity, windows_per_batch) < 1 or not 0 <= max_padding < 1:
        raise ValueError("the sizes must be positive, and max_padding a share below 1")
    tokenizer = TokenizerFile.read(tokenizer_path)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_into_pieces(
            batches, tokenizer.load(), pack_ids([end_id]), capacity
        )
        sequence_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in _batch_pieces(pieces, windows_per_batch * capacity * ID_BYTES):
            lengths = [len(piece.ids) // ID_BYTES for piece in batch]
            yield _build_record_batch(
                batch, pack_windows(lengths, capacity, max_padding), sequence_ids
            )
        # Release unused Arrow memory, since the Python worker is reused for other tasks.
        pa.default_memory_pool().release_unused()

    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(pack_partition, from_arrow_schema(_SCHEMA))


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_bytes: bytes, capacity: int
) -> Iterator[_Piece]:
    """Tokenize each document, append the EOS token and yield pieces of up to ``capacity`` tokens."""
    for batch in _slice_batches(batches):
        for doc_id, packed_ids in zip(
            batch["doc_id"].to_pylist(), encoder.packed_ids(batch["text"])
        ):
            token_ids = packed_ids.as_py() + eos_bytes
            n_tokens = len(token_ids) // ID_BYTES
            for start in range(0, n_tokens, capacity):
                yield _Piece(
                    doc_id, n_tokens, start, _slice_ids(token_ids, start, capacity)
                )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = 1 + batch.num_rows // (1 + batch.nbytes // SLICE_BYTES)
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def _batch_pieces(pieces: Iterable[_Piece], max_bytes: int) -> Iterator[list[_Piece]]:
    """Group consecutive pieces into batches with at most ``max_bytes`` of token ids."""
    batch, batch_bytes = [], 0
    for piece in pieces:
        if batch_bytes + len(piece.ids) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(piece)
        batch_bytes += len(piece.ids)
    if batch:
        yield batch


def _build_record_batch(
    pieces: list[_Piece], windows: list[list[Span]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece_index, start, length in window:
            piece = pieces[piece_index]
            token_ids = _slice_ids(piece.ids, start, length)
            rows.append(
                (
                    piece.doc_id,
                    piece.start + start,
                    length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                    token_ids,
                )
            )
            offset += length
    return pa.record_batch(
        list(map(pa.array, zip(*rows), _SCHEMA.types)), schema=_SCHEMA
    )


def _slice_ids(token_ids: bytes, start: int, length: int) -> bytes:
    return token_ids[start * ID_BYTES : (start + length) * ID_BYTES]
