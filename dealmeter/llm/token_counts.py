"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer needs about 100 times a text's size in memory, so large texts are encoded in overlapping
chunks. Tokens near a chunk's edges may differ from those of the full text. Adjacent chunks are
therefore spliced inside their overlap, at a boundary that is

- stable: the encoder guarantees that no token can span it, so neither side affects the other, and
- common: both chunks end a token there, and agree on the tokens before and after it.

If the overlap has no such boundary, it is doubled and both chunks are re-encoded.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.llm.corpus import TextMapper, map_texts
from dealmeter.llm.encoders import Encoder, TokenizerFile

# Number of tokens on each side of a splice point that must match in both chunks.
BOUNDARY_CHECK_TOKENS = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    limit: int = 4096,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Count the tokens in each ``text``, with the same result as tokenizing it in one pass.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens) and ``n_chunks``. No shuffle is required.

    Null or empty texts have no tokens. Null and duplicate ids pass through unchanged. Empty input
    produces an empty result.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    tokenizer = TokenizerFile.read(tokenizer_path)

    def build_counter() -> TextMapper:
        encoder = tokenizer.load()

        def count(text: bytes) -> tuple[int, int, int]:
            chunks = encode_in_chunks(
                encoder, text.decode(errors="replace"), chunk_chars, overlap_chars
            )
            lengths = [len(token_ids) for token_ids in chunks]
            return len(text), sum(lengths), len(lengths)

        return count

    counts = map_texts(
        docs.select("doc_id", "text"),
        build_counter,
        "n_bytes long, n_tokens long, n_chunks long",
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of the full text, one list per chunk.

    A span with no stable boundary, such as one very long word, is encoded as a single chunk.
    """
    if len(text) <= chunk_chars + overlap_chars:
        yield encoder.ids(text)
        return
    left = _Chunk(encoder, text, 0, chunk_chars + overlap_chars)
    start_index = 0
    overlap = overlap_chars
    while left.end < len(text):
        right = _Chunk(encoder, text, left.end - overlap, left.end + chunk_chars)
        splice = _find_splice(encoder, text, left, right)
        if splice is None:
            left = _Chunk(encoder, text, left.start, left.end + overlap)
            overlap *= 2
        else:
            yield left.ids[start_index : left.tokens_before(splice)]
            left = right
            start_index = right.tokens_before(splice)
            overlap = overlap_chars
    yield left.ids[start_index:]


class _Chunk:
    """The tokens of ``text[start:end]``, indexed by character offset in the full text."""

    def __init__(self, encoder: Encoder, text: str, start: int, end: int) -> None:
        self.start, self.end = start, min(end, len(text))
        self.ids, self._spans = encoder.tokens(text[start:end])

    def token_ends(self) -> Iterator[int]:
        """Return the end offset of each token, in order."""
        return (self.start + end for _, end in self._spans)

    def tokens_before(self, offset: int) -> int:
        """Return the number of tokens that start before ``offset``."""
        return bisect_right(self._spans, offset - self.start - 1, key=itemgetter(0))

    def around(self, offset: int) -> list[tuple[int, int]]:
        """Return (id, end offset) for up to ``BOUNDARY_CHECK_TOKENS`` tokens on each side."""
        index = self.tokens_before(offset)
        window = slice(
            max(0, index - BOUNDARY_CHECK_TOKENS), index + BOUNDARY_CHECK_TOKENS
        )
        return [
            (token_id, self.start + end)
            for token_id, (_, end) in zip(self.ids[window], self._spans[window])
        ]


def _find_splice(
    encoder: Encoder, text: str, left: _Chunk, right: _Chunk
) -> int | None:
    """Return the first stable common boundary in the overlap of two chunks, or None."""
    for offset in right.token_ends():
        if offset >= left.end:
            break
        context = right.around(offset)
        is_common = len(
            context
        ) == 2 * BOUNDARY_CHECK_TOKENS and context == left.around(offset)
        if is_common and encoder.separates(text[offset - 1], text[offset]):
            return offset
    return None
