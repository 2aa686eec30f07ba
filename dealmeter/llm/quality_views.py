"""Two disjoint feature views of a document, used for co-training.

The content view has word-level features and ignores page layout. The metadata view has features a
crawler can record without parsing words: source, language, size, layout and compressibility.
"""

from __future__ import annotations

import math
import operator
import string
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter.llm.corpus import map_texts

WORD_BUCKETS = 32
SOURCE_BUCKETS, LANGUAGE_BUCKETS = 16, 8
# Smoothing terms added to ratio denominators to avoid extreme values for very short texts.
PADDING_WORDS, PADDING_BYTES = 8, 48

_BYTE_CLASSES = [
    np.frombuffer(chars.encode(), np.uint8)
    for chars in (string.ascii_uppercase, string.digits, "#$%&*<>@[]^_{|}~", "!?", "\n")
]
_PUNCTUATION = b".,;:'\"()-"


def build_feature_views(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``has_words`` and the feature arrays ``content`` and ``metadata``."""
    schema = "has_words boolean, content array<float>, layout array<float>"
    features = map_texts(
        docs.select("doc_id", "source", "lang", "n_chars", "text"),
        lambda: _extract_features,
        schema,
    )
    log_size = F.log1p(F.greatest("n_chars", F.lit(0))) / 10
    metadata = F.concat(
        "layout",
        F.array(log_size.cast("float")),
        _one_hot("source", SOURCE_BUCKETS),
        _one_hot("lang", LANGUAGE_BUCKETS),
    )
    return features.select("doc_id", "has_words", "content", metadata.alias("metadata"))


def _one_hot(col_name: str, n_buckets: int) -> Column:
    """One-hot encode a hashed category, scaled down so it takes many labels to affect the model."""
    bucket = F.pmod(F.xxhash64(col_name), F.lit(n_buckets))
    indices = F.sequence(F.lit(0), F.lit(n_buckets - 1))
    return F.transform(
        indices, lambda i: F.when(i == bucket, 0.1).otherwise(0).cast("float")
    )


def _extract_features(text: bytes) -> tuple[bool, np.ndarray, np.ndarray]:
    return (
        bool(text.strip()),
        _content_features(text).astype(np.float32),
        _layout_features(text).astype(np.float32),
    )


def _content_features(text: bytes) -> np.ndarray:
    """Return the square roots of smoothed word-level frequencies.

    Covers consecutive duplicate words, repeated trigrams, words that start or end with a
    non-letter, and each word hash bucket.
    """
    words = text.lower().translate(None, _PUNCTUATION).split()
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    trigram_hashes = np.sort((hashes[:-2] << 30) + (hashes[1:-1] << 15) + hashes[2:])
    first_bytes, last_bytes = (
        np.frombuffer(bytes(map(operator.itemgetter(i), words)), np.uint8)
        for i in (0, -1)
    )
    counts = [
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]),
        np.count_nonzero(~_is_letter(first_bytes)),
        np.count_nonzero(~_is_letter(last_bytes)),
        *np.bincount(hashes % WORD_BUCKETS, minlength=WORD_BUCKETS),
    ]
    return np.sqrt(np.array(counts) / (len(words) + PADDING_WORDS))


def _is_letter(lower_bytes: np.ndarray) -> np.ndarray:
    return (lower_bytes >= ord("a")) & (lower_bytes <= ord("z")) | (lower_bytes >= 0x80)


def _layout_features(text: bytes) -> np.ndarray:
    """Return the square roots of byte class frequencies, plus compression savings features."""
    smoothed_size = len(text) + PADDING_BYTES
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    sqrt_freqs = [
        math.sqrt(histogram[codes].sum() / smoothed_size) for codes in _BYTE_CLASSES
    ]
    compression_savings = (
        max(0, len(text) - len(zlib.compress(text, 1))) / smoothed_size
    )
    return np.array([*sqrt_freqs, compression_savings, compression_savings**4])
