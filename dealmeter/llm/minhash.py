"""Shingling, MinHash signatures and LSH banding for a given Jaccard similarity threshold."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import xxhash

SHINGLES_PER_BATCH = 256
_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and hashing for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity for two shingle sets to match, in percent.
        rows_per_band: Number of MinHash values that must match for two sets to share a bucket.
        miss_rate: False negative rate for a pair exactly at the threshold. Applies separately to
            banding and to the signature agreement check, and determines the number of bands.
        seed: Random seed for the hash functions.
    """

    shingle_words: int = 5
    percent: int = 80
    rows_per_band: int = 6
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.rows_per_band) < 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "the sizes must be positive, and miss_rate between 0 and 1"
            )
        if not 0 < self.percent < 100:
            raise ValueError("percent must lie between 0 and 100")

    @property
    def n_hashes(self) -> int:
        """Signature length needed to meet the miss rate, rounded up to whole bands."""
        band_match_prob = (self.percent / 100) ** self.rows_per_band
        return self.rows_per_band * math.ceil(
            math.log(self.miss_rate) / math.log1p(-band_match_prob)
        )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature positions, computed as a binomial quantile."""
        n, p, cdf = self.n_hashes, self.percent / 100, 0.0
        for k in range(n):
            cdf += math.exp(
                math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            )
            if cdf > self.miss_rate:
                return k
        return n

    def is_similar(self, intersection_size, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
        ``shingle_words`` words produces a single shingle, and a text without words produces none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(1, min(self.shingle_words, len(word_hashes)))
        n_shingles = len(word_hashes) - width + 1
        hashes = word_hashes[:n_shingles]
        for offset in range(1, width):
            hashes = hashes * _SHINGLE_BASE + word_hashes[offset : offset + n_shingles]
        hashes = np.sort(hashes)
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def signer(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function that maps a shingle set to its signature and one LSH bucket per band.

        The hash functions come from the universal family ``a * x + b`` modulo 2**64, with odd ``a``.
        Buckets use the full 64-bit MinHash values, while the signature keeps one byte of each.
        """
        coefficients = np.random.default_rng(self.seed).integers(
            2**64, size=(2, self.n_hashes), dtype="u8"
        )
        multipliers = coefficients[0] | np.uint64(1)
        increments = coefficients[1]
        buffer = np.empty((SHINGLES_PER_BATCH, len(multipliers)), np.uint64)

        def compute_signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            min_hashes = np.full(len(multipliers), 2**64 - 1, np.uint64)
            for start in range(0, len(shingles), SHINGLES_PER_BATCH):
                batch = shingles[start : start + SHINGLES_PER_BATCH, None]
                hashes = np.multiply(batch, multipliers, out=buffer[: len(batch)])
                hashes += increments
                np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
            signature = (min_hashes >> np.uint64(16)).astype(np.int8)
            return signature, min_hashes.reshape(-1, self.rows_per_band).sum(
                axis=1
            ).view(np.int64)

        return compute_signature
