"""Exact duplicate detection using content-defined chunking.

A rolling hash determines each text's chunk boundaries, and each chunk gets an id. The ordered list
of chunk ids is the text's recipe, a few hundred times smaller than the text. Two texts are equal if
and only if their recipes are, because ids are verified against the chunk bytes wherever a hash
collision could affect the result. Full texts are never grouped or sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmeter.llm.corpus import keep_documents, map_texts, deduplicate_by_id
from dealmeter.relational.joins import lookup_join, skew_join
from dealmeter.scratch import materialize

HASH_WINDOW = 32
BYTES_PER_SLAB = 1 << 18
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class Chunker:
    """Splits texts with a gear hash, so that shared content gets the same chunk boundaries.

    Attributes:
        min_bytes: Minimum size of every chunk except the last.
        mean_bytes: Average distance between candidate chunk boundaries.
        max_bytes: Maximum chunk size, at which a boundary is forced.
        fingerprint_bits: Fingerprint width. Fewer bits mean more verification, not less accuracy.
    """

    min_bytes: int = 512
    mean_bytes: int = 2048
    max_bytes: int = 16384
    fingerprint_bits: int = 63

    def __post_init__(self) -> None:
        if not 0 < self.min_bytes < self.mean_bytes <= self.max_bytes:
            raise ValueError("the sizes must be positive and rising")
        if not 0 < self.fingerprint_bits < 64:
            raise ValueError("a fingerprint has 1 to 63 bits")

    def chunks(self, text: bytes) -> list[bytes]:
        """Split the text into consecutive chunks. Empty text has no chunks."""
        chunks, start = [], 0
        for boundary in (*self._allowed_cuts(text), len(text)):
            while boundary - start >= self.min_bytes or start < boundary == len(text):
                end = min(boundary, start + self.max_bytes)
                chunks.append(text[start:end])
                start = end
        return chunks

    def recipe(self, text: bytes) -> tuple[str, list[int]]:
        """Return the SHA-256 of the normalised text and the fingerprints of its chunks."""
        text = text.lower()
        return hashlib.sha256(text).hexdigest(), self._fingerprints(self.chunks(text))

    def contents(self, text: bytes) -> tuple[list[int], list[bytes]]:
        """Return the fingerprints and bytes of the normalised text's chunks."""
        chunks = self.chunks(text.lower())
        return self._fingerprints(chunks), chunks

    def _fingerprints(self, chunks: list[bytes]) -> list[int]:
        return [
            xxhash.xxh3_64_intdigest(chunk) >> (64 - self.fingerprint_bits)
            for chunk in chunks
        ]

    def _allowed_cuts(self, text: bytes) -> Iterator[int]:
        """Yield offsets where the hash of the last ``HASH_WINDOW`` bytes is below the threshold."""
        data = np.frombuffer(text, np.uint8)
        for start in range(self.min_bytes - 1, len(data), BYTES_PER_SLAB):
            overlap = min(start, HASH_WINDOW - 1)
            rolling_hashes = _GEAR_TABLE.take(
                data[start - overlap : start + BYTES_PER_SLAB]
            )
            span = 1
            while span < HASH_WINDOW:
                rolling_hashes[span:] += rolling_hashes[:-span] << np.uint32(span)
                span *= 2
            is_boundary = rolling_hashes[overlap:] < 2**32 // self.mean_bytes
            yield from (np.flatnonzero(is_boundary) + start + 1).tolist()


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose texts are equal after lower-casing A-Z.

    Returns one row per document: ``doc_id``, ``keep_id`` (the maximum id in its group),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and ``n_chunks``.

    Null and empty texts form one group. Texts are never truncated. Rows with a null id are dropped,
    and rows with the same id are deduplicated. Empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    recipes = materialize(
        map_texts(
            docs, lambda: chunker.recipe, "text_sha256 string, recipe array<long>"
        )
    )
    recipes = _resolve_hash_collisions(
        recipes, keep_documents(docs, _find_duplicate_candidates(recipes)), chunker
    )
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("last"), F.count("*").alias("n")
    )
    keep_id = F.coalesce("last", "doc_id")
    return lookup_join(recipes, groups.where(F.col("n") > 1), "recipe").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
        F.array_size("recipe").cast("long").alias("n_chunks"),
    )


def _find_duplicate_candidates(recipes: DataFrame) -> DataFrame:
    """Find documents with no fingerprint unique to them. No other document can be a duplicate."""
    fingerprints = recipes.select("doc_id", F.explode("recipe").alias("fingerprint"))
    id_ranges = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    unique_docs = (
        id_ranges.where(F.col("doc_id") == F.col("last")).select("doc_id").distinct()
    )
    return recipes.select("doc_id").join(unique_docs, "doc_id", "left_anti")


def _resolve_hash_collisions(
    recipes: DataFrame, candidates: DataFrame, chunker: Chunker
) -> DataFrame:
    """Rewrite the candidates' recipes so that chunks share an id only if their bytes are equal.

    Each task shuffles a chunk's bytes once, however many copies it reads. When chunks collide, the
    first in byte order keeps the fingerprint as its id and the others get unique negative ids.
    """
    contents = map_texts(
        candidates,
        lambda: chunker.contents,
        "fingerprint array<long>, chunk array<binary>",
    )
    chunks = contents.select(
        "doc_id", F.posexplode(F.arrays_zip("fingerprint", "chunk"))
    )
    chunks = chunks.select("doc_id", "pos", "col.*")
    collisions = materialize(
        chunks.select("fingerprint", "chunk")
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk")),
        )
        .where(F.col("place") > 1)
        .select(
            "fingerprint",
            "chunk",
            (-1 - F.monotonically_increasing_id()).alias("rival_id"),
        )
    )
    if collisions.isEmpty():
        return recipes
    chunk_entry = F.struct(
        "pos", F.coalesce("rival_id", "fingerprint").alias("identifier")
    )
    verified = (
        lookup_join(chunks, collisions, ["fingerprint", "chunk"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(chunk_entry))["identifier"].alias("verified"))
    )
    corrected = recipes.join(verified, "doc_id", "left")
    return materialize(
        corrected.select(
            "doc_id", "text_sha256", F.coalesce("verified", "recipe").alias("recipe")
        )
    )
