"""Near-duplicate detection with MinHash LSH, signature verification and connected components.

A skewed bucket may hold a third of the corpus, so its pairs are never enumerated. Instead, the
candidates are narrowed down in four steps:

1. Deduplicate documents with identical shingle sets.
2. Compare each document with the most frequent anchor across its buckets. This costs one
   comparison per document and already connects most of any large cluster.
3. Merge the buckets that still span multiple components into candidate groups (the ``crowd``
   column). In large groups, prune documents that share too few shingles to match any other.
4. Compare the remaining documents in bounded-size tiles (pairs of blocks), across components only.
   Each tile returns only the links that merge two components.

Steps 3 and 4 never skip a pair that could change the result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.llm.components import connected_components
from dealmeter.llm.corpus import (
    TextMapper,
    drop_documents,
    keep_documents,
    map_texts,
    deduplicate_by_id,
)
from dealmeter.llm.minhash import MinHash
from dealmeter.relational.joins import lookup_join, skew_join
from dealmeter.scratch import materialize

# Approximate limits on documents and shingles per block. A tile holds two blocks.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1_000_000
# Below this group size, comparing all members is cheaper than prefiltering them.
MIN_PREFILTER_GROUP_SIZE = 64


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components of similar texts.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its cluster) and ``kept`` (whether the document has that id). Every link is verified against
    the full shingle sets.

    Null or empty texts have no shingles and never match. Texts are never truncated. Rows with a
    null id are dropped, and the rest are deduplicated by id. Empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    sketch_schema = "n_shingles long, set_digest binary, buckets array<long>"
    sketches = materialize(
        map_texts(docs, partial(_make_sketch_mapper, minhash), sketch_schema)
    )
    nonempty_sketches = sketches.where(F.col("n_shingles") > 0)
    duplicates = materialize(_find_identical_shingle_sets(nonempty_sketches))
    bucket_entries = materialize(
        _find_candidate_buckets(drop_documents(nonempty_sketches, duplicates))
    )

    shingle_schema = "size long, signature array<byte>, shingles array<long>"
    shingle_sets = materialize(
        map_texts(
            keep_documents(docs, bucket_entries),
            partial(_make_shingle_mapper, minhash),
            shingle_schema,
        )
    )
    anchor_components = connected_components(
        _find_anchor_links(bucket_entries, shingle_sets, minhash)
    )
    candidates = _prefilter_candidates(
        _build_candidate_groups(bucket_entries, anchor_components),
        shingle_sets,
        minhash,
    )
    merged_components = connected_components(
        _find_tile_links(candidates, shingle_sets, minhash)
    )

    clusters = sketches.select("doc_id", "n_shingles", F.col("doc_id").alias("node"))
    for root_mapping in (
        duplicates.toDF("node", "root"),
        anchor_components,
        merged_components,
    ):
        with_roots = lookup_join(clusters, root_mapping, "node")
        clusters = with_roots.select(
            "doc_id", "n_shingles", F.coalesce("root", "node").alias("node")
        )
    clusters = clusters.withColumnRenamed("node", "component_id")
    return clusters.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _make_sketch_mapper(minhash: MinHash) -> TextMapper:
    compute_signature = minhash.signer()

    def compute_sketch(text: bytes) -> tuple:
        shingles = minhash.shingles(text)
        _, buckets = compute_signature(shingles)
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), buckets

    return compute_sketch


def _make_shingle_mapper(minhash: MinHash) -> TextMapper:
    compute_signature = minhash.signer()

    def compute_shingle_set(text: bytes) -> tuple:
        shingles = minhash.shingles(text)
        signature, _ = compute_signature(shingles)
        return len(shingles), signature, shingles.view(np.int64)

    return compute_shingle_set


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``original``, the minimum id with the same shingle set."""
    digest_stats = sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    matches = skew_join(sketches, digest_stats.where(F.col("n") > 1), "set_digest")
    return matches.where(F.col("doc_id") != F.col("original")).select(
        "doc_id", "original"
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the entries of multi-document buckets, with each bucket's minimum id as ``anchor``."""
    bucket_entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("n")
    )
    return skew_join(
        bucket_entries, bucket_stats.where(F.col("n") > 1).drop("n"), "bucket"
    )


def _find_anchor_links(
    bucket_entries: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified links between each document and its most frequent anchor across bands."""
    pairs = materialize(
        bucket_entries.where(F.col("doc_id") != F.col("anchor"))
        .groupBy("doc_id")
        .agg(F.mode("anchor", deterministic=True).alias("anchor"))
    )
    doc_sets = pairs.join(keep_documents(shingle_sets, pairs), "doc_id")
    anchor_sets = keep_documents(shingle_sets, pairs.select("anchor").toDF("doc_id"))
    anchor_sets = anchor_sets.toDF(
        "anchor", "anchor_size", "anchor_signature", "anchor_shingles"
    )
    agreement = F.array_size(
        F.filter(F.zip_with("signature", "anchor_signature", F.equal_null), lambda x: x)
    )
    intersection_size = F.array_size(
        F.array_intersect("shingles", "anchor_shingles")
    ).cast("long")
    return (
        skew_join(doc_sets, anchor_sets, "anchor")
        .where(agreement >= minhash.min_agreement)
        .where(
            minhash.is_similar(intersection_size, F.col("size"), F.col("anchor_size"))
        )
        .select("doc_id", "anchor")
    )


def _build_candidate_groups(
    bucket_entries: DataFrame, components: DataFrame
) -> DataFrame:
    """Merge multi-component buckets into candidate groups (``crowd``, ``doc_id``, ``component``).

    Each bucket is assigned to the group keyed by its largest component. The many buckets of a
    near-duplicate cluster thus form one group, whose members are compared once, not once per band.
    """
    component_sizes = components.groupBy("root").count().toDF("component", "followers")
    members = lookup_join(
        bucket_entries.select("doc_id").distinct(),
        components.toDF("doc_id", "root"),
        "doc_id",
    )
    members = members.select("doc_id", F.coalesce("root", "doc_id").alias("component"))
    bucket_members = materialize(
        bucket_entries.drop("anchor").join(
            lookup_join(members, component_sizes, "component"), "doc_id"
        )
    )
    bucket_stats = bucket_members.groupBy("bucket").agg(
        F.max_by("component", F.struct("followers", -F.col("component"))).alias(
            "crowd"
        ),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    candidates = skew_join(bucket_members, bucket_stats.where("is_mixed"), "bucket")
    return materialize(candidates.select("crowd", "doc_id", "component").distinct())


def _prefilter_candidates(
    candidate_groups: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the group members that could link to another component, along with their ``size``.

    Filters on an upper bound of Jaccard similarity. The best possible match contains every shingle
    the document shares with other components, and is as small as that overlap and the group's
    smallest set allow. Texts that only share a passage are pruned.
    """
    member_cols = ["crowd", "doc_id", "component", "size"]
    members = candidate_groups.join(shingle_sets.select("doc_id", "size"), "doc_id")
    group_stats = members.groupBy("crowd").agg(
        F.min("size").alias("smallest"),
        (F.count("*") >= MIN_PREFILTER_GROUP_SIZE).alias("is_large"),
    )
    members = materialize(skew_join(members, group_stats, "crowd"))
    with_counts = members.join(
        _count_unshared_shingles(members.where("is_large"), shingle_sets),
        member_cols[:2],
        "left",
    )
    max_overlap = F.col("size") - F.coalesce("n_unshared", F.lit(0))
    can_link = minhash.is_similar(
        max_overlap, F.col("size"), F.greatest(max_overlap, "smallest")
    )
    return materialize(with_counts.where(can_link).select(*member_cols))


def _count_unshared_shingles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Count, per ``crowd`` and ``doc_id``, the shingles found in no other component of the group.

    Members are grouped by similarity, so most of their shingles are common to the group. These are
    removed from each set before it is exploded. For a shingle that occurs in only one document, the
    aggregation already yields the id, so only shingles repeated within a single component need to
    be joined back.
    """
    shingles = keep_documents(shingle_sets.select("doc_id", "shingles"), members)
    common_shingles = materialize(_find_common_shingles(members, shingles))
    remaining_shingle = F.explode(F.array_except("shingles", "common")).alias("shingle")
    doc_shingles = skew_join(members.join(shingles, "doc_id"), common_shingles, "crowd")
    doc_shingles = doc_shingles.select(
        "crowd", "doc_id", "component", remaining_shingle
    )
    shingle_stats = doc_shingles.groupBy("crowd", "shingle").agg(
        (F.min("component") == F.max("component")).alias("is_unshared"),
        F.when(F.count("*") == 1, F.min("doc_id")).alias("sole_holder"),
    )
    unshared_shingles = materialize(
        shingle_stats.where("is_unshared").drop("is_unshared")
    )
    is_repeated = F.col("sole_holder").isNull()
    repeated_shingles = skew_join(
        doc_shingles,
        unshared_shingles.where(is_repeated),
        ["crowd", "shingle"],
        "left_semi",
    )
    return (
        repeated_shingles.select("crowd", "doc_id")
        .union(unshared_shingles.where(~is_repeated).select("crowd", "sole_holder"))
        .groupBy("crowd", "doc_id")
        .agg(F.count("*").alias("n_unshared"))
    )


def _find_common_shingles(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return, per ``crowd``, the shingles ``common`` to two members from different components."""
    sort_key = F.struct("component", "doc_id")
    pairs = members.groupBy("crowd").agg(
        F.min(sort_key).doc_id.alias("doc_id"), F.max(sort_key).doc_id.alias("other")
    )
    pair_shingles = pairs.join(shingles, "doc_id").join(
        shingles.toDF("other", "other_shingles"), "other"
    )
    return pair_shingles.select(
        "crowd", F.array_intersect("shingles", "other_shingles").alias("common")
    )


def _find_tile_links(
    candidates: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find links between components by comparing each candidate group's blocks pairwise.

    A group's core is the component it is keyed by, and its fringe is all other components. Fringe
    blocks are numbered first, and each is paired with every later block. Core blocks are never
    paired with each other.
    """
    is_core = F.col("component") == F.col("crowd")
    block_fraction = F.greatest(
        F.lit(1 / BLOCK_DOCUMENTS), F.least(F.lit(1.0), F.col("size") / BLOCK_SHINGLES)
    )
    block_counts = candidates.groupBy("crowd").agg(
        F.ceil(F.sum(F.when(~is_core, block_fraction))).alias("n_fringe"),
        F.coalesce(F.ceil(F.sum(F.when(is_core, block_fraction))), F.lit(1)).alias(
            "n_core"
        ),
    )
    n_fringe = F.col("n_fringe")
    n_core = F.col("n_core")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_core, n_fringe + F.pmod(doc_hash, n_core)).otherwise(
        F.pmod(doc_hash, n_fringe)
    )
    n_candidate_blocks = F.when(is_core, n_fringe).otherwise(n_fringe + n_core)
    tiles = (
        skew_join(candidates, block_counts.where(n_fringe > 0), "crowd")
        .join(keep_documents(shingle_sets.drop("size"), candidates), "doc_id")
        .withColumn("block", block)
        .withColumn(
            "met",
            F.explode(
                F.array_remove(
                    F.sequence(F.lit(0), n_candidate_blocks - 1), F.col("block")
                )
            ),
        )
        .withColumns(
            {"left": F.least("block", "met"), "right": F.greatest("block", "met")}
        )
        .select("crowd", "left", "right", "block", "component", "signature", "shingles")
    )
    min_agreement = minhash.min_agreement
    return tiles.groupBy("crowd", "left", "right").applyInArrow(
        lambda tile: _compare_tile(tile, minhash, min_agreement),
        "component long, other long",
    )


def _compare_tile(tile: pa.Table, minhash: MinHash, min_agreement: int) -> pa.Table:
    """Compare a tile's left and right blocks and return the links that merge components.

    In its first tile, the left block is also compared with itself.
    """
    left = tile["left"][0].as_py()
    right = tile["right"][0].as_py()
    is_left = tile["block"].to_numpy() == left
    is_candidate = ~is_left | (right == left + 1)
    component_ids = tile["component"].to_numpy().copy()
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    shingle_lists = tile["shingles"].combine_chunks()
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    vocabulary, codes = np.unique(
        shingle_lists.flatten().to_numpy(), return_inverse=True
    )
    shingle_sets = np.split(codes, np.cumsum(sizes)[:-1])
    is_in_doc = np.zeros(len(vocabulary), bool)

    links = []
    for doc in np.flatnonzero(is_left):
        is_candidate[doc] = False
        candidates = np.flatnonzero(
            is_candidate & (component_ids != component_ids[doc])
        )
        candidates = candidates[
            (signatures[candidates] == signatures[doc]).sum(axis=1) >= min_agreement
        ]
        if not len(candidates):
            continue
        is_in_doc[shingle_sets[doc]] = True
        hits = is_in_doc[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        is_in_doc[shingle_sets[doc]] = False
        intersection_sizes = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        for matched_id in set(
            component_ids[
                candidates[
                    minhash.is_similar(
                        intersection_sizes, sizes[doc], sizes[candidates]
                    )
                ]
            ]
        ):
            links.append((component_ids[doc], matched_id))
            component_ids[component_ids == matched_id] = component_ids[doc]
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"component": endpoints[:, 0], "other": endpoints[:, 1]})
