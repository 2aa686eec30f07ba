"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import pytest

from dealmeter.llm import corpus, near_duplicates, queries
from dealmeter.llm.components import connected_components
from dealmeter.llm.minhash import MinHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    make_documents,
    generate_text,
)
from tests.support import assert_same_table, rows


def brute_force_near_duplicates(
    texts: list[str | None], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_words + 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    roots = list(range(len(texts)))
    for (id_a, a), (id_b, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            roots[id_a] != roots[id_b]
            and a
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            low, high = sorted((roots[id_a], roots[id_b]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words[: len(words) - rng.choice([0, 0, 5, 15])])


def test_query_matches_sql_definition(spark, typical):
    result = queries.near_duplicate_groups(spark, str(typical)).toArrow()

    assert_same_table(result, run_sql_definition(typical, "near_duplicate_groups"))


def test_large_cluster_near_threshold_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(1)
    cluster = [
        apply_random_edits(generate_text(0, 150), rng, rng.randint(2, 6))
        for _ in range(300)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(25),
            lambda text, _: apply_random_edits(text, rng, 2),
            initial=generate_text(1, 400),
        )
    )
    shared_prefix_texts = [
        generate_text(2, 80) + " " + generate_text(seed, rng.randint(3, 30))
        for seed in range(10, 110)
    ]
    texts = [
        *cluster,
        *edit_chain,
        *shared_prefix_texts,
        *EDGE_CASE_TEXTS * 2,
        "TWO  WORDS",
        *[generate_text(3, 30_000)] * 2,
    ]
    rng.shuffle(texts)

    result_df = near_duplicates.find_near_duplicates(
        make_documents(spark, texts), MinHash(3, 85)
    )

    assert rows(result_df) == brute_force_near_duplicates(texts, 3, 85)


def test_prefilter_counts_exact_overlap_without_exploding_common_shingles(
    spark, monkeypatch
):
    rng = random.Random(2)
    common_shingles = list(range(1000, 1500))
    doc_shingles = [
        [*common_shingles, -doc_id - 1, 2000 + doc_id // 3, *rng.sample(range(200), 3)]
        for doc_id in range(90)
    ]
    shingles_df = spark.createDataFrame(
        [
            (doc_id, len(shingles), shingles)
            for doc_id, shingles in enumerate(doc_shingles)
        ],
        "doc_id long, size long, shingles array<long>",
    )
    clusters_df = shingles_df.selectExpr(
        "0L AS crowd", "doc_id", "doc_id div 3 AS component"
    )
    dataframe_cls, row_counts = type(shingles_df), []
    original_group_by = dataframe_cls.groupBy

    def spy_group_by(self, *keys):
        if "shingle" in self.columns:
            row_counts.append(self.count())
        return original_group_by(self, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", spy_group_by)
    candidates_df = near_duplicates._prefilter_candidates(
        clusters_df, shingles_df, MinHash(percent=99)
    )

    def count_overlap(doc_id: int) -> int:
        other_shingles = (
            shingles
            for other_id, shingles in enumerate(doc_shingles)
            if other_id // 3 != doc_id // 3
        )
        return len(set(doc_shingles[doc_id]) & set().union(*other_shingles))

    expected = [
        (doc_id,)
        for doc_id in range(90)
        if 100 * count_overlap(doc_id) >= 99 * (1010 - count_overlap(doc_id))
    ]
    assert 0 < len(expected) < 90
    assert rows(candidates_df, "doc_id") == expected
    assert 0 < max(row_counts) <= 5 * 90


def test_threshold_is_inclusive_and_duplicate_ids_count_once(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [word.upper() + "x" for word in words]
    texts = [
        " ".join(doc_words)
        for doc_words in (
            words,
            words[:84],
            other_words,
            other_words[:83],
            other_words[:83],
            words,
        )
    ]

    result_df = near_duplicates.find_near_duplicates(
        make_documents(spark, texts, [-7, 2**62, 3, 4, 4, None])
    )

    assert rows(result_df) == [
        (-7, 100, -7, True),
        (3, 100, 3, True),
        (4, 79, 4, True),
        (2**62, 80, -7, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicates.find_near_duplicates(make_documents(spark, []))) == []


def test_long_shuffled_path_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [*itertools.pairwise(nodes), (100, 101), (101, 100), (200, 200)]

    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )

    assert rows(components_df) == [*((node, 0) for node in range(1, 60)), (101, 100)]


@pytest.mark.parametrize("percent", [70, 80, 85, 95])
def test_pairs_at_threshold_share_lsh_bucket_and_pass_verification(percent):
    minhash = MinHash(shingle_words=1, percent=percent)
    compute_signature = minhash.signer()
    min_agreement = minhash.min_agreement
    similarities = []
    for pair_id in range(300):
        words = [b"%d-%d" % (pair_id, i) for i in range(100)]
        (signature_a, buckets_a), (signature_b, buckets_b) = (
            compute_signature(minhash.shingles(b" ".join(words[:n])))
            for n in (100, percent)
        )
        similarities.append((signature_a == signature_b).mean())
        assert (buckets_a == buckets_b).any() and (
            signature_a == signature_b
        ).sum() >= min_agreement

    assert sum(similarities) / len(similarities) == pytest.approx(
        percent / 100, abs=0.01
    )
