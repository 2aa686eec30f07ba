"""Tests that quality metrics match a Python reference and rule learning recovers known rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from dealmeter.llm import queries
from dealmeter.llm.decision_lists import Condition, Example, learn_rules
from dealmeter.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    labels,
    generate_text,
    read_stored_column,
)
from tests.support import physical_plan, rows


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_query_matches_reference_without_shuffles_or_python_udfs(spark, typical):
    texts = read_stored_column(typical, "documents", "text")

    result_df = queries.quality_rule_verdicts(spark, str(typical))

    result = rows(result_df)
    assert [row[:7] for row in result] == [
        (doc_id, *reference_quality_metrics(texts[doc_id])) for doc_id in sorted(texts)
    ]
    assert all(
        is_kept == (not base_failed and rule is None)
        for *_, base_failed, is_kept, rule in result
    )
    assert not re.search("Exchange|Python|Arrow", physical_plan(result_df))


def test_metrics_match_reference_for_edge_case_rows(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "l\n\n\nl\nl\r\n \n \nl",
        "<#>|",
        generate_text(0, 60_000),
    ]
    texts += [
        " ".join(unique_words[:n] + ["a"] * m)
        for n, m in [(49, 0), (50, 0), (25, 25), (25, 26)]
    ]
    texts, ids = [*texts, texts[-1]], [None, *range(len(texts) - 1), len(texts) - 2]

    result = rows(apply_quality_rules(make_documents(spark, texts, ids), []))

    assert [row[:7] for row in result] == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in zip(ids, texts)
    ]
    assert [row[7] for row in result[-5:]] == [False, True, True, False, False]


def test_rules_generalize_to_held_out_labels(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, dataset_dir, name) for name in ("documents", "labels")
    )

    rules = learn_quality_rules(
        docs_df, labels_df.where("doc_id % 4 > 0"), max_labelled=1500
    )

    result_df = apply_quality_rules(
        docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), rules
    )
    confusion_matrix = Counter(
        rows(result_df.join(labels_df, "doc_id"), "base_failed", "quality", "kept")
    )
    assert confusion_matrix[False, 1, False] < 0.01 * confusion_matrix[False, 1, True]
    assert confusion_matrix[False, 0, True] < 0.05 * confusion_matrix[False, 0, False]


def test_reports_first_matching_rule(spark):
    rules = [
        (Condition("symbols_per_word", True, 1.0),),
        (Condition("mean_word_length", False, 2.0),),
    ]

    result_df = apply_quality_rules(make_documents(spark, ["##", "#", "#ab"]), rules)

    assert rows(result_df, "doc_id", "rejected_by") == [
        (0, "symbols_per_word > 1"),
        (1, "mean_word_length <= 2"),
        (2, None),
    ]


def test_sequential_covering_recovers_known_rules_despite_label_noise():
    rng, examples = random.Random(0), []
    for _ in range(1500):
        features = {name: rng.random() for name in "abcd"}
        matches_rule = features["a"] > 0.8 or (
            features["b"] <= 0.3 and features["c"] > 0.6
        )
        examples.append(Example(features, matches_rule or rng.random() < 0.005))

    first_rule, second_rule, *_ = learn_rules(examples)

    assert [condition[:2] for condition in (*first_rule, *sorted(second_rule))] == [
        ("a", True),
        ("b", False),
        ("c", True),
    ]
    assert [
        condition.threshold for condition in (*first_rule, *sorted(second_rule))
    ] == pytest.approx([0.8, 0.3, 0.6], abs=0.02)


def test_learns_no_rules_unless_both_classes_are_present(spark):
    docs_df = make_documents(spark, [generate_text(seed, 80) for seed in range(6)])

    assert (
        learn_quality_rules(docs_df, labels(spark, "quality", [0] * 5 + [None])) == []
    )
    assert (
        learn_quality_rules(make_documents(spark, []), labels(spark, "quality", []))
        == []
    )
    assert rows(apply_quality_rules(make_documents(spark, []), [])) == []
