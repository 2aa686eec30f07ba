"""The grammar scores clauses rather than words, and the model generalizes to held-out labels."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealmeter.llm import queries
from dealmeter.llm.abuse_grammar import ClauseScorer, build_abuse_grammar
from dealmeter.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from dealmeter.llm.transducers import Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    labels,
    generate_text,
    read_stored_column,
)
from tests.support import rows


# All insults and threats in this file are synthetic test data.
@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What a nice day", 0),
        ("A stupid mistake", 1),
        ("Take out the trash", 0.6),
        ("You are an idiot", 4),
        ("Idiots like you", 4),
        ("He is a stupid moron", 2 + 2),
        ("Thank you. Stupid weather", 1),
        ("You are not an idiot", 4 * 0.05),
        ("You aren’t not stupid", 4),
        ("It is not nice but you are stupid", 4),
        ("The note said you are an idiot", 4 * 0.1),
        ('The word "moron" is rude', 0.1),
        ("I will kill you", 2 * 4),
        ("I will never hurt you", 2 * 4 * 0.05),
        ("I will kill the stale process", 0),
        ("You should kill it", 0),
        ("The shoes hurt him", 0.25 * 2),
    ],
)
def test_clause_score_equals_pattern_weight(text, weight):
    _, _, evidence, _ = ClauseScorer(build_abuse_grammar(), {})(text.encode())

    assert evidence == pytest.approx(weight)


def test_composition_sums_over_intermediate_strings():
    x_or_y = Transducer.build(
        "a", 0, lambda state, _: [("x", 2.0, state), ("y", 3.0, state)]
    )
    odd_ys = Transducer.build(
        "xy", False, lambda odd, symbol: [(symbol, 1.0, odd != (symbol == "y"))], bool
    )

    assert x_or_y.then(odd_ys).weigh("aaa") == 3 * (2 * 2 * 3) + 3**3


def test_predicts_held_out_labels(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    toxic_labels = read_stored_column(input_dir, "labels", "toxic")

    scores = rows(
        queries.toxicity_scores(spark, str(input_dir)),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )

    assert [doc_id for doc_id, *_ in scores] == sorted(
        read_stored_column(input_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1) and predicted == (
            score >= 0.7
        )
    confusion_matrix = Counter(
        (toxic_labels[doc_id], pred)
        for doc_id, held_out, _, pred in scores
        if held_out and doc_id in toxic_labels
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.005 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_affect_scores(spark, typical, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = queries.read_table(spark, str(typical), "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(typical / "documents.parquet")

    assert rows(queries.toxicity_scores(spark, str(tmp_path))) == rows(
        queries.toxicity_scores(spark, str(typical))
    )


def test_learned_stem_matches_unseen_words(spark):
    texts = [
        generate_text(i, 60) + f" zorg{'abcdefgh'[i % 8]}" * 3 * (i < 24)
        for i in range(120)
    ]
    model = fit_toxicity(
        make_documents(spark, texts),
        labels(spark, "toxic", [1] * 24 + [0] * 95 + [None]),
    )

    scores = score_toxicity(
        make_documents(spark, ["You zorgish oaf", "You are not zorgish"]), model
    )

    assert [score > 0.7 for _, score in rows(scores, "doc_id", "score")] == [
        True,
        False,
    ]


def test_learns_stem_that_also_occurs_in_a_few_clean_texts(spark):
    toxic_texts = [generate_text(i, 60) + f" zorg{'abcd'[i % 4]}" for i in range(40)]
    clean_texts = [generate_text(i, 60) + " zorgz" * (i < 48) for i in range(40, 200)]

    model = fit_toxicity(
        make_documents(spark, toxic_texts + clean_texts),
        labels(spark, "toxic", [1] * 40 + [0] * 160),
    )

    assert model.terms["zorg-"] == "insult" and "zorga" not in model.terms


def test_scores_edge_case_rows_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000) + ". You idiot",
        "You moron! You idiot!",
        "You moron! You idiot!",
    ]

    scores = rows(score_toxicity(make_documents(spark, texts, [None, *range(7), 9, 9])))

    assert all(
        0 < score < 0.1 and worst_clause is None
        for _, score, _, _, worst_clause in scores[:-3]
    )
    assert scores[-3][2:] == (1, 4.0, "you idiot")
    assert (
        scores[-1] == scores[-2]
        and scores[-1][1] > 0.7
        and scores[-1][4] == "you moron"
    )


def test_fit_returns_default_model_without_toxic_examples(spark):
    empty_df = make_documents(spark, [])

    assert fit_toxicity(empty_df, labels(spark, "toxic", [])) == ToxicityModel()
    assert (
        fit_toxicity(make_documents(spark, ["a", None]), labels(spark, "toxic", [0, 0]))
        == ToxicityModel()
    )
    assert rows(score_toxicity(empty_df)) == []
