"""Tests that co-training is accurate with few labels and exchanges correct pseudo-labels."""

from __future__ import annotations

from collections import Counter

from dealmeter.llm import queries
from dealmeter.llm.corpus import sample_labelled
from dealmeter.llm.quality_classifier import (
    CoTrainingConfig,
    classify_quality,
    co_train,
)
from dealmeter.llm.quality_views import build_feature_views
from dealmeter.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    labels,
    generate_text,
    read_stored_column,
    make_table,
)
from tests.support import rows


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    docs_df, labels_df = (
        queries.read_table(spark, str(dataset_dir), name)
        for name in ("documents", "labels")
    )
    true_labels = read_stored_column(dataset_dir, "labels", "quality")

    scores = rows(
        classify_quality(docs_df, labels_df.where("doc_id % 11 = 0")),
        "doc_id",
        "score",
        "kept",
    )

    held_out = [
        (true_labels[doc_id], score, is_kept)
        for doc_id, score, is_kept in scores
        if doc_id % 11 and doc_id in true_labels
    ]
    confusion_matrix = Counter((label, is_kept) for label, _, is_kept in held_out)
    assert len(scores) == docs_df.count()
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
    assert (
        sum((label - score) ** 2 for label, score, _ in held_out) / len(held_out) < 0.01
    )


def test_each_view_receives_new_pseudo_labels_for_both_classes(spark, typical):
    docs_df, labels_df = (
        queries.read_table(spark, str(typical), name)
        for name in ("documents", "labels")
    )
    true_labels = read_stored_column(typical, "labels", "quality")

    views = co_train(
        materialize(build_feature_views(docs_df)),
        labels_df.where("doc_id % 3 = 0"),
        CoTrainingConfig(exchanged=100),
    )

    assert [view.name for view in views] == ["content", "metadata"]
    for view in views:
        pseudo_labels = {example.doc_id: example.label for example in view.taught}
        label_checks = [
            doc_id % 3 > 0 and true_labels[doc_id] == label
            for doc_id, label in pseudo_labels.items()
            if doc_id in true_labels
        ]
        assert 200 < len(pseudo_labels) == len(view.taught) < 400
        assert set(pseudo_labels.values()) == {0, 1} and sum(label_checks) > 0.97 * len(
            label_checks
        )


def test_scores_edge_case_rows(spark):
    # The low-quality documents are synthetic.
    texts = [
        generate_text(doc_id, 100).replace(" ", "### " if doc_id < 10 else " ")
        for doc_id in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(0, 60_000), texts[0], texts[20]]
    docs_df = make_documents(spark, texts, [*range(48), 0, None])

    scores = rows(
        classify_quality(
            docs_df, labels(spark, "quality", [0] * 10 + [1] * 29 + [None])
        )
    )

    assert len(scores) == len(texts) and all(
        0 <= score <= 1 for row in scores for score in row[1:4]
    )
    is_kept_by_id = {doc_id: is_kept for doc_id, *_, is_kept in scores}
    assert [
        doc_id
        for doc_id in (None, 0, 9, 10, 39, 40, 41, 42, 43, 47)
        if is_kept_by_id[doc_id]
    ] == [
        None,
        10,
        39,
        43,
        47,
    ]


def test_without_labels_only_blank_texts_are_rejected(spark):
    empty_labels_df = labels(spark, "quality", [])

    scores_df = classify_quality(
        make_documents(spark, ["some words", None]), empty_labels_df
    )

    assert rows(scores_df, "doc_id", "score", "kept") == [
        (0, 0.5, True),
        (1, 0.0, False),
    ]
    assert rows(classify_quality(make_documents(spark, []), empty_labels_df)) == []


def test_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(spark):
    docs_df = make_documents(spark, ["text"] * 50).select("doc_id", "text")
    quality_labels = [
        (0, 0),
        (0, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (99, 1),
        *((doc_id, 1) for doc_id in range(3, 50)),
    ]
    quality_labels = make_table(spark, quality_labels, "doc_id long, quality int")

    assert rows(sample_labelled(docs_df, quality_labels, "quality", 100), "doc_id") == [
        (doc_id,) for doc_id in range(3, 50)
    ]
    assert sample_labelled(docs_df, quality_labels, "quality", 12).count() == 12
