"""Semi-supervised document quality classification with co-training.

Based on Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). One
classifier uses content features and the other uses page metadata. In each round, both score all
unlabelled documents and pass a sample of their confident predictions to each other as
pseudo-labels. Finally, each view is calibrated on held-out ground-truth labels, and the two are
combined.

The texts are read once. Co-training rounds scan only the feature table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dealmeter.llm.corpus import sample_labelled, uniform_hash
from dealmeter.llm.logistic import LogisticModel, probability
from dealmeter.llm.quality_views import build_feature_views
from dealmeter.scratch import materialize

# Maps each teacher view to the student view that receives its pseudo-labels.
STUDENT_VIEWS = {"content": "metadata", "metadata": "content"}
FOLDS = 4
VIEW_PENALTY, CALIBRATION_PENALTY = 0.01, 2.0


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Attributes:
        max_labelled: Maximum number of labelled documents to train on.
        rounds: Number of pseudo-label exchange rounds.
        exchanged: Target number of pseudo-labels per view and round, capped at twice this value.
        confidence: Minimum confidence for a prediction to be used as a pseudo-label.
    """

    max_labelled: int = 10_000
    rounds: int = 3
    exchanged: int = 500
    confidence: float = 0.95


@dataclass
class View:
    """A classifier for one feature column, with ground-truth labels and pseudo-labels (``taught``)."""

    name: str
    features: np.ndarray
    labels: np.ndarray
    taught: list[Row] = field(default_factory=list)

    def fit(self, train_rows: np.ndarray | slice = slice(None)) -> LogisticModel:
        """Fit a model on the selected ground-truth labels and all pseudo-labels."""
        features = np.vstack(
            [self.features[train_rows], *(row.features for row in self.taught)]
        )
        labels = np.append(self.labels[train_rows], [row.label for row in self.taught])
        return LogisticModel(0.0, [0.0] * features.shape[1]).refit(
            features, labels, VIEW_PENALTY
        )

    def calibrated(self) -> tuple[Column, np.ndarray]:
        """Return Platt-scaled log odds as a column and as out-of-fold values for labelled rows."""
        folds = np.argsort(np.argsort(self.labels, kind="stable")) % FOLDS
        oof_log_odds = np.empty((len(folds), 1))
        for fold in range(FOLDS):
            oof_log_odds[folds == fold, 0] = self.fit(folds != fold).log_odds(
                self.features[folds == fold]
            )
        calibrator = LogisticModel(0.0, [1.0]).refit(
            oof_log_odds, self.labels, CALIBRATION_PENALTY
        )
        raw_log_odds = self.fit().log_odds_column(F.col(self.name))
        return calibrator.log_odds_column(F.array(raw_log_odds)), calibrator.log_odds(
            oof_log_odds
        )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Score the documents (``doc_id``, ``text``, ``source``, ``lang``, ``n_chars``) for quality.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Returns one row per input
    row: ``doc_id``, the predicted probabilities of good quality (``content_score``,
    ``metadata_score`` and the combined ``score``) and ``kept`` (``score >= threshold``). A
    document's own label never overrides its score.

    Null or blank texts score 0. Texts are never truncated. Null metadata is treated as a separate
    category, and null labels are ignored. If either class is missing from the labels, all non-blank
    texts score 0.5. Null and duplicate ids are passed through unchanged. Empty input returns an
    empty result.
    """
    features = materialize(build_feature_views(docs))
    views = co_train(features.where("has_words"), labels, config)
    view_log_odds, combined_log_odds = [F.lit(0.0)] * len(STUDENT_VIEWS), F.lit(0.0)
    if views:
        view_log_odds, oof_log_odds = zip(*(view.calibrated() for view in views))
        stacking_model = LogisticModel(0.0, [0.5, 0.5]).refit(
            np.column_stack(oof_log_odds), views[0].labels, CALIBRATION_PENALTY
        )
        combined_log_odds = stacking_model.log_odds_column(F.array(*view_log_odds))
    score_cols = (
        F.when(F.col("has_words"), probability(log_odds)).otherwise(0.0)
        for log_odds in (*view_log_odds, combined_log_odds)
    )
    scored_docs = features.select("doc_id", *score_cols).toDF(
        "doc_id", "content_score", "metadata_score", "score"
    )
    return scored_docs.withColumn("kept", F.col("score") >= threshold)


def co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> list[View]:
    """Co-train and return both views, or return an empty list if either class has no labels."""
    sample = sample_labelled(features, labels, "quality", config.max_labelled)
    sample = sample.toArrow().sort_by("doc_id")
    true_labels = sample["label"].to_numpy()
    if len(set(true_labels)) < 2:
        return []
    views = {
        name: View(name, np.vstack(sample[name].to_numpy()), true_labels)
        for name in STUDENT_VIEWS
    }
    labelled_ids = labels.where(F.col("quality").isNotNull()).select("doc_id")
    unlabelled = materialize(
        features.where(F.col("doc_id").isNotNull()).join(
            labelled_ids, "doc_id", "left_anti"
        )
    )
    for round_number in range(1, config.rounds + 1):
        predictions = [
            _get_confident_predictions(
                unlabelled, views[teacher], views[student], config
            )
            for teacher, student in STUDENT_VIEWS.items()
        ]
        for pseudo_label in _sample_pseudo_labels(
            predictions[0].union(predictions[1]),
            float(true_labels.mean()),
            config.exchanged,
            round_number,
        ):
            views[pseudo_label.pupil].taught.append(pseudo_label)
    return list(views.values())


def _get_confident_predictions(
    unlabelled: DataFrame, teacher: View, student: View, config: CoTrainingConfig
) -> DataFrame:
    """Return the teacher's confident predictions along with the student's features.

    Documents for which the student already has a pseudo-label are excluded.
    """
    log_odds = teacher.fit().log_odds_column(F.col(teacher.name))
    pseudo_labelled_ids = F.lit(
        np.array([row.doc_id for row in student.taught], np.int64)
    )
    return (
        unlabelled.where(~F.array_contains(pseudo_labelled_ids, F.col("doc_id")))
        .where(F.abs(log_odds) >= math.log(config.confidence / (1 - config.confidence)))
        .select(
            F.lit(student.name).alias("pupil"),
            "doc_id",
            (log_odds > 0).cast("int").alias("label"),
            F.col(student.name).alias("features"),
        )
    )


def _sample_pseudo_labels(
    predictions: DataFrame, positive_rate: float, n_per_student: int, seed: int
) -> list[Row]:
    """Draw a stratified sample of pseudo-labels that matches the ground-truth class balance."""
    is_sampled = F.lit(False)
    for student, label, n_candidates in (
        predictions.groupBy("pupil", "label").count().collect()
    ):
        target_count = n_per_student * (positive_rate if label else 1 - positive_rate)
        is_sampled |= (
            (F.col("pupil") == student)
            & (F.col("label") == label)
            & (uniform_hash(seed) < target_count / n_candidates)
        )
    return (
        predictions.where(is_sampled)
        .orderBy(uniform_hash(seed), "pupil")
        .take(2 * n_per_student * len(STUDENT_VIEWS))
    )
