"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Labelled texts are used to extend the grammar's lexicon with abusive words and stems, and to
calibrate the weight of the matched clauses into a probability.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter.llm.abuse_grammar import (
    ClauseScorer,
    build_abuse_grammar,
    normalise,
    get_lexicon_terms,
    tokens,
)
from dealmeter.llm.corpus import sample_labelled, map_texts
from dealmeter.llm.logistic import LogisticModel, probability
from dealmeter.scratch import materialize

# Term strength is the toxic fraction of texts containing it, smoothed with clean pseudo-counts.
TERM_SMOOTHING = 2
MIN_SLIGHT_STRENGTH = 0.55
MIN_INSULT_STRENGTH = 0.75
MAX_CANDIDATE_TERMS = 50_000
VOTES_PER_TEXT, MIN_VOTES = 3, 3
CALIBRATION_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """The word class of each learned term, and the calibration. The defaults need no labels."""

    terms: Mapping[str, str] = field(default_factory=dict)
    calibration: LogisticModel = LogisticModel(-4.0, (2.0, 1.5))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` texts labelled in ``labels`` (``doc_id``, ``toxic``).

    Duplicate examples count once and null labels are ignored. Returns the default model unless
    both toxic and clean examples are present.
    """
    sample = sample_labelled(
        docs.select("doc_id", "text"), labels, "toxic", max_labelled
    )
    sample = materialize(sample.select("label", "text").distinct())
    toxic_rate = sample.agg(F.avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return ToxicityModel()
    terms = _learn_terms(sample, toxic_rate)
    rows = _match_clauses(sample, terms).select("label", _features()).collect()
    targets, features = map(np.array, zip(*sorted(rows)))
    return ToxicityModel(
        terms, ToxicityModel.calibration.refit(features, targets, CALIBRATION_PENALTY)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each document using only its full ``text``. No shuffle is required.

    Returns one row per input row: ``doc_id``, ``score`` (toxicity probability), ``n_clauses``
    (grammar matches), ``evidence`` (their weight) and ``worst_clause`` (lowercased).

    Null or empty texts get the same score as any text with no matches. Ties for ``worst_clause``
    go to the clause that sorts last. Null and duplicate ids pass through unchanged. Empty input
    produces an empty result.
    """
    score = probability(model.calibration.log_odds_column(_features()))
    matched = _match_clauses(docs.select("doc_id", "text"), model.terms)
    return matched.select(
        "doc_id", score.alias("score"), "n_clauses", "evidence", "worst_clause"
    )


def _match_clauses(docs: DataFrame, terms: Mapping[str, str]) -> DataFrame:
    scorer = ClauseScorer(build_abuse_grammar(), terms)
    schema = "n_words long, n_clauses long, evidence double, worst_clause string"
    return map_texts(docs, lambda: scorer, schema)


def _features() -> Column:
    """Return log-scaled evidence and its density per 100 words, smoothed for very short texts."""
    density = 100 * F.col("evidence") / (F.col("n_words") + 50)
    return F.array(F.log1p("evidence"), F.log1p(density))


def _learn_terms(sample: DataFrame, toxic_rate: float) -> dict[str, str]:
    """Select the words and stems most predictive of toxicity, and map each to a word class.

    Many rare words occur only in toxic texts by chance. To filter them out, each toxic text votes
    for its top few terms, which drops terms that always co-occur with stronger ones. Terms are
    ranked by information gain, so a stem that covers many texts outranks an inflected form that
    correlates by chance.
    """

    def extract_terms(text: bytes) -> tuple[list[str]]:
        return (
            list(
                {
                    term
                    for word in set(tokens(normalise(text)))
                    for term in get_lexicon_terms(word)
                }
            ),
        )

    strength = F.col("n_toxic") / (F.col("n_texts") + TERM_SMOOTHING)
    gain = F.col("n_toxic") * F.log(strength / toxic_rate)
    candidates = (
        map_texts(sample, lambda: extract_terms, "terms array<string>")
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("n_toxic"), F.count("*").alias("n_texts"))
        .where(strength >= max(MIN_SLIGHT_STRENGTH, toxic_rate))
        .select("term", strength.alias("strength"), gain.alias("gain"))
        .orderBy(F.desc("gain"), "term")
        .take(MAX_CANDIDATE_TERMS)
    )
    strengths = {row.term: row.strength for row in candidates}
    gains = {row.term: row.gain for row in candidates}

    def sort_key(term: str) -> tuple[float, str]:
        return gains.get(term, 0.0), term

    def select_top_terms(text: bytes) -> tuple[list[str]]:
        best_terms = {
            max(get_lexicon_terms(word), key=sort_key)
            for word in set(tokens(normalise(text)))
        }
        return (sorted(best_terms & gains.keys(), key=sort_key)[-VOTES_PER_TEXT:],)

    toxic_docs = sample.where(F.col("label") == 1)
    votes = map_texts(toxic_docs, lambda: select_top_terms, "terms array<string>")
    vote_counts = votes.select(F.explode("terms").alias("term")).groupBy("term").count()
    return {
        term: "insult" if strengths[term] >= MIN_INSULT_STRENGTH else "slight"
        for term, _ in vote_counts.where(F.col("count") >= MIN_VOTES).collect()
    }
