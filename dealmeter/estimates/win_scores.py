"""Logistic regression model of deal win probability."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.estimates.holdout import is_held_out
from dealmeter.functions.predicates import equals_ignore_case, is_non_empty
from dealmeter.relational.joins import lookup_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.sources.tables import Source, Tables

HOLDOUT_SIXTEENTHS = 4
NUM_HASHED_FEATURES = 2**13
MAX_ITERATIONS = 40

# L2 penalty weight in units of training rows, so the penalty weakens as the training set grows.
REGULARIZATION_ROWS = 10.0

# Inclusive lower bounds of the deal size buckets, in number of line items.
SIZE_BUCKET_BOUNDS = (1, 2, 3, 4, 5, 6, 10)
ACCOUNT_FEATURE_COLUMNS = (
    "account_name",
    "email",
    "street",
    "city",
    "state",
    "zip",
    "country",
    "phone",
)


def learned_win_scores(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict deal win probabilities to forecast upcoming provisioning work.

    Returns the deals outside the training set: open deals, whose ``label`` is null, and held-out
    closed deals. Scores are null unless the training set contains both won and lost deals.
    """
    tables = Tables(spark, source)
    label = (
        F.when(equals_ignore_case("stage_name", rules.won_stage), 1)
        .when(equals_ignore_case("stage_name", rules.lost_stage), 0)
        .cast("bigint")
    )
    is_training = label.isNotNull() & ~is_held_out("opportunity_id", HOLDOUT_SIXTEENTHS)
    raw_features = lookup_join(
        tables.opportunity, tables.crm_account, "account_id"
    ).select(
        "opportunity_id",
        label.alias("label"),
        is_training.alias("teaches"),
        _deal_features().alias("traits"),
    )
    hasher = HashingTF(inputCol="traits", outputCol="features", binary=True)
    deals = hasher.setNumFeatures(NUM_HASHED_FEATURES).transform(
        materialize(raw_features)
    )
    training_set = deals.where("teaches")
    scoring_set = deals.where(~F.col("teaches"))

    n_rows, n_won = training_set.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < n_won < n_rows:
        null_score = F.lit(None).cast("double")
        return scoring_set.select(
            "opportunity_id", "label", null_score.alias("win_score")
        )
    estimator = LogisticRegression(
        maxIter=MAX_ITERATIONS,
        regParam=REGULARIZATION_ROWS / n_rows,
        standardization=False,
        tol=1e-4,
    )
    predictions = estimator.fit(training_set).transform(scoring_set)
    score = vector_to_array(predictions.probability)[1]
    return predictions.select("opportunity_id", "label", score.alias("win_score"))


def _deal_features() -> Column:
    """Build the features known while a deal is open: type, size, products and account details."""
    n_lines = F.array_size("opportunity_lines")
    base_features = F.array(
        F.concat_ws("=", F.lit("type"), F.lower(F.trim("opp_type"))),
        F.concat_ws("=", F.lit("country"), F.lower(F.trim("country"))),
        *(F.when(n_lines >= bound, f"lines>={bound}") for bound in SIZE_BUCKET_BOUNDS),
        *(
            F.when(~is_non_empty(F.col(name)), f"lacks={name}")
            for name in ACCOUNT_FEATURE_COLUMNS
        ),
    )
    product_features = F.transform(
        "opportunity_lines.product_id",
        lambda product: F.concat(F.lit("product="), product),
    )
    return F.array_compact(
        F.concat(base_features, F.coalesce(product_features, F.array()))
    )
