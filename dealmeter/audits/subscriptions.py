"""Audits that check whether each subscription traces back to exactly one won deal.

The ledger has no deal IDs, and webhooks are provisioned without verification. These reports
reconstruct the lineage from the webhook log and the change feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.times import whole_seconds_between
from dealmeter.operators.changes import find_closed_won_transitions
from dealmeter.operators.contracts import ACCOUNT_SUBSCRIPTION_KEY, count_subscriptions
from dealmeter.operators.deals import is_ready
from dealmeter.plans.pricing import deal_readiness
from dealmeter.relational.joins import lookup_join, skew_join
from dealmeter.relational.ordered import AsOfJoinSide, as_of_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.sources.tables import Source, Tables
from dealmeter.sources.webhooks import get_webhooks_with_deal_id


def unearned_webhooks(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List webhooks for existing deals that have no prior win in the change feed.

    ``finding`` is ``never_won``, or ``before_win`` if the deal was first won after the webhook.
    """
    tables = Tables(spark, source)
    first_wins = (
        find_closed_won_transitions(tables.opportunity_change, rules)
        .groupBy("opportunity_id")
        .agg(F.min("changed_at").alias("first_won_at"))
    )
    first_won_at = F.col("first_won_at")
    finding = F.when(first_won_at.isNull(), "never_won").otherwise("before_win")
    return (
        lookup_join(
            _get_deal_webhooks(tables, tables.opportunity), first_wins, "opportunity_id"
        )
        .where(first_won_at.isNull() | (first_won_at > F.col("received_at")))
        .select("message_id", "opportunity_id", "received_at", "first_won_at")
        .withColumn("finding", finding)
    )


def surplus_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Find multi-subscription accounts with more subscriptions than deals in their webhooks.

    ``finding`` is ``repeated_webhooks`` if there are enough duplicate webhooks to explain the
    surplus (the account is probably double-billed), and ``unexplained`` otherwise. It is
    ``no_webhook_logged`` if the account has no logged webhooks, which does not imply a duplicate.
    """
    tables = Tables(spark, source)
    webhook_counts = (
        _get_deal_webhooks(tables, tables.opportunity)
        .groupBy("ab_reference")
        .agg(
            F.count_distinct("opportunity_id").alias("n_deals"),
            F.count("*").alias("n_webhooks"),
        )
    )
    finding = (
        F.when(F.col("n_webhooks") == 0, "no_webhook_logged")
        .when(F.col("n_webhooks") >= F.col("n_subscriptions"), "repeated_webhooks")
        .otherwise("unexplained")
    )
    return (
        count_subscriptions(tables.billing_ledger)
        .join(webhook_counts, "ab_reference", "left")
        .fillna(0)
        .where(F.col("n_subscriptions") > F.greatest("n_deals", F.lit(1)))
        .withColumn("finding", finding)
    )


def subscription_origins(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Attribute each subscription in the ledger to the deal that most likely caused it.

    Matches the account's latest webhook as of the subscription's first ledger row, considering only
    deals that can be provisioned. ``confidence`` is ``likely`` if the ledger row followed within
    the expected provisioning time, ``doubtful`` if it came later, and ``none`` if no webhook
    matches. Only a likely match is evidence that a deal is billed.
    """
    tables = Tables(spark, source)
    subscriptions = tables.billing_ledger.groupBy(*ACCOUNT_SUBSCRIPTION_KEY).agg(
        F.min("recorded_at").alias("recorded_at")
    )
    ready_deals = deal_readiness(spark, source, rules=rules).where(is_ready())
    webhooks = _get_deal_webhooks(tables, ready_deals)
    webhooks = webhooks.withColumn("call", F.struct("message_id", "opportunity_id"))
    matched = as_of_join(
        AsOfJoinSide(subscriptions, time="recorded_at", id="ab_subscription"),
        AsOfJoinSide(webhooks, time="received_at", id="call"),
        on="ab_reference",
    )
    lag = whole_seconds_between("received_at", "recorded_at")
    confidence = (
        F.when(lag.isNull(), "none")
        .when(lag <= rules.provisioning_seconds, "likely")
        .otherwise("doubtful")
    )
    return matched.select(
        *ACCOUNT_SUBSCRIPTION_KEY,
        "call.*",
        lag.alias("lag_seconds"),
        confidence.alias("confidence"),
    )


def _get_deal_webhooks(tables: Tables, deals: DataFrame) -> DataFrame:
    """Return deduplicated webhooks for ``deals``, with the account ID as ``ab_reference``."""
    deals = deals.select("opportunity_id", F.col("account_id").alias("ab_reference"))
    return skew_join(
        get_webhooks_with_deal_id(tables.api_message).distinct(),
        deals,
        "opportunity_id",
    )
