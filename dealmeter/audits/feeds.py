"""Timeliness and data quality audits for closed-won events, webhooks, orders and API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions import times
from dealmeter.functions.predicates import equals_ignore_case
from dealmeter.operators.changes import find_closed_won_transitions, get_latest_changes
from dealmeter.operators.contracts import count_subscriptions
from dealmeter.operators.deals import attach_first_order
from dealmeter.relational.joins import lookup_join
from dealmeter.relational.ordered import AsOfJoinSide, as_of_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.sources.responses import record_count
from dealmeter.sources.tables import Source, Tables
from dealmeter.sources.webhooks import get_webhooks_with_deal_id


def response_quality_daily(
    spark: SparkSession,
    source: Source,
    *,
    rules: Rules = DEFAULT_RULES,
    kinds: Sequence[str] = ("quote", "contact", "rate", "billing"),
) -> DataFrame:
    """Count duplicate, malformed, empty and full responses per kind and UTC day.

    A full response has reached the CRM's row limit, so it may be truncated.
    """
    responses = Tables(spark, source).api_message.where(F.col("kind").isin(*kinds))
    day = times.utc_day("received_at").alias("received_day")
    length = F.col("length")
    return (
        responses.groupBy(day, "kind", "message_id", record_count().alias("length"))
        .count()
        .groupBy("received_day", "kind")
        .agg(
            F.count("*").alias("n_messages"),
            F.sum(F.col("count") - 1).alias("n_repeats"),
            F.count_if(length.isNull()).alias("n_unreadable"),
            F.count_if(length == 0).alias("n_empty"),
            F.count_if(length >= rules.crm_row_limit).alias("n_full"),
            F.coalesce(F.sum(length), F.lit(0)).alias("n_records"),
        )
    )


def missed_webhooks(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each closed-won transition to the next webhook for the same deal.

    ``delivery`` is ``prompt``, ``delayed`` or ``missing``. One webhook may match multiple wins.
    """
    tables = Tables(spark, source)
    wins = find_closed_won_transitions(tables.opportunity_change, rules).drop(
        "previous_stage"
    )
    matched = as_of_join(
        AsOfJoinSide(wins, time="changed_at", id="change_seq"),
        AsOfJoinSide(
            get_webhooks_with_deal_id(tables.api_message),
            time="received_at",
            id="message_id",
        ),
        on="opportunity_id",
        forward=True,
    )
    delay = times.whole_seconds_between("changed_at", "received_at")
    delivery_status = (
        F.when(delay.isNull(), "missing")
        .when(delay <= rules.prompt_webhook_seconds, "prompt")
        .otherwise("delayed")
    )
    return matched.select(
        "opportunity_id",
        "change_seq",
        "message_id",
        delay.alias("delay_seconds"),
        delivery_status.alias("delivery"),
    )


def order_wait_misses(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check whether each quoted deal with a webhook had an order by the order wait timeout.

    ``verdict`` is ``no_order``, ``in_time`` (found by the first webhook), ``found_on_repeat``
    (found by a later webhook) or ``missed``.
    """
    tables = Tables(spark, source)
    webhook_stats = (
        get_webhooks_with_deal_id(tables.api_message)
        .distinct()
        .groupBy("opportunity_id")
        .agg(
            F.count("*").alias("n_webhooks"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )

    def has_order_by_timeout(received_at: str) -> Column:
        timeout_micros = rules.order_wait_seconds * times.MICROS_PER_SECOND
        return times.micros_between(received_at, "created_at") <= timeout_micros

    wait_status = (
        F.when(F.col("order_id").isNull(), "no_order")
        .when(has_order_by_timeout("first_received_at"), "in_time")
        .when(has_order_by_timeout("last_received_at"), "found_on_repeat")
        .otherwise("missed")
    )
    deals_with_webhooks = tables.opportunity.where(F.col("quote_id").isNotNull()).join(
        webhook_stats, "opportunity_id"
    )
    return attach_first_order(deals_with_webhooks, tables.sales_order).select(
        "opportunity_id",
        "n_webhooks",
        "first_received_at",
        "order_id",
        wait_status.alias("verdict"),
    )


def reversed_wins(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find deals that were won and then ``lost``, ``reopened`` or ``won_again``.

    Provisioning is never rolled back, so their accounts' subscriptions (``n_subscriptions``) need
    review.
    """
    tables = Tables(spark, source)
    change_feed = tables.opportunity_change
    win_counts = (
        find_closed_won_transitions(change_feed, rules)
        .groupBy("opportunity_id")
        .count()
    )
    current_stages = get_latest_changes(
        change_feed.select("opportunity_id", "change_seq", "stage_name")
    )
    finding = (
        F.when(equals_ignore_case("stage_name", rules.lost_stage), "lost")
        .when(~equals_ignore_case("stage_name", rules.won_stage), "reopened")
        .when(F.col("count") > 1, "won_again")
    )
    accounts = tables.opportunity.select("opportunity_id", "account_id")
    findings = (
        win_counts.join(current_stages, "opportunity_id")
        .withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
        .join(accounts, "opportunity_id", "left")
    )
    subscription_counts = count_subscriptions(tables.billing_ledger).toDF(
        "account_id", "n_subscriptions"
    )
    return lookup_join(findings, subscription_counts, "account_id").select(
        "opportunity_id",
        "finding",
        F.col("count").alias("n_wins"),
        F.col("stage_name").alias("current_stage"),
        "account_id",
        F.coalesce("n_subscriptions", F.lit(0)).alias("n_subscriptions"),
    )
