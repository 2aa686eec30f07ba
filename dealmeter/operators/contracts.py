"""Match ledger rows to finance contracts.

A contract has a single subscription id field, so only an account's latest pending subscription can
be written to it. The ledger is therefore reduced to one row per account before the join with
contracts; for a reseller, joining every subscription to every contract would be quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter.functions import wire
from dealmeter.functions.predicates import (
    COMPLETE,
    CONTRACT_LINK_FLAG,
    PENDING,
    in_usage_register,
    is_pending,
    is_non_empty,
)
from dealmeter.relational.joins import lookup_join, skew_join
from dealmeter.relational.keyed import last_per_key
from dealmeter.rules import Rules

RECENCY_ORDER = ("recorded_at", "ab_subscription")
ACCOUNT_SUBSCRIPTION_KEY = ("ab_reference", "ab_subscription")


def build_ledger_rows(subscriptions: DataFrame) -> DataFrame:
    """Build pending ledger rows from ``ab_subscription``, ``ab_reference`` and ``recorded_at``."""
    return subscriptions.select(
        "ab_subscription",
        "ab_reference",
        F.lit(PENDING).alias(CONTRACT_LINK_FLAG),
        "recorded_at",
    )


def filter_pending(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows with a pending contract link, dropping the flag column."""
    return ledger.where(is_pending()).drop(CONTRACT_LINK_FLAG)


def get_latest_pending(ledger: DataFrame) -> DataFrame:
    """Return the latest pending ``ab_subscription`` for each account."""
    return last_per_key(filter_pending(ledger), ["ab_reference"], RECENCY_ORDER).select(
        *ACCOUNT_SUBSCRIPTION_KEY
    )


def count_subscriptions(ledger: DataFrame) -> DataFrame:
    """Count the distinct subscriptions per ``ab_reference`` as ``n_subscriptions``."""
    distinct_count = F.count_distinct("ab_subscription")
    return ledger.groupBy("ab_reference").agg(distinct_count.alias("n_subscriptions"))


def get_account_contracts(contracts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the finance customer number as ``ab_reference``, dropping contracts without one."""
    customer_numbers = customers.select(
        "customer_id", F.col("customer_number").alias("ab_reference")
    )
    return skew_join(
        contracts,
        customer_numbers.where(F.col("ab_reference").isNotNull()),
        "customer_id",
    )


def get_usage_contracts(
    contracts: DataFrame, customers: DataFrame, rules: Rules
) -> DataFrame:
    """Return the rows of ``get_account_contracts`` that belong to a usage register."""
    return get_account_contracts(contracts.where(in_usage_register(rules)), customers)


def get_eligible_contracts(usage_contracts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join usage contracts to their account's latest pending ``ab_subscription``."""
    contracts = usage_contracts.select("contract_id", "customer_id", "ab_reference")
    return skew_join(contracts, get_latest_pending(ledger), "ab_reference")


def build_patches(eligible_contracts: DataFrame) -> DataFrame:
    """Add the columns of the patch request that writes ``ab_subscription`` to each contract."""
    # The finance API calls this field text_field2; the warehouse calls it text_field_2.
    subscription_field = F.col("ab_subscription").alias("text_field2")
    return eligible_contracts.select(
        "*",
        wire.request_key(wire.CONTRACT_PATCH, "contract_id", "ab_subscription"),
        F.format_string("/api/v1.0/contracts/%s/", "contract_id").alias("path"),
        F.col("contract_id").cast("string").alias("target_id"),
        F.col("ab_reference").alias("origin_id"),
        wire.to_json_body(F.struct(subscription_field)).alias("body"),
    )


def apply_patches(contracts: DataFrame, patches: DataFrame) -> DataFrame:
    """Update ``text_field_2`` from the patches, adding ``old_value`` and ``action`` columns."""
    old_value = F.col("old_value")
    new_value = F.col("ab_subscription")
    action = (
        F.when(new_value.isNull(), "untouched")
        .when(old_value == new_value, "same")
        .when(~is_non_empty(old_value), "filled")
        .otherwise("overwritten")
    )
    return (
        contracts.withColumnRenamed("text_field_2", "old_value")
        .join(patches.select("contract_id", "ab_subscription"), "contract_id", "left")
        .withColumn("text_field_2", F.coalesce(new_value, old_value))
        .select(*contracts.columns, "old_value", action.alias("action"))
    )


def patched_subscription() -> Column:
    """Extract the subscription id from the body of a stored patch request."""
    return F.from_json("body", "text_field2 string").text_field2


def build_completion_rows(contracts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build one row per account that has pending ledger rows and a match in ``contracts``.

    ``n_pairs`` is the number of possible subscription-contract pairs for the account.
    """
    contract_counts = contracts.groupBy("ab_reference").agg(
        F.count("*").alias("n_contracts")
    )
    return (
        count_subscriptions(filter_pending(ledger))
        .join(contract_counts, "ab_reference")
        .select(
            "ab_reference",
            F.lit(COMPLETE).alias(CONTRACT_LINK_FLAG),
            "n_subscriptions",
            "n_contracts",
            F.try_multiply("n_subscriptions", "n_contracts").alias("n_pairs"),
        )
    )


def merge_account_flags(ledger: DataFrame, staged: DataFrame) -> DataFrame:
    """Apply each account's staged flag to all its ledger rows. No rows are inserted or deleted."""
    return _merge_flags(ledger, staged, ["ab_reference"], F.lit(True))


def merge_subscription_flags(ledger: DataFrame, staged: DataFrame) -> DataFrame:
    """Apply staged flags to pending ledger rows, matching on account and subscription."""
    return _merge_flags(ledger, staged, list(ACCOUNT_SUBSCRIPTION_KEY), is_pending())


def _merge_flags(
    ledger: DataFrame, staged: DataFrame, join_keys: list[str], condition: Column
) -> DataFrame:
    joined = lookup_join(
        ledger,
        staged.select(*join_keys, F.col(CONTRACT_LINK_FLAG).alias("staged_flag")),
        join_keys,
    )
    flag = F.coalesce(F.when(condition, F.col("staged_flag")), CONTRACT_LINK_FLAG)
    return joined.withColumn(CONTRACT_LINK_FLAG, flag).select(*ledger.columns)
