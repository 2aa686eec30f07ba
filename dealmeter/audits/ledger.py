"""Audits for the links between ledger subscriptions and finance contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.identity import SHORT_ID_LENGTH
from dealmeter.functions.predicates import (
    COMPLETE,
    CONTRACT_LINK_FLAG,
    equals_ignore_case,
    in_usage_register,
    is_pending,
    is_non_empty,
)
from dealmeter.functions.times import utc_day, whole_seconds_between
from dealmeter.operators import contracts
from dealmeter.operators.contracts import ACCOUNT_SUBSCRIPTION_KEY
from dealmeter.relational.joins import anti_join, lookup_join, mark_matches, skew_join
from dealmeter.relational.ordered import AsOfJoinSide, as_of_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.sources.tables import Source, Tables


def pending_backlog(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List accounts with a pending contract link, including the age and reason.

    ``reason`` is ``no_customer``, ``no_contract``, ``other_register``, or ``ready`` if the next run
    will complete the account. Age is measured in UTC days as of the latest ledger row.
    """
    tables = Tables(spark, source)
    pending_accounts = (
        contracts.filter_pending(tables.billing_ledger)
        .groupBy("ab_reference")
        .agg(
            F.count_distinct("ab_subscription").alias("n_subscriptions"),
            F.min("recorded_at").alias("oldest_at"),
        )
    )
    usage_contract_counts = tables.core_contract.groupBy("customer_id").agg(
        F.count_if(in_usage_register(rules)).alias("n_usage")
    )
    finance_counts = (
        tables.core_customer.join(usage_contract_counts, "customer_id", "left")
        .groupBy(F.col("customer_number").alias("ab_reference"))
        .agg(F.count("*").alias("n_customers"), F.sum("n_usage").alias("n_usage"))
    )
    reason = (
        F.when(F.col("n_customers").isNull(), "no_customer")
        .when(F.col("n_usage").isNull(), "no_contract")
        .when(F.col("n_usage") == 0, "other_register")
        .otherwise("ready")
    )
    as_of_date = tables.billing_ledger.select(utc_day(F.max("recorded_at"))).scalar()
    return pending_accounts.join(finance_counts, "ab_reference", "left").select(
        "ab_reference",
        "n_subscriptions",
        "oldest_at",
        F.datediff(as_of_date, utc_day("oldest_at")).cast("bigint").alias("age_days"),
        reason.alias("reason"),
    )


def stranded_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Find subscriptions that are not, and never will be, linked to a contract on their account.

    ``reason`` is ``superseded`` (by a newer pending subscription), ``completed_unlinked``, or
    ``bad_flag`` (the flag is neither pending nor complete).
    """
    tables = Tables(spark, source)
    ledger = tables.billing_ledger
    reason = (
        F.when(F.bool_or(is_pending()), "superseded")
        .when(
            F.bool_or(equals_ignore_case(CONTRACT_LINK_FLAG, COMPLETE)),
            "completed_unlinked",
        )
        .otherwise("bad_flag")
    )
    subscriptions = ledger.groupBy(*ACCOUNT_SUBSCRIPTION_KEY).agg(
        F.min("recorded_at").alias("recorded_at"), reason.alias("reason")
    )
    linked = contracts.get_account_contracts(
        tables.core_contract, tables.core_customer
    ).select("ab_reference", F.col("text_field_2").alias("ab_subscription"))
    return anti_join(
        subscriptions,
        linked.unionByName(contracts.get_latest_pending(ledger)),
        ACCOUNT_SUBSCRIPTION_KEY,
    )


def contract_link_audit(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate the subscription id on each usage contract against the ledger.

    ``link_state`` is ``blank``, ``linked``, ``other_account`` or ``unknown``.
    """
    tables = Tables(spark, source)
    join_keys = ["customer_number", "text_field_2"]
    ledger_keys = tables.billing_ledger.select(*ACCOUNT_SUBSCRIPTION_KEY).toDF(
        *join_keys
    )
    usage_contracts = tables.core_contract.where(in_usage_register(rules))
    with_customer = lookup_join(usage_contracts, tables.core_customer, "customer_id")
    with_known_flag = mark_matches(
        with_customer, ledger_keys, "text_field_2", "is_known"
    )
    link_state = (
        F.when(~is_non_empty(F.col("text_field_2")), "blank")
        .when(F.col("is_own"), "linked")
        .when(F.col("is_known"), "other_account")
        .otherwise("unknown")
    )
    with_match_flags = mark_matches(with_known_flag, ledger_keys, join_keys, "is_own")
    return with_match_flags.select(
        "contract_id", *join_keys, link_state.alias("link_state")
    )


def near_miss_references(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest finance customers for pending accounts with no exact customer number match.

    ``match_rule`` identifies the data entry error in the number: ``padding``, ``letter_case``, or
    ``short_id`` for the CRM's 15-character id format.
    """
    tables = Tables(spark, source)
    reference = F.col("ab_reference")
    number = F.trim("customer_number")
    pending = (
        contracts.filter_pending(tables.billing_ledger)
        .select("ab_reference")
        .distinct()
    )
    customer_references = tables.core_customer.select(
        F.col("customer_number").alias("ab_reference")
    )

    # Equi-join on each of two normalized keys, so only matching pairs are generated.
    reference_keys = F.array(
        F.lower(reference), F.substring(reference, 1, SHORT_ID_LENGTH)
    )
    number_keys = F.array(
        F.lower(number), F.when(F.length(number) == SHORT_ID_LENGTH, number)
    )
    unmatched = anti_join(pending, customer_references, "ab_reference").select(
        "*", F.posexplode(reference_keys).alias("form", "text")
    )
    candidates = tables.core_customer.where(number != "").select(
        "*", F.posexplode(number_keys).alias("form", "text")
    )
    matches_ignore_case = F.lower(number) == F.lower(reference)
    match_rule = (
        F.when(number == reference, "padding")
        .when(matches_ignore_case, "letter_case")
        .otherwise("short_id")
    )
    return (
        skew_join(unmatched, candidates, ["form", "text"])
        .where((F.col("form") == 0) | ~matches_ignore_case)
        .select(
            "ab_reference",
            "customer_id",
            "customer_number",
            match_rule.alias("match_rule"),
        )
    )


def nearest_subscription(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each usage contract to its account's latest subscription as of contract creation.

    Reconciliation writes the latest subscription to all of an account's contracts. If ``agrees``
    is false, the linked subscription may not be the one the contract was created for.
    """
    tables = Tables(spark, source)
    usage_contracts = contracts.get_usage_contracts(
        tables.core_contract, tables.core_customer, rules
    )
    contract_links = usage_contracts.select(
        "contract_id", "ab_reference", "text_field_2", "created_at"
    )
    matched = as_of_join(
        AsOfJoinSide(contract_links, time="created_at", id="contract_id"),
        AsOfJoinSide(tables.billing_ledger, time="recorded_at", id="ab_subscription"),
        on="ab_reference",
    )
    return matched.select(
        "contract_id",
        F.col("ab_reference").alias("customer_number"),
        "ab_subscription",
        whole_seconds_between("recorded_at", "created_at").alias("lag_seconds"),
        (F.col("text_field_2") == F.col("ab_subscription"))
        .eqNullSafe(True)
        .alias("agrees"),
    )
