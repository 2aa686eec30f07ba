"""Account consistency audits across the CRM, billing, ledger and finance systems."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.identity import normalize_email, normalize_phone
from dealmeter.functions.predicates import is_non_empty
from dealmeter.operators.contracts import (
    ACCOUNT_SUBSCRIPTION_KEY,
    get_account_contracts,
)
from dealmeter.relational.joins import lookup_join, semi_join, skew_join
from dealmeter.relational.linkage import find_connected_components
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.sources.responses import get_latest_billing_customers
from dealmeter.sources.tables import Source, Tables


def account_system_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count records per account id in each system to identify missing or duplicate records.

    Ids are matched exactly, so a mistyped id gets its own row with ``in_crm`` set to false.
    """
    tables = Tables(spark, source)
    contracts = get_account_contracts(tables.core_contract, tables.core_customer)
    ids_by_system = {
        "in_crm": tables.crm_account.select("account_id"),
        "n_billing_customers": get_latest_billing_customers(tables.api_message).select(
            "reference"
        ),
        "n_subscriptions": tables.billing_ledger.select(*ACCOUNT_SUBSCRIPTION_KEY)
        .distinct()
        .select("ab_reference"),
        "n_finance_customers": tables.core_customer.select("customer_number"),
        "n_contracts": contracts.select("ab_reference"),
    }
    labelled_ids = (
        ids.toDF("account_id").withColumn("system", F.lit(name))
        for name, ids in ids_by_system.items()
    )
    return (
        reduce(DataFrame.unionByName, labelled_ids)
        .where(is_non_empty(F.col("account_id")))
        .groupBy("account_id")
        .agg(
            *(F.count_if(F.col("system") == name).alias(name) for name in ids_by_system)
        )
        .withColumn("in_crm", F.col("in_crm") > 0)
    )


def account_lookup(
    spark: SparkSession, source: Source, *, account_id: str | None = None
) -> DataFrame:
    """List every deal, order, item, subscription, finance customer and contract for an account.

    Each record includes its parent record's id. If ``account_id`` is omitted, it defaults to the
    account with the most deals.
    """
    tables = Tables(spark, source)
    account = F.lit(_get_busiest_account(tables) if account_id is None else account_id)
    deals = tables.opportunity.where(F.col("account_id") == account)
    orders = skew_join(
        tables.sales_order, deals.select("opportunity_id", "quote_id"), "quote_id"
    )
    items = semi_join(tables.order_item, orders, "order_id")
    ledger = tables.billing_ledger.where(F.col("ab_reference") == account)
    customers = tables.core_customer.where(F.col("customer_number") == account)
    contracts = semi_join(tables.core_contract, customers, "customer_id")
    return reduce(
        DataFrame.unionByName,
        [
            _select_audit_records(deals, "opportunity", "opportunity_id", "account_id"),
            _select_audit_records(orders, "order", "order_id", "opportunity_id"),
            _select_audit_records(items, "order_item", "order_item_id", "order_id"),
            _select_audit_records(
                ledger, "subscription", "ab_subscription", "ab_reference"
            ).distinct(),
            _select_audit_records(
                customers, "customer", "customer_id", "customer_number"
            ),
            _select_audit_records(contracts, "contract", "contract_id", "customer_id"),
        ],
    )


def billing_profile_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List billing customer fields that are out of sync with the CRM account.

    Provisioning never updates a customer, so this drift would otherwise go undetected. Null CRM
    values are ignored, and emails are compared case-insensitively.
    """
    tables = Tables(spark, source)
    customers = get_latest_billing_customers(tables.api_message).withColumnsRenamed(
        {"reference": "account_id", "email": "billing_email", "zip": "billing_zip"}
    )
    field_pairs = F.create_map(
        *(F.lit("organization"), F.array("organization", "account_name")),
        *(F.lit("email"), F.array("billing_email", "email")),
        *(F.lit("zip"), F.array("billing_zip", "zip")),
    )

    def normalize_value(column: str) -> Column:
        return F.when(F.col("field_name") == "email", F.lower(column)).otherwise(
            F.col(column)
        )

    return (
        skew_join(customers, tables.crm_account, "account_id")
        .select(
            "billing_customer_id",
            "account_id",
            F.explode(field_pairs).alias("field_name", "both"),
        )
        .withColumns({"billing_value": F.col("both")[0], "crm_value": F.col("both")[1]})
        .where(F.col("crm_value").isNotNull())
        .where(
            ~normalize_value("crm_value").eqNullSafe(normalize_value("billing_value"))
        )
        .select(
            "billing_customer_id",
            "field_name",
            "account_id",
            "billing_value",
            "crm_value",
        )
    )


def duplicate_account_groups(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group CRM accounts into connected components by shared email or phone number.

    Each duplicate would otherwise become a separate billing customer. Returns one row per account;
    ``group_id`` is the lowest account id in the group.
    """
    accounts = Tables(spark, source).crm_account
    defaults = rules.profile_defaults
    # Email and phone keys cannot collide: emails always contain an @, phones only digits.
    link_keys = F.array(
        normalize_email("email", defaults), normalize_phone("phone", defaults)
    )
    account_keys = accounts.select(
        F.col("account_id").alias("member"), F.explode(link_keys).alias("link_key")
    )
    non_root_members = find_connected_components(
        account_keys.where(F.col("link_key").isNotNull())
    )
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    account_groups = accounts.join(
        non_root_members, accounts.account_id == non_root_members.member, "left"
    ).select("account_id", F.coalesce("group_id", "account_id").alias("group_id"))
    with_group_size = lookup_join(account_groups, group_sizes, "group_id").fillna(
        {"group_size": 1}
    )
    return with_group_size.select("account_id", "group_id", "group_size")


def _get_busiest_account(tables: Tables) -> str | None:
    deal_counts = (
        tables.opportunity.where("account_id IS NOT NULL").groupBy("account_id").count()
    )
    top_account = deal_counts.orderBy(F.desc("count"), "account_id").first()
    return None if top_account is None else top_account.account_id


def _select_audit_records(
    df: DataFrame, record_type: str, id_column: str, parent_id_column: str
) -> DataFrame:
    return df.select(
        F.lit(record_type).alias("record_type"),
        F.col(id_column).cast("string").alias("record_id"),
        F.col(parent_id_column).cast("string").alias("parent_id"),
    )
