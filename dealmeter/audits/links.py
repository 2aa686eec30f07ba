"""Referential integrity checks for the foreign keys used by provisioning and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import is_non_empty
from dealmeter.sources.tables import Source, Tables

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "opportunity.account_id": "crm_account.account_id",
    "opportunity.opportunity_lines": "crm_product.product_id",
    "sales_order.quote_id": "opportunity.quote_id",
    "order_item.order_id": "sales_order.order_id",
    "order_item.product_id": "crm_product.product_id",
    "consumption_rate.schedule_id": "order_item.schedule_ids",
    "billing_ledger.ab_reference": "crm_account.account_id",
    "core_customer.customer_number": "crm_account.account_id",
    "core_contract.customer_id": "core_customer.customer_id",
}

# Maps each array column to the field path of its ids.
ARRAY_KEY_COLUMNS = {
    "opportunity_lines": "opportunity_lines.product_id",
    "schedule_ids": "schedule_ids",
}


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count blank and dangling references for each foreign key.

    Each foreign key is aggregated to its distinct values, then all are checked in a single join.
    """
    tables = Tables(spark, source)
    child_dfs = (
        _read_key_values(tables, child).withColumns(
            {"link": F.lit(child), "parent": F.lit(parent)}
        )
        for child, parent in FOREIGN_KEYS.items()
    )
    parent_dfs = (
        _read_key_values(tables, parent).withColumns(
            {"parent": F.lit(parent), "is_found": F.lit(True)}
        )
        for parent in sorted(set(FOREIGN_KEYS.values()))
    )
    reference_counts = (
        reduce(DataFrame.unionByName, child_dfs).groupBy("link", "parent", "id").count()
    )
    parent_keys = reduce(DataFrame.unionByName, parent_dfs).distinct()

    has_id = is_non_empty(F.col("id"))
    metric_conditions = {
        "n_references": F.lit(True),
        "n_blank": ~has_id,
        "n_dangling": has_id & F.col("is_found").isNull(),
    }
    totals = (
        reference_counts.join(parent_keys, ["parent", "id"], "left")
        .groupBy("link")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    all_links = spark.range(1).select(
        F.explode(F.lit(list(FOREIGN_KEYS))).alias("link")
    )
    return all_links.join(totals, "link", "left").fillna(0)


def _read_key_values(tables: Tables, qualified_name: str) -> DataFrame:
    table, column = qualified_name.split(".")
    ids = (
        F.explode(ARRAY_KEY_COLUMNS[column])
        if column in ARRAY_KEY_COLUMNS
        else F.col(column)
    )
    return tables.read(table).select(ids.alias("id")).select(F.col("id").cast("string"))
