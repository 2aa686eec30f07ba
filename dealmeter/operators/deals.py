"""Check deal eligibility, look up the order used for pricing, and assess provisioning readiness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter.relational.joins import lookup_join, mark_matches
from dealmeter.relational.keyed import first_per_key
from dealmeter.rules import Rules
from dealmeter.sources.tables import Tables

READY = "ready"


def check_sku_eligibility(
    deals: DataFrame, products: DataFrame, rules: Rules
) -> DataFrame:
    """Replace ``opportunity_lines`` with ``n_matching`` and ``qualifies``.

    A deal qualifies if any of its lines has a usage-billed product. All of its order items are
    then priced, regardless of their product codes.
    """
    group_cols = [name for name in deals.columns if name != "opportunity_lines"]
    usage_products = products.where(F.col("product_code").contains(rules.sku_token))
    lines = deals.select(
        *group_cols, F.explode_outer("opportunity_lines.product_id").alias("product_id")
    )
    return (
        lookup_join(
            lines, usage_products.select("product_id", "product_code"), "product_id"
        )
        .groupBy(*group_cols)
        .agg(F.count("product_code").alias("n_matching"))
        .withColumn("qualifies", F.col("n_matching") > 0)
    )


def get_first_orders(orders: DataFrame) -> DataFrame:
    """Return each quote's earliest order. Later ones are amendments, which provisioning ignores."""
    quoted_orders = orders.where(F.col("quote_id").isNotNull())
    return first_per_key(quoted_orders, ["quote_id"], ["created_at", "order_id"])


def attach_first_order(deals: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``order_id`` and ``created_at`` from the quote's first order, or nulls if unmatched."""
    return lookup_join(deals, get_first_orders(orders), "quote_id")


def attach_account(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``account_name`` from the deal's account, or null if unmatched."""
    return lookup_join(
        deals, accounts.select("account_id", "account_name"), "account_id"
    )


def enrich_deals(deals: DataFrame, tables: Tables) -> DataFrame:
    """Add the columns needed for pricing: each deal's ``account_name`` and first ``order_id``."""
    deals_with_account = attach_account(deals, tables.crm_account)
    return attach_first_order(deals_with_account, tables.sales_order).drop("created_at")


def screen_deals(
    opportunities: DataFrame, tables: Tables, rules: Rules, *extra_cols: str
) -> DataFrame:
    """Check SKU eligibility and add account and order details, retaining ``extra_cols``."""
    deals = opportunities.select(
        "opportunity_id", "account_id", "quote_id", "opportunity_lines", *extra_cols
    )
    return enrich_deals(
        check_sku_eligibility(deals, tables.crm_product, rules), tables
    ).drop("n_matching")


def assess_readiness(screened_deals: DataFrame, priced_orders: DataFrame) -> DataFrame:
    """Add ``status``: the first provisioning check that the deal fails, or ``ready``.

    ``priced_orders`` contains the ``order_id`` of each order with at least one complete rate.
    """
    status = (
        F.when(~F.col("qualifies"), "skipped_no_sku")
        .when(F.col("quote_id").isNull(), "no_quote")
        .when(F.col("order_id").isNull(), "no_order")
        .when(F.col("account_name").isNull() | ~F.col("is_priced"), "no_priced_lines")
        .otherwise(READY)
    )
    flagged_deals = mark_matches(screened_deals, priced_orders, "order_id", "is_priced")
    return flagged_deals.withColumn("status", status).drop("qualifies", "is_priced")


def is_ready() -> Column:
    """Return whether an assessed deal can be provisioned."""
    return F.col("status") == READY
