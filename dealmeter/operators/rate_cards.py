"""Flatten rate cards (the hierarchy of order, items, schedules and rates) into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter.functions.predicates import is_non_empty, all_not_null
from dealmeter.relational.joins import (
    one_to_many_join,
    lookup_join,
    semi_join,
    skew_join,
)
from dealmeter.scratch import materialize
from dealmeter.sources.tables import Tables

RATE_VALUE_COLUMNS = ("rate_name", "lower_bound", "unit_price")


def has_schedule() -> Column:
    """Return whether an order item references any schedule, ignoring null and empty ids."""
    return is_non_empty(F.array_max("schedule_ids"))


def explode_item_schedules(items: DataFrame) -> DataFrame:
    """Explode order items into one row per item and distinct, non-empty ``schedule_id``."""
    exploded = items.withColumn(
        "schedule_id", F.explode(F.array_distinct("schedule_ids"))
    )
    return exploded.where(is_non_empty(F.col("schedule_id"))).drop("schedule_ids")


def filter_complete_rates(rates: DataFrame) -> DataFrame:
    """Return the rates with a non-null name, lower bound and price."""
    return rates.where(all_not_null(*RATE_VALUE_COLUMNS))


def attach_product_name(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name`` from the item's product, or null if unmatched."""
    return lookup_join(
        items, products.select("product_id", "product_name"), "product_id"
    )


def build_order_lines(
    enriched_deals: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each enriched deal to the items of its first order and add the product name."""
    return attach_product_name(skew_join(enriched_deals, items, "order_id"), products)


def flatten(enriched_deals: DataFrame, tables: Tables) -> DataFrame:
    """Flatten each enriched deal's full rate card into one row per line, schedule and rate.

    Lines without a schedule and schedules without a rate are retained, with nulls.
    """
    schedule_id = F.explode_outer(
        F.filter(F.array_distinct("schedule_ids"), is_non_empty)
    )
    lines = build_order_lines(enriched_deals, tables.order_item, tables.crm_product)
    line_schedules = materialize(
        lines.withColumn("schedule_id", schedule_id).drop("schedule_ids")
    )
    return one_to_many_join(line_schedules, tables.consumption_rate, "schedule_id")


def build_priced_lines(enriched_deals: DataFrame, tables: Tables) -> DataFrame:
    """Return the rows of ``flatten`` with no null name, bound or price, using inner joins."""
    lines = build_order_lines(enriched_deals, tables.order_item, tables.crm_product)
    named_lines = lines.where(all_not_null("account_name", "product_name"))
    return skew_join(
        explode_item_schedules(named_lines),
        filter_complete_rates(tables.consumption_rate),
        "schedule_id",
    )


def filter_tables_by_deals(tables: Tables, deals: DataFrame) -> Tables:
    """Filter the tables to the rows related to a small, materialized set of ``deals``.

    Each step is materialized, so Spark has accurate size statistics and broadcasts its join keys to
    the scan of the next table. The large tables are then read once and never shuffled.
    """
    orders = materialize(semi_join(tables.sales_order, deals, "quote_id"))
    items = materialize(tables.order_item.join(orders, "order_id", "left_semi"))
    return tables.replacing(
        opportunity=deals,
        crm_account=materialize(semi_join(tables.crm_account, deals, "account_id")),
        sales_order=orders,
        order_item=items,
        consumption_rate=semi_join(
            tables.consumption_rate, explode_item_schedules(items), "schedule_id"
        ),
    )


def get_priced_orders(tables: Tables) -> DataFrame:
    """Return the ``order_id`` of each item with a product name and complete rate, via semi join."""
    items = attach_product_name(tables.order_item, tables.crm_product)
    item_schedules = explode_item_schedules(
        items.where(F.col("product_name").isNotNull())
    )
    priced_items = semi_join(
        item_schedules, filter_complete_rates(tables.consumption_rate), "schedule_id"
    )
    return priced_items.select("order_id")
