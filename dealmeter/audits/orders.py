"""Audits for sold or ordered items that are missing from billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.operators import ladders, rate_cards
from dealmeter.operators.deals import attach_first_order
from dealmeter.relational.joins import lookup_join, mark_matches, semi_join, skew_join
from dealmeter.relational.keyed import limit_per_key
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.sources.tables import Source, Tables


def unbilled_order_items(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List order items on won usage deals that provisioning skips, with the reason.

    ``reason`` is the first match among ``later_order``, ``no_account``, ``no_product``,
    ``no_schedule``, ``no_rates``, ``unmapped`` and ``invalid_ladder``.
    """
    tables = Tables(spark, source)
    deals = ladders.get_won_usage_deals(tables, rules).withColumnRenamed(
        "order_id", "first_order_id"
    )
    orders = skew_join(
        deals, tables.sales_order.select("quote_id", "order_id"), "quote_id"
    )
    order_lines = rate_cards.build_order_lines(
        orders, tables.order_item, tables.crm_product
    )
    item_columns = ["opportunity_id", "order_item_id", "order_id", "product_id"]
    precheck_reason = (
        F.when(F.col("order_id") != F.col("first_order_id"), "later_order")
        .when(F.col("account_name").isNull(), "no_account")
        .when(F.col("product_name").isNull(), "no_product")
        .when(~rate_cards.has_schedule(), "no_schedule")
    )
    prechecked_lines = materialize(
        lookup_join(order_lines, tables.component_map, "product_name").select(
            *item_columns,
            "product_name",
            "component_id",
            "schedule_ids",
            precheck_reason.alias("reason"),
        )
    )

    schedules = rate_cards.explode_item_schedules(
        prechecked_lines.where(F.col("reason").isNull())
    )
    rates = skew_join(
        schedules,
        rate_cards.filter_complete_rates(tables.consumption_rate),
        "schedule_id",
    )
    bounds = materialize(
        rates.select(*ladders.LADDER_KEY, "order_item_id", "lower_bound", "unit_price")
    )
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~F.col("has_rates"), "no_rates")
        .when(F.col("component_id").isNull(), "unmapped")
        .when(F.col("is_invalid"), "invalid_ladder")
    )
    with_rates_flag = mark_matches(
        prechecked_lines, bounds, "order_item_id", "has_rates"
    )
    return (
        mark_matches(
            with_rates_flag,
            ladders.find_invalid_ladders(bounds),
            ladders.LADDER_KEY,
            "is_invalid",
        )
        .select(*item_columns, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def sold_versus_ordered(spark: SparkSession, source: Source) -> DataFrame:
    """List products whose line counts differ between a deal and its first order.

    Opportunity lines determine whether a deal is provisioned, but pricing uses the order items.
    """
    tables = Tables(spark, source)
    deals = _get_deals_with_order(tables)
    deal_columns = ["opportunity_id", "order_id"]
    sold_lines = deals.select(
        *deal_columns,
        F.explode("opportunity_lines.product_id").alias("product_id"),
        F.lit(1).alias("sold"),
    )
    item_counts = tables.order_item.groupBy("order_id", "product_id").count()
    return (
        sold_lines.unionByName(
            skew_join(deals.select(*deal_columns), item_counts, "order_id"),
            allowMissingColumns=True,
        )
        .where(F.col("product_id").isNotNull())
        .groupBy("opportunity_id", "product_id", "order_id")
        .agg(
            F.count("sold").alias("n_sold"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_ordered"),
        )
        .where(F.col("n_sold") != F.col("n_ordered"))
    )


def ignored_order_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List prices ``added``, ``removed`` or ``repriced`` between a quote's first and last orders.

    Provisioning reads only the first order, so these changes never reach billing. If an order has
    multiple prices for a product and lower bound, the minimum is used.
    """
    tables = Tables(spark, source)
    sort_key = F.struct("created_at", "order_id")
    first_last_orders = (
        tables.sales_order.where(F.col("quote_id").isNotNull())
        .groupBy("quote_id")
        .agg(
            F.min(sort_key).order_id.alias("first"),
            F.max(sort_key).order_id.alias("last"),
        )
        .where(F.col("first") != F.col("last"))
        .unpivot("quote_id", ["first", "last"], "end", "order_id")
    )
    items = skew_join(
        tables.order_item.where(F.col("product_id").isNotNull()),
        first_last_orders,
        "order_id",
    )
    schedules = (
        rate_cards.explode_item_schedules(items)
        .drop("order_id", "order_item_id")
        .distinct()
    )

    def get_min_price(position: str) -> Column:
        return F.min(F.when(F.col("end") == position, F.col("unit_price"))).alias(
            f"{position}_price"
        )

    first_price = F.col("first_price")
    last_price = F.col("last_price")
    change_kind = (
        F.when(first_price.isNull(), "added")
        .when(last_price.isNull(), "removed")
        .otherwise("repriced")
    )
    return (
        skew_join(
            schedules,
            rate_cards.filter_complete_rates(tables.consumption_rate),
            "schedule_id",
        )
        .groupBy("quote_id", "product_id", "lower_bound")
        .agg(get_min_price("first"), get_min_price("last"))
        .where(~first_price.eqNullSafe(last_price))
        .withColumn("change_kind", change_kind)
    )


def fetch_cap_losses(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report how many of each deal's rates would be dropped by the CRM's row limit.

    The limit applies separately to the queries for the first order's items, their schedules and
    their rates, each ordered by id. This project's jobs have no such limit; the audit finds deals
    priced from a truncated rate card by a client that doesn't paginate.
    """
    tables = Tables(spark, source)
    limit = rules.crm_row_limit
    items = tables.order_item.select("order_id", "order_item_id", "schedule_ids")
    rates = tables.consumption_rate.select("schedule_id", "rate_id")

    def get_order_schedules(order_items: DataFrame) -> DataFrame:
        return (
            rate_cards.explode_item_schedules(order_items)
            .select("order_id", "schedule_id")
            .distinct()
        )

    def limit_per_order(df: DataFrame, id_column: str) -> DataFrame:
        return limit_per_key(df, ["order_id"], [id_column], limit)

    item_counts = items.groupBy("order_id").agg(F.count("*").alias("n_items"))
    schedule_stats = rates.groupBy("schedule_id").agg(
        F.count("*").alias("n_rates"), F.max("rate_id").alias("max_rate_id")
    )
    untruncated_stats = (
        lookup_join(get_order_schedules(items), schedule_stats, "schedule_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_schedules"),
            F.sum("n_rates").alias("n_rates"),
            F.max("max_rate_id").alias("max_rate_id"),
        )
    )
    order_stats = materialize(
        item_counts.join(untruncated_stats, "order_id", "left").fillna(0)
    )

    # Only the few orders whose item, schedule or rate count exceeds the limit need ranking.
    exceeds_limit = F.greatest("n_items", "n_schedules", "n_rates") > limit
    limited_items = limit_per_order(
        semi_join(items, order_stats.where(exceeds_limit), "order_id"), "order_item_id"
    )
    limited_schedules = limit_per_order(
        get_order_schedules(limited_items), "schedule_id"
    )
    limited_rates = limit_per_key(rates, ["schedule_id"], ["rate_id"], limit)
    limited_stats = (
        limit_per_order(
            skew_join(limited_schedules, limited_rates, "schedule_id"), "rate_id"
        )
        .groupBy("order_id")
        .agg(F.count("*").alias("n_left"), F.max("rate_id").alias("max_left_id"))
    )
    n_kept = F.when(exceeds_limit, F.col("n_left")).otherwise(F.col("n_rates"))
    last_rate_id = F.when(exceeds_limit, F.col("max_left_id")).otherwise(
        F.col("max_rate_id")
    )
    return (
        lookup_join(
            _get_deals_with_order(tables),
            order_stats.join(limited_stats, "order_id", "left"),
            "order_id",
        )
        .fillna(0)
        .select(
            "opportunity_id",
            "n_items",
            "n_rates",
            n_kept.alias("n_kept"),
            last_rate_id.alias("last_rate_id"),
            (n_kept < F.col("n_rates")).alias("truncated"),
        )
    )


def _get_deals_with_order(tables: Tables) -> DataFrame:
    deals = attach_first_order(tables.opportunity, tables.sales_order)
    return deals.where(F.col("order_id").isNotNull())
