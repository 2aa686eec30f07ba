"""Audits for validating price ladders before they go live."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import all_not_null
from dealmeter.operators import rate_cards
from dealmeter.operators.deals import enrich_deals
from dealmeter.operators.ladders import (
    LADDER_KEY,
    get_billable_rates,
    build_tiers,
    aggregate_bounds,
    fingerprint,
    is_inverted,
    summarise_ladders,
)
from dealmeter.operators.rates import merge_rate_reads
from dealmeter.relational.joins import anti_join, lookup_join, semi_join
from dealmeter.relational.ordered import previous_non_null
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.sources.responses import parse_rate_records
from dealmeter.sources.tables import Source, Tables

STANDARD_QUANTITIES = (1, 100, 1_000, 10_000)
MAPPED_NAMES_PER_PAGE = 1_000


def ladder_defects(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag suspicious ladders and those billing would reject, one row per ladder and ``defect``.

    A tier is ``inverted`` if it ends before it starts, a ``late_start`` if it leaves the first
    units unpriced, a ``price_rise`` if its unit price exceeds the previous tier's, and
    ``not_positive`` if its unit price is zero or negative.
    """
    rates = get_billable_rates(Tables(spark, source), rules)
    tiers = build_tiers(rates, price_before=previous_non_null(F.col("unit_price")))
    defect_conditions = {
        "inverted": is_inverted(),
        "late_start": (F.col("tier_no") == 1) & (F.col("starting_quantity") > 1),
        "price_rise": F.col("unit_price") > F.col("price_before"),
        "not_positive": F.col("unit_price") <= 0,
    }
    defects = F.array(
        *(F.when(condition, name) for name, condition in defect_conditions.items())
    )
    return (
        tiers.select(*LADDER_KEY, "tier_no", F.explode(defects).alias("defect"))
        .where(F.col("defect").isNotNull())
        .groupBy(*LADDER_KEY, "defect")
        .agg(F.count("*").alias("n_tiers"), F.min("tier_no").alias("first_tier_no"))
    )


def component_collisions(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find deals where multiple product names map to the same billing component.

    If ``same_prices`` is true, the ladders are identical, so it doesn't matter which one is used.
    """
    ladders = summarise_ladders(
        build_tiers(get_billable_rates(Tables(spark, source), rules))
    )
    # The collected list is bounded by the size of the component map.
    product_names = F.array_join(F.sort_array(F.collect_list("product_name")), " | ")
    return (
        ladders.groupBy("opportunity_id", "component_id")
        .agg(
            F.count("*").alias("n_products"),
            product_names.alias("product_names"),
            (F.min("fingerprint") == F.max("fingerprint")).alias("same_prices"),
        )
        .where(F.col("n_products") > 1)
    )


def shared_ladders(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find identical valid ladders within a component that could share one price point.

    Returns one row per group of two or more, identified by its lowest (deal, product) key.
    """
    label_columns = ("account_id", "component_id")
    return (
        aggregate_bounds(
            get_billable_rates(Tables(spark, source), rules), *label_columns
        )
        .groupBy(*LADDER_KEY, *label_columns)
        .agg(
            F.bool_or("is_repeated").alias("is_invalid"),
            F.count("*").alias("n_tiers"),
            fingerprint("lower_bound", "unit_price"),
        )
        .where(~F.col("is_invalid"))
        .groupBy("component_id", "n_tiers", "fingerprint")
        .agg(
            F.min(F.struct(*LADDER_KEY)).alias("least"),
            F.count("*").alias("n_ladders"),
            F.count_distinct("account_id").alias("n_accounts"),
        )
        .where(F.col("n_ladders") > 1)
        .select("least.*", "component_id", "n_tiers", "n_ladders", "n_accounts")
    )


def stale_price_points(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find ladders that change when later CRM rate reads are merged in.

    Price points are created only once, so billing keeps charging the old prices. ``change_kind`` is
    ``added``, ``removed``, ``invalidated``, ``repaired`` or ``repriced``.
    """
    tables = Tables(spark, source)
    refreshed_rates = merge_rate_reads(
        tables.consumption_rate, parse_rate_records(tables.api_message)
    )

    def summarise_snapshot(snapshot: Tables, alias: str) -> DataFrame:
        ladders = summarise_ladders(build_tiers(get_billable_rates(snapshot, rules)))
        return ladders.select(
            *LADDER_KEY, F.struct("n_tiers", "is_valid", "fingerprint").alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old.is_valid & ~new.is_valid, "invalidated")
        .when(~old.is_valid & new.is_valid, "repaired")
        .otherwise("repriced")
    )
    new_ladders = summarise_snapshot(
        tables.replacing(consumption_rate=refreshed_rates), "new"
    )
    return (
        summarise_snapshot(tables, "old")
        .join(new_ladders, list(LADDER_KEY), "full")
        .where(~old.eqNullSafe(new))
        .select(
            *LADDER_KEY,
            change_kind.alias("change_kind"),
            F.coalesce(old.n_tiers, F.lit(0)).alias("n_tiers_before"),
            F.coalesce(new.n_tiers, F.lit(0)).alias("n_tiers_after"),
        )
    )


def volume_charge_preview(
    spark: SparkSession,
    source: Source,
    *,
    rules: Rules = DEFAULT_RULES,
    quantities: Sequence[int] = STANDARD_QUANTITIES,
) -> DataFrame:
    """Calculate the charge for each valid ladder at the given ``quantities``.

    Under volume pricing, all units are billed at the price of the tier containing the quantity.
    Quantities below the first tier have a null price.
    """
    tiers = aggregate_bounds(get_billable_rates(Tables(spark, source), rules))

    def build_quote(quantity: int) -> Column:
        eligible_bound = F.when(F.col("lower_bound") <= quantity, F.col("lower_bound"))
        return F.struct(
            F.lit(quantity).cast("bigint").alias("quantity"),
            F.nullifzero(F.count(eligible_bound)).alias("tier_no"),
            F.max_by("unit_price", eligible_bound).alias("unit_price"),
        )

    return (
        tiers.groupBy(*LADDER_KEY)
        .agg(
            F.bool_or("is_repeated").alias("is_invalid"),
            F.array(*map(build_quote, quantities)).alias("quotes"),
        )
        .where(~F.col("is_invalid"))
        .select(*LADDER_KEY, F.inline("quotes"))
        .withColumn(
            "charge", (F.col("quantity") * F.col("unit_price")).cast("decimal(38,6)")
        )
    )


def unmapped_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find priced product names with no component mapping and suggest the closest mapped name.

    ``distance`` is the Levenshtein distance between the lowercased names.
    """
    tables = Tables(spark, source)
    deals = tables.opportunity.select("opportunity_id", "account_id", "quote_id")
    lines = rate_cards.build_order_lines(
        enrich_deals(deals, tables), tables.order_item, tables.crm_product
    ).where(all_not_null("account_name", "product_name"))
    schedules = rate_cards.explode_item_schedules(
        anti_join(lines, tables.component_map, "product_name")
    )
    unmapped = (
        semi_join(
            schedules,
            rate_cards.filter_complete_rates(tables.consumption_rate),
            "schedule_id",
        )
        .select("product_name", "opportunity_id", "account_id")
        .distinct()
        .groupBy("product_name")
        .agg(
            F.count("*").alias("n_deals"),
            F.count_distinct("account_id").alias("n_accounts"),
        )
    )
    return _suggest_mapped_names(unmapped, tables.component_map)


def _suggest_mapped_names(unmapped: DataFrame, component_map: DataFrame) -> DataFrame:
    """Add ``nearest_name``, ``distance`` and ``component_id`` for the closest mapped name.

    Matching runs on distinct names, so cost scales with catalogue size rather than sales volume.
    The map is hash-bucketed into pages of a fixed target size, each yielding one candidate per name.
    """
    n_pages = max(1, math.ceil(component_map.count() / MAPPED_NAMES_PER_PAGE))
    pages = component_map.groupBy(
        F.pmod(F.hash("product_name"), n_pages).alias("page")
    ).agg(F.collect_list(F.struct("product_name", "component_id")).alias("entries"))

    def score_candidate(entry: Column) -> Column:
        distance = F.levenshtein(F.lower("product_name"), F.lower(entry.product_name))
        return F.struct(
            distance.cast("bigint").alias("distance"),
            entry.product_name.alias("nearest_name"),
            entry.component_id.alias("component_id"),
        )

    name_page_pairs = unmapped.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
    )
    return (
        lookup_join(name_page_pairs, pages, "page")
        .groupBy(*unmapped.columns)
        .agg(F.min(F.array_min(F.transform("entries", score_candidate))).alias("best"))
        .select(
            *unmapped.columns, "best.nearest_name", "best.distance", "best.component_id"
        )
    )
