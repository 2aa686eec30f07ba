"""Build price ladders and their price point and subscription requests.

A ladder consists of all rates for one deal and product *name*, across items, schedules and product
editions. Each rate is a tier that ends one unit before the next one starts. Duplicate lower bounds
therefore produce a tier that ends before it starts, and billing rejects such a ladder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter.functions import wire
from dealmeter.functions.predicates import is_won
from dealmeter.operators.deals import screen_deals
from dealmeter.operators.rate_cards import build_priced_lines
from dealmeter.relational.joins import skew_join
from dealmeter.relational.ordered import (
    WindowMeasure,
    next_value,
    row_number,
    compute_window_measures,
)
from dealmeter.rules import Rules
from dealmeter.scratch import materialize
from dealmeter.sources.tables import Tables

LADDER_KEY = ("opportunity_id", "product_name")
# Two items may reference the same schedule, in which case each of its rates yields two tiers.
TIE_BREAKERS = ("rate_id", "order_item_id")
TIER_ORDER = ("lower_bound", *TIE_BREAKERS)
# A valid ladder has unique bounds, so it needs no tie-breakers.
VALID_TIER_ORDER = ("lower_bound",)
TIERS_PER_PAGE = 200
PRICING_SCHEME = "volume"


def get_won_usage_deals(tables: Tables, rules: Rules) -> DataFrame:
    """Return won new-customer deals that have a usage-billed product, screened and enriched."""
    return screen_deals(tables.opportunity.where(is_won(rules)), tables, rules).where(
        "qualifies"
    )


def get_ladder_rates(enriched_deals: DataFrame, tables: Tables) -> DataFrame:
    """Return the deals' priced rates, selecting only the columns needed to build ladders."""
    return build_priced_lines(enriched_deals, tables).select(
        *LADDER_KEY, *TIER_ORDER, "unit_price", "account_id", "account_name", "order_id"
    )


def map_components(priced_rates: DataFrame, component_map: DataFrame) -> DataFrame:
    """Add the billing ``component_id`` by exact product name, and drop unmapped products."""
    return skew_join(priced_rates, component_map, "product_name")


def get_billable_rates(tables: Tables, rules: Rules) -> DataFrame:
    """Return the rates to send to billing: those for mapped products on won usage deals."""
    priced_rates = get_ladder_rates(get_won_usage_deals(tables, rules), tables)
    return map_components(priced_rates, tables.component_map)


def build_tiers(
    mapped_rates: DataFrame,
    *extra_cols: str,
    order: Sequence[str] = TIER_ORDER,
    **extra_measures: WindowMeasure,
) -> DataFrame:
    """Build one numbered tier per mapped rate, including ``extra_cols`` and ``extra_measures``."""
    rates = mapped_rates.select(
        *LADDER_KEY, *order, "unit_price", "account_id", "component_id", *extra_cols
    )
    measures = {
        "tier_no": row_number(),
        "next_bound": next_value(F.col("lower_bound")),
        **extra_measures,
    }
    return compute_window_measures(
        materialize(rates), LADDER_KEY, order, measures
    ).select(
        "opportunity_id",
        "account_id",
        "product_name",
        "component_id",
        "tier_no",
        F.col("lower_bound").alias("starting_quantity"),
        _ending_quantity(F.col("next_bound")).alias("ending_quantity"),
        "unit_price",
        *extra_cols,
        *extra_measures,
    )


def is_inverted() -> Column:
    """Return whether a tier ends before it starts. Always false for an open-ended tier."""
    return (F.col("ending_quantity") < F.col("starting_quantity")).eqNullSafe(True)


def aggregate_bounds(mapped_rates: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate rates by ladder and bound into ``is_repeated`` and the minimum ``unit_price``.

    A valid ladder has unique bounds, so this yields its tiers without a sort.
    """
    return mapped_rates.groupBy(*LADDER_KEY, *extra_cols, "lower_bound").agg(
        (F.count("*") > 1).alias("is_repeated"), F.min("unit_price").alias("unit_price")
    )


def find_invalid_ladders(mapped_rates: DataFrame) -> DataFrame:
    """Return the ladders that billing would reject, each with its lowest ``repeated_bound``."""
    duplicate_bounds = aggregate_bounds(mapped_rates).where("is_repeated")
    return duplicate_bounds.groupBy(*LADDER_KEY).agg(
        F.min("lower_bound").alias("repeated_bound")
    )


def fingerprint(*columns: str) -> Column:
    """Return an order-independent aggregate hash of a group's rows over the numeric ``columns``.

    The hash is the XOR of a 180-bit digest of each row, so it supports partial aggregation for
    groups of any size. Rows must be unique within a group.
    """
    digest = F.sha2(F.concat_ws(":", *columns), 256)
    words = (F.conv(F.substring(digest, start, 15), 16, 10) for start in (1, 16, 31))
    return F.array(*(F.bit_xor(word.cast("bigint")) for word in words)).alias(
        "fingerprint"
    )


def summarise_ladders(tiers: DataFrame) -> DataFrame:
    """Compute ``n_tiers``, ``is_valid`` and ``fingerprint`` for every ladder, valid or not."""
    return tiers.groupBy(*LADDER_KEY, "component_id").agg(
        F.count("*").alias("n_tiers"),
        F.bool_and(~is_inverted()).alias("is_valid"),
        fingerprint("tier_no", "starting_quantity", "unit_price"),
    )


def build_pages(
    mapped_rates: DataFrame, order: Sequence[str] = TIER_ORDER
) -> DataFrame:
    """Paginate each ladder's tiers into ``prices`` JSON arrays and add the price point settings."""
    tier = wire.serialize_tier(
        *map(F.col, ("starting_quantity", "ending_quantity", "unit_price"))
    )
    sorted_tiers = F.sort_array(
        F.collect_list(F.struct("tier_no", tier.alias("tier")))
    ).tier
    page_no = F.ceil(F.col("tier_no") / TIERS_PER_PAGE).alias("page_no")
    settings = {
        "name": wire.price_point_name(),
        "pricing_scheme": F.lit(PRICING_SCHEME),
        "use_site_exchange_rate": F.lit(False),
    }
    return (
        build_tiers(mapped_rates, "account_name", order=order)
        .groupBy(*LADDER_KEY, "account_name", "component_id", page_no)
        .agg(
            wire.to_json_body(sorted_tiers).alias("prices"),
            F.min("tier_no").alias("first_tier_no"),
            F.count("*").alias("n_page_tiers"),
            F.bool_and(~is_inverted()).alias("is_page_valid"),
        )
        .withColumns(settings)
        .select("*", wire.request_key(wire.PRICE_POINT, *LADDER_KEY))
    )


def ladder_totals() -> tuple[Column, Column]:
    """Return the ``n_tiers`` and ``is_valid`` aggregates over a ladder's pages."""
    return F.sum("n_page_tiers").alias("n_tiers"), F.bool_and("is_page_valid").alias(
        "is_valid"
    )


def build_price_points(
    mapped_rates: DataFrame, order: Sequence[str] = TIER_ORDER
) -> DataFrame:
    """Build one price point request per ladder.

    Billing takes a ladder in a single API call, so its payload must be in one row. Tiers are sorted
    and serialized per page in parallel tasks, and only the serialized pages are concatenated.
    """
    page = F.struct("page_no", F.btrim("prices", F.lit("[]")).alias("entries"))
    entries = F.array_join(F.sort_array(F.collect_list(page)).entries, ",")
    setting_cols = ("name", "pricing_scheme", "use_site_exchange_rate")
    json_prefix, json_suffix = (
        F.btrim(wire.to_json_body(F.struct(*names)), F.lit("{}"))
        for names in (setting_cols[:2], setting_cols[2:])
    )
    request_cols = {
        "target_id": F.col("component_id"),
        "origin_id": F.col("opportunity_id"),
        "body": F.format_string(
            '{%s,"prices":%s,%s}', json_prefix, "prices", json_suffix
        ),
    }
    return (
        build_pages(mapped_rates, order)
        .groupBy(*LADDER_KEY, "component_id", "request_key", *setting_cols)
        .agg(
            F.concat(F.lit("["), entries, F.lit("]")).alias("prices"), *ladder_totals()
        )
        .withColumns(request_cols)
    )


def build_subscriptions(
    deals: DataFrame, price_points: DataFrame, rules: Rules
) -> DataFrame:
    """Build one subscription request per deal, even if none of its price points were created.

    ``price_points`` has the ``component_id`` and ``price_point_id`` of each created price point by
    ``opportunity_id``. A deal has at most one per product name in the component map.
    """
    entries = F.sort_array(F.collect_list(F.struct("price_point_id", "component_id")))
    entries_by_deal = price_points.groupBy("opportunity_id").agg(
        entries.alias("entries")
    )

    def build_component(entry: Column) -> Column:
        return F.struct(
            entry.component_id.alias("component_id"),
            F.lit(True).alias("enabled"),
            entry.price_point_id.alias("price_point_id"),
        )

    fields = {
        "product_handle": F.lit(rules.product_handle),
        "customer_reference": F.col("account_id"),
        "components": F.coalesce(F.transform("entries", build_component), F.array()),
    }
    return (
        deals.select("opportunity_id", "account_id")
        .join(entries_by_deal, "opportunity_id", "left")
        .withColumns(fields)
        .select(
            "opportunity_id",
            *fields,
            wire.request_key(wire.SUBSCRIPTION, "opportunity_id"),
            F.col("account_id").alias("target_id"),
            F.col("opportunity_id").alias("origin_id"),
            wire.to_json_body(F.struct(*fields)).alias("body"),
        )
    )


def _ending_quantity(next_bound: Column) -> Column:
    return F.try_subtract(next_bound, F.lit(1))
