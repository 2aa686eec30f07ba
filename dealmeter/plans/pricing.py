"""Deal pricing: the tables that provisioning computes before sending any requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import is_won
from dealmeter.operators import ladders, rate_cards
from dealmeter.operators.deals import (
    check_sku_eligibility,
    assess_readiness,
    enrich_deals,
    screen_deals,
)
from dealmeter.relational.joins import skew_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.sources.tables import Source, Tables


def sku_gate(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return whether each deal includes a usage-billed product, and the number of such lines."""
    tables = Tables(spark, source)
    deals = tables.opportunity.select("opportunity_id", "opportunity_lines")
    return check_sku_eligibility(deals, tables.crm_product, rules)


def deal_readiness(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the provisioning readiness status of every deal, won or not.

    ``status`` is the first match among ``skipped_no_sku``, ``no_quote``, ``no_order``,
    ``no_priced_lines`` and ``ready``.
    """
    tables = Tables(spark, source)
    deals = tables.opportunity.withColumn("is_won", is_won(rules))
    screened = screen_deals(deals, tables, rules, "is_won")
    assessed = assess_readiness(screened, rate_cards.get_priced_orders(tables))
    return assessed.select("opportunity_id", "account_id", "is_won", "status")


def flatten_rate_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each deal's first order into one row per item, schedule and rate.

    Items without a schedule and schedules without a rate are retained, with nulls.
    """
    tables = Tables(spark, source)
    return rate_cards.flatten(_get_all_enriched_deals(tables), tables).select(
        "opportunity_id",
        "order_id",
        "order_item_id",
        "schedule_id",
        "rate_id",
        "account_id",
        "account_name",
        "product_id",
        "product_name",
        *rate_cards.RATE_VALUE_COLUMNS,
    )


def priced_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rates usable for pricing each deal: those with no missing values."""
    tables = Tables(spark, source)
    return rate_cards.build_priced_lines(
        _get_all_enriched_deals(tables), tables
    ).select(
        "opportunity_id",
        "order_item_id",
        "rate_id",
        "account_id",
        "account_name",
        "product_name",
        *rate_cards.RATE_VALUE_COLUMNS,
    )


def price_tiers(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the volume price tiers to send to billing for every won usage deal.

    Returns one row per deal, mapped product name and tier. Each tier ends one unit before the next
    starts, and the last tier has no upper bound.
    """
    return ladders.build_tiers(ladders.get_billable_rates(Tables(spark, source), rules))


def price_points(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one price point request per won usage deal and product, with its tiers as JSON.

    Requests that billing would reject are included, with ``is_valid`` set to false.
    """
    requests = ladders.build_price_points(
        ladders.get_billable_rates(Tables(spark, source), rules)
    )
    return requests.drop("target_id", "origin_id", "body")


def price_point_pages(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the price points paginated at 200 tiers per row, to limit row size.

    ``n_pages``, ``n_tiers`` and ``is_valid`` describe the whole price ladder and are repeated on
    each of its pages.
    """
    pages = materialize(
        ladders.build_pages(ladders.get_billable_rates(Tables(spark, source), rules))
    )
    totals = pages.groupBy(*ladders.LADDER_KEY).agg(
        F.count("*").alias("n_pages"), *ladders.ladder_totals()
    )
    return skew_join(pages, totals, ladders.LADDER_KEY).select(
        *ladders.LADDER_KEY,
        *("page_no", "n_pages", "first_tier_no", "n_page_tiers"),
        *(
            "component_id",
            "request_key",
            "name",
            "pricing_scheme",
            "use_site_exchange_rate",
        ),
        *("prices", "n_tiers", "is_valid"),
    )


def _get_all_enriched_deals(tables: Tables) -> DataFrame:
    deals = tables.opportunity.select("opportunity_id", "account_id", "quote_id")
    return enrich_deals(deals, tables)
