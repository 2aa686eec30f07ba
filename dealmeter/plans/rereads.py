"""Jobs that process the query responses for records re-fetched from the CRM."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import is_won
from dealmeter.functions.wire import (
    CUSTOMER,
    PRICE_POINT,
    SUBSCRIPTION,
    get_body_field,
    body_array_length,
)
from dealmeter.plans.messages import ingest_webhooks
from dealmeter.plans.provisioning import (
    CustomerLookups,
    Provisioner,
    read_subscription_requests,
)
from dealmeter.relational.joins import lookup_join, semi_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.senders import Sender, validating_dry_run_sender
from dealmeter.sinks.store import Output, Store
from dealmeter.sources.crm_tables import (
    CRM_TABLES,
    PARENT_KEY_BY_ENTITY,
    assemble_table,
    parse_entity_records,
    get_latest_valid_records,
)
from dealmeter.sources.responses import record_count
from dealmeter.sources.schemas import SCHEMAS
from dealmeter.sources.tables import Source, Tables

REJECTED_SCHEMA = (
    "response_id bigint, position int, entity string, record_id string, problem string"
)
FIRST_REJECTIONS_SCHEMA = (
    "request_key string, kind string, content array<string>, value string"
)

# For each request kind, the body field that billing is most likely to reject.
COMPARED_FIELD_BY_KIND = {
    CUSTOMER: "email",
    PRICE_POINT: "prices",
    SUBSCRIPTION: "components",
}


def load_crm_responses(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load the CRM's query responses into the six tables that provisioning reads.

    Overwrites each ``crm/<table>``. Returns the latest valid version of each record per entity,
    with its parent id and, for deals and items, the number of nested lines or schedules.
    """
    store = Store(spark, output)
    records = materialize(
        _validate_and_deduplicate_records(Tables(spark, source), store),
        small_files=True,
    )
    crm_tables = _overwrite_crm_tables(records, store)
    child_counts_by_entity = {
        name: crm_tables[name].select(
            F.lit(name), key_col, F.array_size(children_col).cast("bigint")
        )
        for name, key_col, children_col in (
            ("opportunity", "opportunity_id", "opportunity_lines"),
            ("order_item", "order_item_id", "schedule_ids"),
        )
    }
    has_child_array = F.col("entity").isin(*child_counts_by_entity)
    child_counts = reduce(DataFrame.union, child_counts_by_entity.values()).toDF(
        "entity", "record_id", "n_children"
    )
    records_with_counts = records.where(has_child_array).join(
        child_counts, ["entity", "record_id"], "left"
    )
    parent_id_exprs = (
        F.when(F.col("entity") == name, F.col(parent_key))
        for name, parent_key in PARENT_KEY_BY_ENTITY.items()
        if parent_key
    )
    return records_with_counts.unionByName(
        records.where(~has_child_array), allowMissingColumns=True
    ).select(
        "entity",
        "record_id",
        F.col("message_id").alias("response_id"),
        F.coalesce(*parent_id_exprs).alias("parent_id"),
        *("product_id", "created_at", "lower_bound", "unit_price", "n_children"),
    )


def provision_from_responses(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the deals from the CRM's query responses, and provision those referenced by a webhook.

    Returns one row per loaded deal. ``status`` is ``no_webhook`` or a ``provision_webhooks``
    status. ``customer_email`` is the address sent for the deal's account, if any.
    ``n_components`` and ``n_tiers`` count its accepted price points and their tiers.
    """
    provisioner = Provisioner.open(spark, source, output, sender, rules)
    store = provisioner.store
    outbox = provisioner.store.outbox
    crm_tables = _overwrite_crm_tables(
        _validate_and_deduplicate_records(provisioner.tables, store), store
    )
    tables = provisioner.tables.replacing(**crm_tables)
    webhook_deals = semi_join(
        tables.opportunity, ingest_webhooks(tables.api_message, store), "opportunity_id"
    )
    outcomes = (
        replace(provisioner, tables=tables).provision(webhook_deals).drop("account_id")
    )

    emails = outbox.requests(CUSTOMER).select("origin_id", get_body_field("email"))
    tier_counts = (
        outbox.attach_created_ids(PRICE_POINT, outbox.requests(PRICE_POINT))
        .where("ok")
        .groupBy(F.col("origin_id").alias("opportunity_id"))
        .agg(F.sum(body_array_length("prices")).alias("n_tiers"))
    )
    return (
        lookup_join(
            tables.opportunity,
            emails.toDF("account_id", "customer_email"),
            "account_id",
        )
        .join(outcomes, "opportunity_id", "left")
        .join(tier_counts, "opportunity_id", "left")
        .fillna({"status": "no_webhook", "n_components": 0, "n_tiers": 0})
        .select(
            "opportunity_id",
            "account_id",
            "status",
            "customer_email",
            "n_components",
            "n_tiers",
            "ab_subscription",
        )
    )


def revise_rejected_requests(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the requests that billing rejected from corrected CRM data, and resend them.

    Won deals are first provisioned from the source tables, once per output directory, and then
    again with the later CRM responses upserted into those tables. The second pass also completes
    deals that were blocked by a rejection. Returns one row per initially rejected request, with the
    old and new values of its compared field. ``action`` is ``revised``, ``unchanged``, or
    ``withdrawn`` if the request is no longer needed.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    dispatcher = store.courier(sender, trial_sender=validating_dry_run_sender)
    rejections_table = store.snapshot_table("first_rejections", FIRST_REJECTIONS_SCHEMA)
    provisioner = Provisioner(tables, store, dispatcher, rules)
    lookups = CustomerLookups.of(tables.api_message).materialized()
    if rejections_table.current_version() is None:
        initial_responses = _provision_won_deals(provisioner, lookups)
        rejections_table.replace(
            _summarize_responses(initial_responses).where(~F.col("ok"))
        )

    crm_tables = _overwrite_crm_tables(
        _validate_and_deduplicate_records(tables, store), store
    )
    corrected_tables = {
        name: _upsert(tables.read(name), df) for name, df in crm_tables.items()
    }
    provisioner = replace(provisioner, tables=tables.replacing(**corrected_tables))
    retry_responses = _provision_won_deals(provisioner, lookups)

    old = rejections_table.read().alias("old")
    rejected_keys = materialize(old.select("request_key").distinct())
    matched_responses = {
        kind: df.join(rejected_keys, "request_key", "left_semi")
        for kind, df in retry_responses.items()
    }
    new = _summarize_responses(matched_responses).alias("new")
    action = (
        F.when(F.col("ok").isNull(), "withdrawn")
        .when(F.col("old.content") == F.col("new.content"), "unchanged")
        .otherwise("revised")
    )
    return old.join(new, ["request_key", "kind"], "left").select(
        "request_key",
        "kind",
        action.alias("action"),
        F.col("ok").eqNullSafe(True).alias("ok"),
        F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"),
    )


def _validate_and_deduplicate_records(tables: Tables, store: Store) -> DataFrame:
    """Quarantine invalid responses and records, and return each record's latest valid version."""
    messages = tables.crm_response.withColumnsRenamed(
        {"response_id": "message_id", "entity": "kind"}
    )
    messages = messages.where(F.col("kind").isin(*PARENT_KEY_BY_ENTITY))
    response_quarantine = store.append_table(
        "quarantine/crm_responses",
        f"{SCHEMAS['crm_response']}, problem string",
        ["response_id"],
    )
    malformed_responses = messages.where(record_count().isNull()).withColumn(
        "problem", F.lit("no_record_list")
    )
    response_quarantine.append_new(
        malformed_responses.toDF(*response_quarantine.columns).distinct()
    )

    parsed_records = materialize(parse_entity_records(messages), small_files=True)
    record_quarantine = store.append_table(
        "quarantine/crm_records", REJECTED_SCHEMA, ["response_id", "position"]
    )
    invalid_records = parsed_records.where("problem IS NOT NULL").withColumnRenamed(
        "message_id", "response_id"
    )
    record_quarantine.append_new(
        invalid_records.select(*record_quarantine.columns).distinct()
    )
    return get_latest_valid_records(parsed_records)


def _overwrite_crm_tables(records: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Overwrite each ``crm/<table>`` from ``records``, and return the stored tables."""
    snapshot_tables = {
        name: store.snapshot_table(f"crm/{name}", SCHEMAS[name]) for name in CRM_TABLES
    }
    for name, table in snapshot_tables.items():
        table.replace(assemble_table(records, name))
    return {name: table.read() for name, table in snapshot_tables.items()}


def _upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return existing.join(updates, existing.columns[0], "left_anti").unionByName(updates)


def _provision_won_deals(
    provisioner: Provisioner, lookups: CustomerLookups
) -> dict[str, DataFrame]:
    """Provision the won deals, and return the resulting requests by kind, each with ``ok``."""
    tables = provisioner.tables
    won_deals = tables.opportunity.where(is_won(provisioner.rules))
    responses_by_kind = provisioner.send(won_deals, lookups).by_kind
    provisioner.record(
        materialize(read_subscription_requests(provisioner.store).drop("n_components"))
    )
    return responses_by_kind


def _summarize_responses(responses_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Union the responses of all kinds, with request ``content`` and compared field ``value``."""
    summaries = (
        responses_by_kind[kind].select(
            "request_key",
            F.lit(kind).alias("kind"),
            F.array("target_id", "body").alias("content"),
            get_body_field(field_name).alias("value"),
            "ok",
        )
        for kind, field_name in COMPARED_FIELD_BY_KIND.items()
    )
    return reduce(DataFrame.union, summaries)
