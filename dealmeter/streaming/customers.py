"""Get or create each webhook's billing customer using the data known at its arrival time.

A micro-batch interleaves webhooks with other messages. Each lookup is therefore an as-of join on
arrival order, which makes the result independent of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.wire import CUSTOMER
from dealmeter.operators.customers import build_customer_requests, fill_profiles
from dealmeter.operators.deals import is_ready
from dealmeter.plans.messages import ingest_webhooks
from dealmeter.plans.pricing import deal_readiness
from dealmeter.relational.joins import anti_join, lookup_join, semi_join, skew_join
from dealmeter.relational.keyed import first_per_key
from dealmeter.relational.ordered import (
    next_value,
    previous_non_null,
    compute_window_measures,
)
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.senders import Sender
from dealmeter.sinks.outbox import RequestDispatcher
from dealmeter.sinks.store import Output, Store
from dealmeter.sources.responses import RECORD_VERSION_ORDER
from dealmeter.sources.tables import Source, Tables
from dealmeter.streaming.directory import LOOKUP_KINDS, DirectoryLog
from dealmeter.streaming.feeds import REPLAY_FEED, Feed, StreamJob

ARRIVAL_ORDER = ("received_at", "message_id")
RESOLVED_SCHEMA = (
    "message_id bigint, opportunity_id string, account_id string, email string, "
    "email_source string, action string, billing_customer_id bigint"
)


def stream_resolve_customers(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feed: Feed = REPLAY_FEED,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Get or create the billing customer of each webhook for a ready deal, as messages arrive.

    Micro-batches must be ordered by ``received_at``. Returns the ``resolved_customers`` table, with
    one row per webhook. ``action`` is ``found`` in billing, ``created``, ``reused`` from an earlier
    webhook, or ``rejected``. A rejected account is retried on its next webhook in a later
    batch.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    dispatcher = store.courier(sender)
    directory = DirectoryLog(store, "resolver_directory")
    resolved_table = store.upsert_table(
        "resolved_customers", RESOLVED_SCHEMA, _deduplicate_resolutions
    )
    ready_deals = deal_readiness(spark, source, rules=rules).where(is_ready())
    deals = tables.opportunity.select("opportunity_id", "account_id", "quote_id")
    deals = materialize(deals.join(ready_deals, "opportunity_id", "left_semi"))

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        directory.learn(messages, batch_id)
        webhooks = materialize(
            skew_join(ingest_webhooks(messages, store), deals, "opportunity_id")
        )
        quotes, contacts, customers = directory.reads_for(webhooks)
        enriched = _lookup_value_as_of(webhooks, "quote_id", quotes, "contact_id")
        enriched = _lookup_value_as_of(
            enriched, "contact_id", contacts, "contact_email"
        )
        enriched = enriched.join(
            _lookup_customers_as_of(webhooks, customers), "message_id", "left"
        )
        profiles = materialize(
            fill_profiles(
                enriched, tables.crm_account, rules, *ARRIVAL_ORDER, "found_id"
            )
        )
        created_customers = resolved_table.read(
            lambda df: semi_join(df.where("action = 'created'"), webhooks, "account_id")
        )
        resolved_table.upsert(
            _get_or_create_customers(profiles, created_customers, dispatcher, rules),
            batch_id,
        )

    job = StreamJob(
        "resolve_customers",
        ["api_message"],
        write_batch,
        kinds=("webhook", *LOOKUP_KINDS),
    )
    job.run(tables, store, feed)
    return resolved_table.read()


def _lookup_value_as_of(
    webhooks: DataFrame, join_key: str, versions: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the latest value seen for ``join_key`` before each webhook."""
    updates = versions.select(
        F.col("record_id").alias(join_key),
        F.struct("value").alias("read"),
        *RECORD_VERSION_ORDER,
    )
    events = materialize(
        webhooks.unionByName(updates.distinct(), allowMissingColumns=True)
    )
    filled = compute_window_measures(
        events,
        [join_key],
        RECORD_VERSION_ORDER,
        {"last": previous_non_null(F.col("read"))},
    )
    return filled.where(F.col("read").isNull()).select(
        *webhooks.columns, F.col("last.value").alias(output_column)
    )


def _lookup_customers_as_of(
    webhooks: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    """Return ``found_id``, the lowest customer ID referencing each webhook's account on arrival.

    Unchanged versions are dropped first, so a webhook joins to each of its account's customers
    once per validity interval, regardless of how often billing was searched.
    """
    customer_key = ["record_id"]
    reference = F.struct("value")
    history = compute_window_measures(
        materialize(customer_versions.distinct()),
        customer_key,
        RECORD_VERSION_ORDER,
        {"before": previous_non_null(reference)},
    )
    changes = materialize(history.where(~reference.eqNullSafe(F.col("before"))))
    intervals = compute_window_measures(
        changes,
        customer_key,
        RECORD_VERSION_ORDER,
        {"until": next_value(F.struct(*ARRIVAL_ORDER))},
    )
    intervals = intervals.select(
        "record_id",
        F.col("value").alias("account_id"),
        F.struct(*ARRIVAL_ORDER).alias("since"),
        "until",
    )
    arrival = F.struct(*ARRIVAL_ORDER)
    return (
        skew_join(webhooks, intervals, "account_id")
        .where(
            (F.col("since") < arrival)
            & (F.col("until").isNull() | (arrival < F.col("until")))
        )
        .groupBy("message_id")
        .agg(F.min(F.col("record_id").cast("bigint")).alias("found_id"))
    )


def _get_or_create_customers(
    profiles: DataFrame,
    created_customers: DataFrame,
    dispatcher: RequestDispatcher,
    rules: Rules,
) -> DataFrame:
    """Request a customer for each account's first unmatched webhook, then resolve all webhooks."""
    creators = created_customers.select(
        "account_id", "message_id", "billing_customer_id"
    )
    creators = creators.toDF("reference", "creator", "created_id")
    unmatched = anti_join(
        profiles.where(F.col("found_id").isNull()), creators, "reference"
    )
    to_create = materialize(first_per_key(unmatched, ["reference"], ARRIVAL_ORDER))
    accepted = dispatcher.deliver(
        CUSTOMER, build_customer_requests(to_create, rules)
    ).where("ok")
    new_customers = to_create.join(accepted, F.col("reference") == F.col("origin_id"))
    creators = creators.union(
        new_customers.select("reference", "message_id", "created_id")
    )
    action = (
        F.when(F.col("found_id").isNotNull(), "found")
        .when(F.col("creator") == F.col("message_id"), "created")
        .when(F.col("creator").isNotNull(), "reused")
        .otherwise("rejected")
    )
    return lookup_join(profiles, creators, "reference").select(
        "message_id",
        "opportunity_id",
        F.col("reference").alias("account_id"),
        "email",
        "email_source",
        action.alias("action"),
        F.coalesce("found_id", "created_id").alias("billing_customer_id"),
    )


def _deduplicate_resolutions(answers: DataFrame) -> DataFrame:
    """Keep one row per message, preferring a retried batch's success over an earlier rejection."""
    return first_per_key(
        answers, ["message_id"], [F.col("action") == "rejected", "action"]
    )
