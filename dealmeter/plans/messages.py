"""Parse the raw JSON message log into tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.scratch import materialize
from dealmeter.sinks.store import Output, Store
from dealmeter.sources import responses
from dealmeter.sources.tables import Source, Tables
from dealmeter.sources.webhooks import decode_messages, deduplicate_webhooks


def ingest_webhooks(messages: DataFrame, store: Store) -> DataFrame:
    """Decode the webhooks in ``messages``, quarantine invalid ones and deduplicate the result."""
    decoded = materialize(decode_messages(messages))
    store.quarantine(decoded)
    return deduplicate_webhooks(decoded)


def decode_webhooks(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Extract the deal id from each webhook, or report the failure reason.

    Returns one row per message. Rows with a ``problem`` are also written to
    ``quarantine/messages``.
    """
    return ingest_webhooks(Tables(spark, source).api_message, Store(spark, output))


def scan_crm_records(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    kinds: Sequence[str] = ("quote", "contact"),
) -> DataFrame:
    """Extract the latest records from CRM query responses, by default quotes and contacts.

    Returns one row per ``kind`` and ``record_id``, from the latest message containing the record.
    Fields specific to other ``kinds`` are null. Malformed JSON payloads are written to
    ``quarantine/messages``.
    """
    messages = Tables(spark, source).api_message
    entity_dfs = [
        responses.get_latest_crm_records(messages, kind).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind in kinds
    ]
    Store(spark, output).quarantine(
        responses.find_malformed_responses(messages, *kinds)
    )
    records = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entity_dfs
    )
    return records.select(*records.drop("message_id").columns, "message_id")


def scan_billing_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the latest record for each customer id from billing search results."""
    return responses.get_latest_billing_customers(Tables(spark, source).api_message)
