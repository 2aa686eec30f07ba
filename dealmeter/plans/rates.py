"""Rate table maintenance: refresh it from the CRM and validate it before pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.operators.rates import check_rates, merge_rate_reads
from dealmeter.scratch import materialize
from dealmeter.sinks.store import Output, Store
from dealmeter.sources.responses import parse_rate_records
from dealmeter.sources.schemas import SCHEMAS
from dealmeter.sources.tables import Source, Tables

RATE_SCHEMA = SCHEMAS["consumption_rate"]
REJECTED_SCHEMA = "message_id bigint, position int, raw_record string, problem string"


def refresh_rates(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert the latest rates reported by the CRM into the stored rate table.

    Source rates missing from the ``rates`` table are inserted first. Records that don't match its
    schema are written to ``quarantine/rate_records``. Returns the merged table with this run's
    action for each row: ``inserted``, ``updated`` or ``kept``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    parsed_records = materialize(parse_rate_records(tables.api_message))
    invalid_records = parsed_records.where(F.col("problem").isNotNull())
    store.append_table(
        "quarantine/rate_records", REJECTED_SCHEMA, ["message_id", "position"]
    ).append_new(
        invalid_records.select(
            "message_id", "position", "raw_record", "problem"
        ).distinct()
    )

    return store.snapshot_table("rates", RATE_SCHEMA).rewrite_copy(
        tables.consumption_rate,
        "rate_id",
        lambda rates: merge_rate_reads(rates, parsed_records),
    )


def validate_rates(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate every rate, and split the rates into clean and quarantine tables.

    Rates with verdict ``ok`` overwrite ``clean_rates``; the rest overwrite ``quarantine/rates``.
    Otherwise valid rates are deduplicated by schedule and bound, keeping the lowest id.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    checked = materialize(check_rates(tables.consumption_rate, tables.order_item))
    is_valid = F.col("verdict") == "ok"
    store.snapshot_table("clean_rates", RATE_SCHEMA).replace(checked.where(is_valid))
    quarantine = store.snapshot_table(
        "quarantine/rates", f"{RATE_SCHEMA}, verdict string"
    )
    quarantine.replace(checked.where(~is_valid))
    return checked.select("rate_id", "schedule_id", "verdict")
