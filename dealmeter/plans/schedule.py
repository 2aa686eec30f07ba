"""Scheduled reconciliation at the start of every UTC quarter.

Runs depend on each other only through the ledger: a pending row is processed by the first run to
which both the row and a usage contract of its account are visible. All due runs can therefore be
computed in a single pass, instead of reading and rewriting the ledger once per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import COMPLETE, CONTRACT_LINK_FLAG
from dealmeter.functions.times import next_quarter
from dealmeter.functions.wire import CONTRACT_PATCH
from dealmeter.operators import contracts
from dealmeter.plans.reconciliation import RECONCILIATION
from dealmeter.relational.joins import lookup_join, skew_join
from dealmeter.relational.keyed import last_per_key
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.senders import Sender
from dealmeter.sinks.store import Output, Store
from dealmeter.sources.tables import Source, Tables

PATCH_LOG_SCHEMA = (
    "run_date date, contract_id bigint, ab_reference string, ab_subscription string, "
    "logged_at timestamp"
)
PATCH_KEY = ("run_date", "contract_id")


def reconcile_scheduled_runs(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
    through: dt.date | None = None,
) -> DataFrame:
    """Backfill the quarterly reconciliation runs, and return the full patch log.

    Each run covers the ledger rows and contracts dated before its run date. Executes the runs after
    the last checkpointed one, up to the date ``through`` or, by default, until every row is
    covered. Every patch is logged in ``patch_log/run_date=...``, but when several runs patch the
    same contract, only the final value is sent.

    Future runs, and runs needed only for future-dated rows, are executed but not checkpointed, so
    rows that arrive later are still processed by their scheduled run.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    dispatcher = store.courier(sender)
    patch_log = store.append_table(
        "patch_log",
        PATCH_LOG_SCHEMA,
        [*PATCH_KEY, "ab_subscription"],
        partition_by=["run_date"],
    )
    checkpoint_table = store.snapshot_table("last_scheduled_run", "run_date date")
    store.ledger.adopt(tables.billing_ledger)

    with store.single_run(RECONCILIATION):
        ledger = store.ledger.read()
        start_date = _collect_date_literal(
            checkpoint_table.read().select(F.add_months(F.max("run_date"), 3))
        )
        event_times = ledger.select("recorded_at").union(
            tables.core_contract.select("created_at")
        )
        end_date = (
            F.trunc(F.lit(through), "quarter")
            if through
            else _get_final_run_date(event_times)
        )
        is_due = F.coalesce(start_date <= end_date, end_date.isNotNull())
        if spark.range(1).where(is_due).isEmpty():
            return _deduplicate_patch_log(patch_log.read())

        usage_contracts = contracts.get_usage_contracts(
            tables.core_contract, tables.core_customer, rules
        )
        patches = materialize(
            plan_patches_by_run(usage_contracts, ledger, start_date, end_date)
        )
        patch_log.append_new(patches.withColumn("logged_at", F.current_timestamp()))
        latest_patches = last_per_key(patches, ["contract_id"], ["run_date"])
        dispatcher.deliver(CONTRACT_PATCH, contracts.build_patches(latest_patches))
        store.ledger.merge(ledger, complete_processed_rows(ledger, patches))
        checkpoint_table.rewrite(
            lambda checkpoint: _find_last_finished_run(
                checkpoint, event_times, end_date
            )
        )
    return _deduplicate_patch_log(patch_log.read())


def plan_patches_by_run(
    usage_contracts: DataFrame, ledger: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Compute the patches for runs from ``start_date`` (which may be null) through ``end_date``."""
    dated_contracts = usage_contracts.select(
        "contract_id", "ab_reference", next_quarter("created_at").alias("seen_on")
    )
    first_run_by_account = dated_contracts.groupBy("ab_reference").agg(
        F.min("seen_on").alias("opens_on")
    )
    scheduled_rows = (
        skew_join(
            contracts.filter_pending(ledger), first_run_by_account, "ab_reference"
        )
        .withColumn(
            "run_date",
            F.greatest(next_quarter("recorded_at"), F.col("opens_on"), start_date),
        )
        .where(F.col("run_date") <= end_date)
    )
    # At most one row per account and quarter, which limits fan-out in the join with contracts.
    latest_subscriptions = last_per_key(
        scheduled_rows, ["ab_reference", "run_date"], contracts.RECENCY_ORDER
    )
    return (
        skew_join(dated_contracts, latest_subscriptions, "ab_reference")
        .where(F.col("seen_on") <= F.col("run_date"))
        .select("run_date", "contract_id", *contracts.ACCOUNT_SUBSCRIPTION_KEY)
    )


def complete_processed_rows(ledger: DataFrame, patches: DataFrame) -> DataFrame:
    """Mark ledger rows complete if they predate the last run that patched their account."""
    last_runs = patches.groupBy("ab_reference").agg(
        F.max("run_date").alias("patched_on")
    )
    is_processed = next_quarter("recorded_at") <= F.col("patched_on")
    flag = F.when(is_processed, COMPLETE).otherwise(F.col(CONTRACT_LINK_FLAG))
    return (
        lookup_join(ledger, last_runs, "ab_reference")
        .withColumn(CONTRACT_LINK_FLAG, flag)
        .select(*ledger.columns)
    )


def _deduplicate_patch_log(patch_log: DataFrame) -> DataFrame:
    """Keep the latest row per run and contract, since a run may repeat until it is checkpointed."""
    return last_per_key(patch_log, PATCH_KEY, ["logged_at"]).select(
        *PATCH_KEY, *contracts.ACCOUNT_SUBSCRIPTION_KEY
    )


def _find_last_finished_run(
    checkpoint: DataFrame, event_times: DataFrame, end_date: Column
) -> DataFrame:
    """Return the latest run date up to ``end_date``, ignoring future runs and future-dated rows."""
    now = F.current_timestamp()
    finished_run_date = F.least(
        end_date, next_quarter("recorded_at"), F.add_months(next_quarter(now), -3)
    )
    run_dates = checkpoint.union(
        event_times.where(F.col("recorded_at") <= now).select(finished_run_date)
    )
    return run_dates.select(F.max("run_date").alias("run_date"))


def _get_final_run_date(event_times: DataFrame) -> Column:
    return _collect_date_literal(event_times.select(next_quarter(F.max("recorded_at"))))


def _collect_date_literal(df: DataFrame) -> Column:
    """Collect a DataFrame's single date value and return it as a literal.

    The value is collected as days since the epoch, because it may be later than year 9999.
    """
    (epoch_days,) = df.toDF("day").select(F.unix_date("day")).first()
    return F.date_from_unix_date(F.lit(epoch_days).cast("int"))
