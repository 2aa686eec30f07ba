"""Reconciliation: write pending subscriptions to finance contracts and mark them complete."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import COMPLETE, CONTRACT_LINK_FLAG
from dealmeter.functions.wire import CONTRACT_PATCH
from dealmeter.operators import contracts
from dealmeter.relational.joins import lookup_join, semi_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.senders import Sender, flaky_dry_run_sender
from dealmeter.sinks.outbox import REQUEST_SCHEMA, RequestDispatcher
from dealmeter.sinks.store import Output, Store
from dealmeter.sources.schemas import SCHEMAS
from dealmeter.sources.tables import Source, Tables

# Lock name shared by all jobs that mark ledger rows complete, so only one runs at a time.
RECONCILIATION = "reconciliation"

STAGED_ACCOUNTS_SCHEMA = (
    f"ab_reference string, {CONTRACT_LINK_FLAG} string, n_subscriptions bigint, n_contracts bigint, "
    "n_pairs bigint"
)
STAGED_SUBSCRIPTIONS_SCHEMA = (
    f"ab_reference string, ab_subscription string, {CONTRACT_LINK_FLAG} string"
)


def plan_patches(tables: Tables, ledger: DataFrame, rules: Rules) -> DataFrame:
    """Build a patch for each usage contract whose account is pending in ``ledger``."""
    usage_contracts = contracts.get_usage_contracts(
        tables.core_contract, tables.core_customer, rules
    )
    return contracts.build_patches(
        contracts.get_eligible_contracts(usage_contracts, ledger)
    )


def patch_pending_contracts(
    usage_contracts: DataFrame,
    ledger: DataFrame,
    store: Store,
    dispatcher: RequestDispatcher,
) -> tuple[DataFrame, DataFrame]:
    """Patch the pending accounts' contracts, and return the responses and the staged accounts."""
    patches = contracts.build_patches(
        contracts.get_eligible_contracts(usage_contracts, ledger)
    )
    responses = _key_by_account(dispatcher.deliver(CONTRACT_PATCH, patches))
    return responses, _stage_accounts(
        contracts.build_completion_rows(responses, ledger), store
    )


def reconcile_ledger(
    usage_contracts: DataFrame, store: Store, dispatcher: RequestDispatcher
) -> DataFrame:
    """Patch pending accounts' usage contracts and mark the accounts complete in the stored ledger.

    The ledger is updated atomically as the last step, so an interrupted run is safe to retry.
    Returns the patches with their responses.
    """
    with store.single_run(RECONCILIATION):
        ledger = store.ledger.read()
        responses, staged = patch_pending_contracts(
            usage_contracts, ledger, store, dispatcher
        )
        if not staged.isEmpty():
            store.ledger.merge(ledger, contracts.merge_account_flags(ledger, staged))
    return responses


def contract_patches(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one patch per eligible contract, with its account's latest pending subscription."""
    tables = Tables(spark, source)
    return plan_patches(tables, tables.billing_ledger, rules).select(
        "contract_id",
        "customer_id",
        *contracts.ACCOUNT_SUBSCRIPTION_KEY,
        "request_key",
        "path",
        "body",
    )


def completion_staging(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stage the accounts that a reconciliation run would complete, in ``staging/accounts``.

    Where ``n_pairs`` is above 1, it is ambiguous which subscription belongs on which contract.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    usage_contracts = contracts.get_usage_contracts(
        tables.core_contract, tables.core_customer, rules
    )
    with store.single_run(RECONCILIATION):
        return _stage_accounts(
            contracts.build_completion_rows(usage_contracts, tables.billing_ledger),
            store,
        )


def reconcile_contracts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Patch the usage contracts of every pending account, and mark all its ledger rows complete.

    Finance's responses are stored, but a rejection doesn't block completion; use
    ``reconcile_confirmed`` to require acceptance. Returns the stored ledger, with the number of
    contracts this run patched for each row's account and the subscription written to them.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    dispatcher = store.courier(sender)
    store.ledger.adopt(tables.billing_ledger)
    usage_contracts = contracts.get_usage_contracts(
        tables.core_contract, tables.core_customer, rules
    )
    patch_counts = (
        reconcile_ledger(usage_contracts, store, dispatcher)
        .groupBy(
            "ab_reference",
            contracts.patched_subscription().alias("patched_subscription"),
        )
        .agg(F.count("*").alias("n_contracts"))
    )
    ledger = store.ledger.read()
    return (
        lookup_join(ledger, patch_counts, "ab_reference")
        .select(*ledger.columns, "n_contracts", "patched_subscription")
        .fillna({"n_contracts": 0})
    )


def reconcile_confirmed(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile contracts, marking an account complete only if finance accepted all its patches.

    Only the subscriptions that were pending when the run read the ledger are marked complete.
    Returns the stored ledger, with accepted and rejected patch counts for each row's account.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    dispatcher = store.courier(sender)
    store.ledger.adopt(tables.billing_ledger)
    with store.single_run(RECONCILIATION):
        ledger = store.ledger.read()
        responses = _key_by_account(
            dispatcher.deliver(CONTRACT_PATCH, plan_patches(tables, ledger, rules))
        )
        response_counts = responses.groupBy("ab_reference").agg(
            F.count_if("ok").alias("n_accepted"),
            F.count_if(~F.col("ok")).alias("n_rejected"),
        )
        confirmed_accounts = response_counts.where(F.col("n_rejected") == 0)
        confirmed_subscriptions = semi_join(
            contracts.filter_pending(ledger), confirmed_accounts, "ab_reference"
        )
        staging_table = store.snapshot_table(
            "staging/subscriptions", STAGED_SUBSCRIPTIONS_SCHEMA
        )
        staging_table.replace(
            confirmed_subscriptions.select(
                *contracts.ACCOUNT_SUBSCRIPTION_KEY,
                F.lit(COMPLETE).alias(CONTRACT_LINK_FLAG),
            ).distinct()
        )
        staged = staging_table.read()
        if not staged.isEmpty():
            store.ledger.merge(
                ledger, contracts.merge_subscription_flags(ledger, staged)
            )
    return (
        lookup_join(store.ledger.read(), response_counts, "ab_reference")
        .select(*ledger.columns, "n_accepted", "n_rejected")
        .fillna({"n_accepted": 0, "n_rejected": 0})
    )


def retry_rejected_patches(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
    max_attempts: int = 3,
) -> DataFrame:
    """Send the contract patches and retry rejected ones, up to ``max_attempts`` attempts each.

    Every attempt stores a receipt, so a restarted run can resume. Patches that were never accepted
    overwrite ``quarantine/contract_patches``. Returns one row per patch.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    dispatcher = store.courier(sender, max_attempts, trial_sender=flaky_dry_run_sender)
    queued = store.outbox.queue(
        CONTRACT_PATCH, plan_patches(tables, tables.billing_ledger, rules)
    )
    for attempt in range(1, max_attempts + 1):
        replace(dispatcher, max_attempts=attempt).dispatch(CONTRACT_PATCH, queued)
        if attempt < max_attempts and dispatcher.due(CONTRACT_PATCH, queued).isEmpty():
            break

    results = queued.join(store.outbox.receipts(CONTRACT_PATCH), "request_key")
    quarantine = store.snapshot_table(
        "quarantine/contract_patches", f"{REQUEST_SCHEMA}, attempt bigint, error string"
    )
    quarantine.replace(results.where(~F.col("ok")))
    return results.select(
        F.col("target_id").cast("bigint").alias("contract_id"),
        "request_key",
        F.col("attempt").alias("attempts"),
        "ok",
    )


def contract_field_update(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the patches to a stored copy of the contracts, and return the old and new values.

    Source contracts missing from the ``contracts`` table are inserted first.
    ``action`` is ``untouched``, ``same``, ``filled`` or ``overwritten``.
    """
    tables = Tables(spark, source)
    contracts_table = Store(spark, output).snapshot_table(
        "contracts", SCHEMAS["core_contract"]
    )
    patches = plan_patches(tables, tables.billing_ledger, rules)
    merged = contracts_table.rewrite_copy(
        tables.core_contract,
        "contract_id",
        lambda existing: contracts.apply_patches(existing, patches),
    )
    return merged.select(
        "contract_id", "customer_id", "old_value", "text_field_2", "action"
    )


def _key_by_account(responses: DataFrame) -> DataFrame:
    return responses.withColumnRenamed("origin_id", "ab_reference")


def _stage_accounts(completions: DataFrame, store: Store) -> DataFrame:
    staging_table = store.snapshot_table("staging/accounts", STAGED_ACCOUNTS_SCHEMA)
    staging_table.replace(completions)
    return staging_table.read()
