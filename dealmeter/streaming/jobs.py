"""Streaming jobs for provisioning and reconciliation.

A micro-batch scans its lookup tables, but prices, sends and writes only the rows that it
contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import CONTRACT_LINK_FLAG, in_usage_register
from dealmeter.functions.wire import SUBSCRIPTION, request_key
from dealmeter.operators.contracts import (
    ACCOUNT_SUBSCRIPTION_KEY,
    get_account_contracts,
)
from dealmeter.plans.messages import ingest_webhooks
from dealmeter.plans.provisioning import (
    Provisioner,
    read_subscription_requests,
    extract_subscriptions,
)
from dealmeter.plans.reconciliation import RECONCILIATION, patch_pending_contracts
from dealmeter.relational.joins import lookup_join, semi_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.senders import Sender
from dealmeter.sinks.store import Output, Store
from dealmeter.sources.tables import Source, Tables
from dealmeter.streaming.directory import DirectoryLog
from dealmeter.streaming.feeds import REPLAY_FEED, Feed, StreamJob

USAGE_CONTRACT_SCHEMA = "contract_id bigint, customer_id bigint, ab_reference string"


def stream_provision(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feed: Feed = REPLAY_FEED,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Provision each deal once as its webhooks arrive, and append it to the ledger.

    Billing customers and quote contacts come from both the source and messages received since.
    A deal that isn't ready yet, or is rejected, is retried on its next webhook or by running
    ``provision_won_deals`` on the same output folder. Returns each provisioned deal's ledger row.
    """
    provisioner = Provisioner.open(spark, source, output, sender, rules)
    tables = provisioner.tables
    store = provisioner.store
    directory = DirectoryLog(store, "provisioning_directory")
    directory.learn(tables.api_message, batch_id=0)
    if store.outbox.receipt_table(SUBSCRIPTION).exists():
        # A previous run may have stopped between writing a subscription's receipt and ledger row.
        provisioner.record(read_subscription_requests(store))

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        directory.learn(messages, batch_id)
        unsubscribed = _find_unsubscribed_deals(ingest_webhooks(messages, store), store)
        deals = materialize(
            tables.opportunity.join(unsubscribed, "opportunity_id", "left_semi")
        )
        if not deals.isEmpty():
            responses = provisioner.narrowed_to(deals).send(
                deals, directory.current(deals)
            )
            provisioner.record(
                materialize(extract_subscriptions(responses.by_kind[SUBSCRIPTION]))
            )

    StreamJob("provision", ["api_message"], write_batch).run(tables, store, feed)
    return (
        read_subscription_requests(store)
        .join(store.ledger.read(), list(ACCOUNT_SUBSCRIPTION_KEY))
        .select(
            "opportunity_id",
            *ACCOUNT_SUBSCRIPTION_KEY,
            CONTRACT_LINK_FLAG,
            "n_components",
        )
    )


def stream_reconcile(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feed: Feed = REPLAY_FEED,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Complete pending ledger rows as finance contracts arrive, and return the stored ledger.

    Each micro-batch reconciles against the full ``usage_contracts`` table, so it also picks up
    subscriptions that were provisioned after their contract arrived. It logs only the rows that it
    completes; the ledger is compacted every few dozen batches and when the stream ends.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    dispatcher = store.courier(sender)
    store.ledger.adopt(tables.billing_ledger)
    contracts_table = store.append_table(
        "usage_contracts", USAGE_CONTRACT_SCHEMA, ["contract_id"]
    )

    def write_batch(contracts: DataFrame, _batch_id: int) -> None:
        new_contracts = contracts.where(in_usage_register(rules)).dropDuplicates(
            ["contract_id"]
        )
        customers = tables.core_customer.withColumnRenamed(
            "customer_number", "ab_reference"
        )
        contracts_table.append_new(
            lookup_join(new_contracts, customers, "customer_id").select(
                *contracts_table.columns
            )
        )
        usage_contracts = _backfill_late_customers(
            contracts_table.read(), tables.core_customer
        )
        with store.single_run(RECONCILIATION):
            ledger = store.ledger.read()
            _, staged = patch_pending_contracts(
                usage_contracts, ledger, store, dispatcher
            )
            if not staged.isEmpty():
                store.ledger.complete(semi_join(ledger, staged, "ab_reference"))

    StreamJob("link_contracts", ["core_contract"], write_batch).run(tables, store, feed)
    store.ledger.compact()
    return store.ledger.read()


def _find_unsubscribed_deals(webhooks: DataFrame, store: Store) -> DataFrame:
    """Return the deals referenced by the webhooks that have no subscription accepted by billing."""
    request_keys = webhooks.select(
        "opportunity_id", request_key(SUBSCRIPTION, "opportunity_id")
    ).distinct()
    return materialize(
        store.outbox.attach_created_ids(SUBSCRIPTION, request_keys).where(~F.col("ok"))
    )


def _backfill_late_customers(contracts: DataFrame, customers: DataFrame) -> DataFrame:
    """Retry the account lookup for contracts that arrived before their customer."""
    has_account = F.col("ab_reference").isNotNull()
    backfilled = get_account_contracts(
        contracts.where(~has_account).drop("ab_reference"), customers
    )
    return contracts.where(has_account).unionByName(backfilled)
