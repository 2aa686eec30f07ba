"""Jobs that span win detection, provisioning and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import COMPLETE, CONTRACT_LINK_FLAG, is_won
from dealmeter.functions.wire import CONTRACT_PATCH, CUSTOMER, EVENT
from dealmeter.operators import contracts
from dealmeter.plans.customers import build_requests_for_won_deals
from dealmeter.plans.provisioning import Provisioner
from dealmeter.plans.reconciliation import plan_patches, reconcile_ledger
from dealmeter.plans.wins import detect_events, publish_events
from dealmeter.relational.joins import lookup_join, mark_matches
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.senders import Sender
from dealmeter.sinks.store import Output, Store
from dealmeter.sources.responses import get_latest_billing_customers
from dealmeter.sources.tables import Source, Tables


def deal_to_contract_cycle(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
    max_attempts: int = 1,
) -> DataFrame:
    """Publish win events, provision their deals, reconcile the ledger, and return deal outcomes.

    The three jobs share one outbox, one receipt table and one ledger, and each reads the previous
    job's output. Reruns are idempotent because each request is attempted only once; rerun with a
    higher ``max_attempts`` to retry rejected events, customers and subscriptions.

    Returns one row per deal with an event. ``status`` is ``event_failed`` or the provisioning
    status, ``completed`` indicates whether its ledger row is complete, and ``n_contracts`` counts
    the contracts patched with its subscription.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    dispatcher = store.courier(sender, max_attempts)
    store.ledger.adopt(tables.billing_ledger)

    event_summary = materialize(
        publish_events(tables, store, dispatcher, rules)
        .groupBy("opportunity_id")
        .agg(
            F.count("*").alias("n_events"),
            F.min(F.when(F.col("ok"), F.col("changed_at"))).alias("recorded_at"),
        )
    )
    published_deals = event_summary.where(F.col("recorded_at").isNotNull())
    provisioner = Provisioner(tables, store, dispatcher, rules)
    outcomes = provisioner.provision(
        tables.opportunity.join(published_deals, "opportunity_id")
    )
    usage_contracts = contracts.get_usage_contracts(
        tables.core_contract, tables.core_customer, rules
    )
    reconcile_ledger(usage_contracts, store, dispatcher)

    deals = event_summary.join(outcomes, "opportunity_id", "left").fillna(
        {"status": "event_failed"}
    )
    return _attach_subscription_status(deals, store).select(
        "opportunity_id",
        "n_events",
        "status",
        "ab_subscription",
        "completed",
        "n_contracts",
    )


def request_outbox(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Queue the requests the three jobs would send for the input tables, and return the outbox.

    Events and contract patches are only queued. Won deals are provisioned, because each
    provisioning request depends on the responses to earlier ones.
    """
    provisioner = Provisioner.open(spark, source, output, sender, rules)
    tables = provisioner.tables
    outbox = provisioner.store.outbox
    outbox.add(
        EVENT, detect_events(tables.opportunity_change, tables.opportunity, rules)
    )
    provisioner.provision(tables.opportunity.where(is_won(rules)))
    outbox.add(CONTRACT_PATCH, plan_patches(tables, tables.billing_ledger, rules))
    return outbox.requests().select("kind", "request_key", "target_id", "body")


def dispatch_requests(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Queue and send create-customer and patch requests, which depend on no earlier response.

    Returns the latest receipt for each request, with the created id or the error.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    dispatcher = store.courier(sender)
    existing_customers = get_latest_billing_customers(tables.api_message)
    dispatcher.deliver(
        CUSTOMER, build_requests_for_won_deals(tables, existing_customers, rules)
    )
    dispatcher.deliver(
        CONTRACT_PATCH, plan_patches(tables, tables.billing_ledger, rules)
    )
    receipts = store.outbox.receipts(CUSTOMER, CONTRACT_PATCH)
    return receipts.select("request_key", "kind", "ok", "created_id", "error")


def _attach_subscription_status(deals: DataFrame, store: Store) -> DataFrame:
    """Add the ``completed`` flag and the ``n_contracts`` count for each deal's subscription."""
    completed_rows = store.ledger.read().where(F.col(CONTRACT_LINK_FLAG) == COMPLETE)
    contract_counts = (
        store.outbox.requests(CONTRACT_PATCH)
        .groupBy(contracts.patched_subscription().alias("ab_subscription"))
        .agg(F.count("*").alias("n_contracts"))
    )
    flagged_deals = mark_matches(deals, completed_rows, "ab_subscription", "completed")
    return lookup_join(flagged_deals, contract_counts, "ab_subscription").fillna(
        {"n_contracts": 0}
    )
