"""Provisioning: create each deal's billing customer, price points, subscription and ledger row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealmeter.functions.predicates import is_won
from dealmeter.functions.times import utc_day
from dealmeter.functions.wire import (
    CUSTOMER,
    PRICE_POINT,
    SUBSCRIPTION,
    body_array_length,
    request_key,
    to_json_body,
)
from dealmeter.operators import customers, ladders
from dealmeter.operators.contracts import build_ledger_rows
from dealmeter.operators.deals import assess_readiness, is_ready, screen_deals
from dealmeter.operators.rate_cards import filter_tables_by_deals
from dealmeter.plans.messages import ingest_webhooks
from dealmeter.relational.joins import anti_join, lookup_join, semi_join, skew_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.senders import Sender
from dealmeter.sinks.outbox import RequestDispatcher
from dealmeter.sinks.store import Output, Store
from dealmeter.sinks.tables import Transform
from dealmeter.sources.responses import get_latest_billing_customers
from dealmeter.sources.tables import Source, Tables
from dealmeter.sources.webhooks import get_webhooks_with_deal_id

SUCCESS = "success"
NO_ID = "accepted_without_id"
NO_ID_SCHEMA = "opportunity_id string, ab_reference string, problem string"
INVALID_LADDER_SCHEMA = (
    "opportunity_id string, product_name string, repeated_bound bigint"
)


@dataclass(frozen=True)
class CustomerLookups:
    """Lookup tables of billing customers and quote contacts, derived from the raw messages."""

    billing_customers: DataFrame
    quote_contacts: DataFrame

    @classmethod
    def of(cls, messages: DataFrame) -> CustomerLookups:
        """Build the lookup tables from a message log."""
        return cls(
            get_latest_billing_customers(messages),
            customers.resolve_quote_contacts(messages),
        )

    def materialized(self) -> CustomerLookups:
        """Materialize the lookup data that provisioning needs, for reuse across runs."""
        references = self.billing_customers.select("reference")
        return CustomerLookups(
            materialize(references), materialize(self.quote_contacts)
        )


@dataclass(frozen=True)
class ProvisioningResults:
    """One run's assessed deals, and its requests by kind with ``ok`` and ``created_id``."""

    deals: DataFrame
    by_kind: dict[str, DataFrame]


@dataclass(frozen=True)
class Provisioner:
    """Provisions a batch of deals in three dependent steps, each applied to the whole batch.

    1. Create the customers missing from billing. A rejection blocks all deals of that account.
    2. Create a price point for each valid ladder. Rejected ones are excluded from the subscription.
    3. Create each deal's subscription from the ids returned in step 2.

    Each step's receipts are persisted before the next step reads them, so an interrupted run can
    resume and provisioning is idempotent per deal. Accepted requests are immutable, so later runs
    read them from the outbox instead of rebuilding them.
    """

    tables: Tables
    store: Store
    courier: RequestDispatcher
    rules: Rules
    is_narrowed: bool = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        output: Output,
        sender: Sender | None,
        rules: Rules,
    ) -> Provisioner:
        """Create a provisioner that reads from ``source`` and writes to ``output``."""
        store = Store(spark, output)
        return cls(Tables(spark, source), store, store.courier(sender), rules)

    def provision(self, opportunities: DataFrame) -> DataFrame:
        """Provision rows of the opportunity table and append new subscriptions to the ledger.

        Also appends any subscriptions that an interrupted run did not record. Ledger rows use the
        deal's ``recorded_at`` if that column exists, otherwise the current timestamp. Returns one
        row per deal, with its ``account_id``, ``was_ready``, ``new_customer``, ``status``,
        ``n_components`` and ``ab_subscription``.
        """
        deals = self.send(
            opportunities, CustomerLookups.of(self.tables.api_message)
        ).deals
        subscriptions = materialize(read_subscription_requests(self.store))
        self.record(subscriptions.join(deals, "opportunity_id", "left"))
        return _build_outcome_report(
            deals.join(subscriptions, "opportunity_id", "left")
        )

    def send(
        self, opportunities: DataFrame, lookups: CustomerLookups
    ) -> ProvisioningResults:
        """Run the three provisioning steps. The ledger is updated separately by ``record``."""
        timestamp_cols = {"recorded_at"} & set(opportunities.columns)
        assessed, priced_rates = self.assess(opportunities, *timestamp_cols)
        customer_responses = self.create_customers(assessed.where(is_ready()), lookups)
        account_results = customer_responses.select("origin_id", "ok").toDF(
            "account_id", "customer_ok"
        )
        deals = materialize(
            lookup_join(assessed.drop("quote_id"), account_results, "account_id")
        )
        eligible_deals = deals.where(
            is_ready() & ~F.col("customer_ok").eqNullSafe(False)
        )
        price_point_responses = self.create_price_points(eligible_deals, priced_rates)
        created_price_points = _select_created_price_points(price_point_responses)
        subscription_responses = self._deliver(
            SUBSCRIPTION,
            eligible_deals.select("opportunity_id"),
            lambda filter_pending: ladders.build_subscriptions(
                filter_pending(eligible_deals),
                filter_pending(created_price_points),
                self.rules,
            ),
        )
        return ProvisioningResults(
            deals,
            {
                CUSTOMER: customer_responses,
                PRICE_POINT: price_point_responses,
                SUBSCRIPTION: subscription_responses,
            },
        )

    def narrowed_to(self, deals: DataFrame) -> Provisioner:
        """Return a provisioner filtered to these materialized deals, to avoid large shuffles."""
        return replace(
            self, tables=filter_tables_by_deals(self.tables, deals), is_narrowed=True
        )

    def assess(
        self, opportunities: DataFrame, *extra_cols: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the deals with their readiness ``status``, and the priced rates of ready deals."""
        screened = materialize(
            screen_deals(opportunities, self.tables, self.rules, *extra_cols)
        )
        rates = ladders.get_ladder_rates(screened.where("qualifies"), self.tables)
        priced_rates = materialize(rates.drop(*ladders.TIE_BREAKERS))
        assessed = assess_readiness(screened, priced_rates).drop(
            "account_name", "order_id"
        )
        return materialize(assessed), priced_rates

    def create_customers(
        self, ready_deals: DataFrame, lookups: CustomerLookups
    ) -> DataFrame:
        """Send requests to create the missing customers, and return the responses."""
        deals = materialize(
            customers.get_new_customer_deals(ready_deals, lookups.billing_customers)
        )

        def build_requests(filter_pending: Transform) -> DataFrame:
            profiles = customers.build_profiles(
                filter_pending(deals),
                self.tables.crm_account,
                lookups.quote_contacts,
                self.rules,
            )
            return customers.build_customer_requests(profiles, self.rules)

        return self._deliver(CUSTOMER, deals.select("account_id"), build_requests)

    def create_price_points(
        self, deals: DataFrame, priced_rates: DataFrame
    ) -> DataFrame:
        """Send requests to create the valid price points of ``deals``, and return the responses.

        Invalid ladders are written to ``quarantine/ladders``; their requests are not built or sent.
        """
        mapped_rates = ladders.map_components(priced_rates, self.tables.component_map)
        invalid_ladders = materialize(ladders.find_invalid_ladders(mapped_rates))
        quarantine = self.store.append_table(
            "quarantine/ladders", INVALID_LADDER_SCHEMA, ladders.LADDER_KEY
        )
        quarantine.append_new(invalid_ladders)

        def filter_eligible(df: DataFrame) -> DataFrame:
            matched = skew_join(df, deals, "opportunity_id", "left_semi")
            return skew_join(matched, invalid_ladders, ladders.LADDER_KEY, "left_anti")

        return self._deliver(
            PRICE_POINT,
            filter_eligible(mapped_rates.select(*ladders.LADDER_KEY).distinct()).select(
                *ladders.LADDER_KEY
            ),
            lambda filter_pending: ladders.build_price_points(
                filter_eligible(filter_pending(mapped_rates)), ladders.VALID_TIER_ORDER
            ),
        )

    def record(self, subscriptions: DataFrame) -> None:
        """Append the created subscriptions that are not yet in the ledger.

        A subscription that billing accepted without returning a numeric id can't be linked to a
        contract and must not be resent. It is written to ``quarantine/subscriptions``.
        """
        has_id = F.col("ab_subscription").isNotNull()
        recorded_at = F.coalesce(
            *{"recorded_at"} & set(subscriptions.columns), F.current_timestamp()
        )
        created = subscriptions.where(has_id).withColumn("recorded_at", recorded_at)
        self.store.ledger.append(build_ledger_rows(created))

        quarantine = self.store.append_table(
            "quarantine/subscriptions", NO_ID_SCHEMA, ["opportunity_id"]
        )
        accepted_without_id = subscriptions.where(F.col("is_accepted") & ~has_id)
        quarantine.append_new(
            accepted_without_id.withColumn("problem", F.lit(NO_ID)).select(
                *quarantine.columns
            )
        )

    def _deliver(
        self,
        kind: str,
        entity_keys: DataFrame,
        build_requests: Callable[[Transform], DataFrame],
    ) -> DataFrame:
        """Send the requests for ``entity_keys``, whose columns form the request key.

        ``build_requests`` receives a filter that takes a DataFrame with those columns and drops
        the rows of already accepted requests. For a small set of deals the filter is a no-op,
        because rebuilding their requests is cheaper than looking them up.
        """
        outbox = self.courier.outbox
        if self.is_narrowed or not outbox.receipt_table(kind).exists():
            return self.courier.deliver(kind, build_requests(lambda df: df))
        key_col = request_key(kind, *entity_keys.columns)
        accepted, pending_keys = outbox.split_accepted(
            kind, entity_keys.select(key_col)
        )

        def filter_pending(df: DataFrame) -> DataFrame:
            keyed = df.select("*", key_col)
            return skew_join(keyed, pending_keys, "request_key", "left_semi").drop(
                "request_key"
            )

        return self.courier.deliver(kind, build_requests(filter_pending)).unionByName(
            accepted
        )


def read_subscription_requests(store: Store) -> DataFrame:
    """Read every subscription request ever queued and apply ``extract_subscriptions``."""
    requests = store.outbox.requests(SUBSCRIPTION)
    return extract_subscriptions(
        store.outbox.attach_created_ids(SUBSCRIPTION, requests, narrow=False)
    )


def extract_subscriptions(responses: DataFrame) -> DataFrame:
    """Select each request's deal, account, component count, acceptance flag and any created id."""
    return responses.select(
        F.col("origin_id").alias("opportunity_id"),
        F.col("target_id").alias("ab_reference"),
        F.col("created_id").cast("string").alias("ab_subscription"),
        body_array_length("components").alias("n_components"),
        F.col("ok").alias("is_accepted"),
    )


def provision_won_deals(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
    opportunity_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Provision won new-customer deals that are ready, optionally limited to ``opportunity_ids``.

    Returns one row per such deal. ``status`` is ``customer_failed``, ``subscription_failed``,
    ``accepted_without_id`` or ``success``, and ``n_components`` counts its accepted price points.
    """
    provisioner = Provisioner.open(spark, source, output, sender, rules)
    won_deals = provisioner.tables.opportunity.where(is_won(rules))
    if opportunity_ids is not None:
        won_deals = materialize(
            won_deals.where(won_deals.opportunity_id.isin(*opportunity_ids))
        )
        provisioner = provisioner.narrowed_to(won_deals)
    return provisioner.provision(won_deals).where("was_ready").drop("was_ready")


def provision_webhooks(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Provision the deals referenced by logged webhooks, and report each webhook's outcome.

    Webhooks are trusted, so the deal's stage and type aren't checked. ``status`` is ``bad_event``,
    ``no_opportunity``, the readiness check that the deal failed, ``customer_failed``,
    ``subscription_failed`` or ``success``. The subscription columns are populated only on success.
    """
    outcomes = _process_webhooks(Provisioner.open(spark, source, output, sender, rules))
    succeeded = F.col("status") == SUCCESS
    return outcomes.select(
        "message_id",
        "opportunity_id",
        "status",
        F.when(succeeded, F.col("account_id")).alias("ab_reference"),
        "ab_subscription",
        F.when(succeeded, F.col("n_components")).alias("n_components"),
    )


def backfill_missed_deals(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Provision won deals that no parseable webhook references, and return one row for each."""
    provisioner = Provisioner.open(spark, source, output, sender, rules)
    tables = provisioner.tables
    won_deals = tables.opportunity.where(is_won(rules))
    missed_deals = anti_join(
        won_deals, get_webhooks_with_deal_id(tables.api_message), "opportunity_id"
    )
    return (
        provisioner.provision(missed_deals)
        .join(won_deals.select("opportunity_id", "won_at"), "opportunity_id")
        .select("opportunity_id", "account_id", "won_at", "status", "ab_subscription")
    )


def provisioning_funnel(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run ``provision_webhooks`` and aggregate the webhook outcomes by UTC month.

    ``all`` marks the totals across months and across statuses. ``share`` is the fraction of the
    month's webhooks.
    """
    outcomes = _process_webhooks(Provisioner.open(spark, source, output, sender, rules))
    month = F.date_format(utc_day("received_at"), "yyyy-MM").alias("received_month")
    month_total = F.max("n_webhooks").over(Window.partitionBy("received_month"))
    return (
        outcomes.groupBy(month, "status", "opportunity_id")
        .count()
        .cube("received_month", "status")
        .agg(
            F.sum("count").alias("n_webhooks"),
            F.count_distinct("opportunity_id").alias("n_deals"),
        )
        .fillna("all", ["received_month", "status"])
        .withColumn("share", F.col("n_webhooks") / month_total)
    )


def subscription_requests(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Create price points for won deals that are ready, and build their subscription requests.

    Assumes the customers already exist. The subscription requests are returned without being sent.
    """
    provisioner = Provisioner.open(spark, source, output, sender, rules)
    assessed, priced_rates = provisioner.assess(
        provisioner.tables.opportunity.where(is_won(rules))
    )
    ready_deals = assessed.where(is_ready())
    created_price_points = _select_created_price_points(
        provisioner.create_price_points(ready_deals, priced_rates)
    )
    return ladders.build_subscriptions(ready_deals, created_price_points, rules).select(
        "opportunity_id",
        "request_key",
        "product_handle",
        "customer_reference",
        to_json_body(F.col("components")).alias("components"),
        F.size("components").cast("bigint").alias("n_components"),
    )


def _process_webhooks(provisioner: Provisioner) -> DataFrame:
    """Provision the deals referenced by logged webhooks, and join each webhook to its outcome."""
    tables = provisioner.tables
    webhooks = ingest_webhooks(tables.api_message, provisioner.store)
    outcomes = provisioner.provision(
        semi_join(tables.opportunity, webhooks, "opportunity_id")
    )
    unmatched_status = F.when(F.col("opportunity_id").isNull(), "bad_event").otherwise(
        "no_opportunity"
    )
    webhook_outcomes = lookup_join(webhooks, outcomes, "opportunity_id")
    return webhook_outcomes.withColumn("status", F.coalesce("status", unmatched_status))


def _select_created_price_points(price_points: DataFrame) -> DataFrame:
    return price_points.where(F.col("created_id").isNotNull()).select(
        F.col("origin_id").alias("opportunity_id"),
        F.col("target_id").alias("component_id"),
        F.col("created_id").alias("price_point_id"),
    )


def _build_outcome_report(deals: DataFrame) -> DataFrame:
    status = (
        F.when(~is_ready(), F.col("status"))
        .when(~F.col("customer_ok"), "customer_failed")
        .when(F.col("ab_subscription").isNotNull(), SUCCESS)
        .when(F.col("is_accepted"), NO_ID)
        .otherwise("subscription_failed")
    )
    return deals.select(
        "opportunity_id",
        "account_id",
        is_ready().alias("was_ready"),
        F.col("customer_ok").isNotNull().alias("new_customer"),
        status.alias("status"),
        F.coalesce("n_components", F.lit(0)).alias("n_components"),
        "ab_subscription",
    )
