"""Match CRM accounts to billing customers and create the missing customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import is_won
from dealmeter.functions.wire import CUSTOMER
from dealmeter.operators import customers
from dealmeter.operators.deals import assess_readiness, is_ready, screen_deals
from dealmeter.operators.rate_cards import get_priced_orders
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.senders import Sender
from dealmeter.sinks.store import Output, Store
from dealmeter.sources.responses import get_latest_billing_customers
from dealmeter.sources.tables import Source, Tables

DETAILS_SCHEMA = (
    "reference string, organization string, email string, zip string, phone string"
)
CUSTOMER_LIST_SCHEMA = f"origin string, billing_customer_id bigint, {DETAILS_SCHEMA}"


def build_requests_for_won_deals(
    tables: Tables, existing_customers: DataFrame, rules: Rules
) -> DataFrame:
    """Build requests to create the missing customers for won deals that are ready to provision."""
    screened_deals = screen_deals(
        tables.opportunity.where(is_won(rules)), tables, rules
    )
    ready_deals = assess_readiness(screened_deals, get_priced_orders(tables)).where(
        is_ready()
    )
    profiles = customers.build_profiles(
        customers.get_new_customer_deals(ready_deals, existing_customers),
        tables.crm_account,
        customers.resolve_quote_contacts(tables.api_message),
        rules,
    )
    return customers.build_customer_requests(profiles, rules)


def customer_profiles(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each deal's billing profile from its account, its quote's contact and the defaults."""
    tables = Tables(spark, source)
    contacts = customers.resolve_quote_contacts(tables.api_message)
    return customers.build_profiles(
        tables.opportunity, tables.crm_account, contacts, rules
    )


def match_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Match each CRM account to the billing customer whose reference equals its id, if any."""
    tables = Tables(spark, source)
    existing_customers = get_latest_billing_customers(tables.api_message)
    return customers.match_accounts(tables.crm_account, existing_customers)


def customer_requests(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a create-customer request for each account with a deal to provision but no customer."""
    tables = Tables(spark, source)
    requests = build_requests_for_won_deals(
        tables, get_latest_billing_customers(tables.api_message), rules
    )
    reference_col, *detail_cols = customers.CUSTOMER_FIELDS
    return requests.select(reference_col, "request_key", *detail_cols)


def billing_customer_append(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sender: Sender | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Create the missing billing customers and append them to the customer table.

    Returns the ``billing_customers`` table, where ``origin`` is ``existing`` or ``created``.
    The table is append-only, and no customer is requested for a reference it already contains.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    dispatcher = store.courier(sender)
    customer_table = store.append_table(
        "billing_customers", CUSTOMER_LIST_SCHEMA, ["origin", "billing_customer_id"]
    )
    # Exclude stored customers, since those created by this job reappear in later search results.
    customers_to_append = get_latest_billing_customers(tables.api_message).join(
        customer_table.read(), "billing_customer_id", "left_anti"
    )
    customer_table.append_new(
        customers_to_append.withColumn("origin", F.lit("existing"))
    )

    responses = dispatcher.deliver(
        CUSTOMER, build_requests_for_won_deals(tables, customer_table.read(), rules)
    )
    created_customers = responses.where("ok").select(
        F.lit("created").alias("origin"),
        F.col("created_id").alias("billing_customer_id"),
        F.from_json("body", DETAILS_SCHEMA).alias("details"),
    )
    customer_table.append_new(
        created_customers.select("origin", "billing_customer_id", "details.*")
    )
    return customer_table.read()
