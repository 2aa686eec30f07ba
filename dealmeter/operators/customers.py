"""Build billing profiles, match accounts to billing customers, and build creation requests."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.functions import wire
from dealmeter.relational.joins import lookup_join, skew_join
from dealmeter.relational.keyed import first_per_key
from dealmeter.rules import Rules
from dealmeter.sources.responses import get_latest_crm_records

# Fields in the body of a create-customer request.
CUSTOMER_FIELDS = (
    "reference",
    "first_name",
    "last_name",
    "email",
    "organization",
    "address",
    "city",
    "state",
    "zip",
    "country",
    "phone",
    "locale",
)


def resolve_quote_contacts(messages: DataFrame) -> DataFrame:
    """Return the ``contact_email`` for each ``quote_id`` whose primary contact has an email."""
    quotes = get_latest_crm_records(messages, "quote").select(
        F.col("record_id").alias("quote_id"), "contact_id"
    )
    contacts = get_latest_crm_records(messages, "contact").select(
        F.col("record_id").alias("contact_id"), F.col("email").alias("contact_email")
    )
    contacts_with_email = contacts.where(F.col("contact_email").isNotNull())
    return skew_join(quotes, contacts_with_email, "contact_id").drop("contact_id")


def build_profiles(
    deals: DataFrame, accounts: DataFrame, quote_contacts: DataFrame, rules: Rules
) -> DataFrame:
    """Build a billing profile for each deal that has a quote and a matching account."""
    quoted_deals = deals.select("opportunity_id", "account_id", "quote_id").where(
        "quote_id IS NOT NULL"
    )
    return fill_profiles(
        lookup_join(quoted_deals, quote_contacts, "quote_id"), accounts, rules
    )


def fill_profiles(
    deals: DataFrame, accounts: DataFrame, rules: Rules, *extra_cols: str
) -> DataFrame:
    """Populate each deal's profile from its account and the defaults, retaining ``extra_cols``.

    ``deals`` must include ``contact_email``. The account's email falls back to the quote contact's,
    then to a placeholder. Only nulls are treated as missing; empty strings are preserved.
    """
    defaults = asdict(rules.profile_defaults)
    email = F.coalesce("email", "contact_email", F.lit(defaults.pop("email")))
    email_source = (
        F.when(F.col("email").isNotNull(), "account")
        .when(F.col("contact_email").isNotNull(), "contact")
        .otherwise("default")
    )
    return skew_join(deals, accounts, "account_id").select(
        *extra_cols,
        "opportunity_id",
        F.col("account_id").alias("reference"),
        "account_name",
        email.alias("email"),
        email_source.alias("email_source"),
        *(
            F.coalesce(name, F.lit(default)).alias(name)
            for name, default in defaults.items()
        ),
    )


def match_accounts(accounts: DataFrame, billing_customers: DataFrame) -> DataFrame:
    """Return each account with the minimum id and count of billing customers that reference it."""
    matches = billing_customers.groupBy(F.col("reference").alias("account_id")).agg(
        F.min("billing_customer_id").alias("billing_customer_id"),
        F.count("*").alias("n_matches"),
    )
    return (
        accounts.select("account_id")
        .join(matches, "account_id", "left")
        .fillna({"n_matches": 0})
        .withColumn("is_new", F.col("n_matches") == 0)
    )


def get_new_customer_deals(deals: DataFrame, billing_customers: DataFrame) -> DataFrame:
    """Return the lowest-id deal of each account missing from billing, to build its profile from."""
    first_deals = first_per_key(
        deals.select("account_id", "opportunity_id", "quote_id"),
        ["account_id"],
        ["opportunity_id"],
    )
    existing_accounts = billing_customers.select(F.col("reference").alias("account_id"))
    return first_deals.join(existing_accounts.distinct(), "account_id", "left_anti")


def build_customer_requests(profiles: DataFrame, rules: Rules) -> DataFrame:
    """Build one create-customer request per profile."""
    constants = {
        name: F.lit(value) for name, value in asdict(rules.customer_constants).items()
    }
    return (
        profiles.withColumnsRenamed(
            {"account_name": "organization", "street": "address"}
        )
        .withColumns(constants)
        .select(
            *CUSTOMER_FIELDS,
            wire.request_key(wire.CUSTOMER, "reference"),
            F.col("reference").alias("target_id"),
            F.col("reference").alias("origin_id"),
            wire.to_json_body(F.struct(*CUSTOMER_FIELDS)).alias("body"),
        )
    )
