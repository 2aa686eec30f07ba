"""Lookup history of the quotes, contacts and billing customers that a stream has seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.functions.predicates import is_non_empty
from dealmeter.plans.provisioning import CustomerLookups
from dealmeter.relational.joins import semi_join, skew_join
from dealmeter.relational.keyed import last_per_key
from dealmeter.scratch import materialize
from dealmeter.sinks.store import Store
from dealmeter.sources.responses import (
    RECORD_VERSION_ORDER,
    parse_billing_customers,
    parse_crm_records,
)

LOOKUP_KINDS = ("quote", "contact", "billing")
DIRECTORY_LOG_SCHEMA = (
    "kind string, record_id string, value string, received_at timestamp, message_id bigint, "
    "position int"
)


class DirectoryLog:
    """Version log of quote contacts, contact emails and billing customer references.

    Each version is stored as the ``value`` of a ``record_id``, so JSON is parsed only on arrival.
    """

    def __init__(self, store: Store, name: str) -> None:
        self._table = store.upsert_table(
            name, DIRECTORY_LOG_SCHEMA, _deduplicate_by_kind
        )

    def learn(self, messages: DataFrame, batch_id: int) -> None:
        """Parse record versions from the messages and upsert them into the log."""
        if messages.where(F.col("kind").isin(*LOOKUP_KINDS)).isEmpty():
            # Avoid a scan per kind. The upsert still runs because it also compacts the log.
            messages = messages.limit(0)
        versions_by_kind = {
            "quote": parse_crm_records(messages, "quote"),
            "contact": parse_crm_records(messages, "contact"),
            "billing": parse_billing_customers(messages).select(
                F.col("billing_customer_id").cast("string"),
                "reference",
                *RECORD_VERSION_ORDER,
            ),
        }
        labelled = (
            df.select(F.lit(kind), "*") for kind, df in versions_by_kind.items()
        )
        versions = reduce(DataFrame.union, labelled).toDF(*self._table.log.columns)
        self._table.upsert(versions.where(is_non_empty(F.col("record_id"))), batch_id)

    def reads_for(self, deals: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the quote, contact and billing customer versions for the given deals.

        Results may contain duplicates. The log is scanned for these few keys without a shuffle.
        """
        log = self._table.log.read()
        quotes, contacts, customers = (
            log.where(F.col("kind") == kind).drop("kind") for kind in LOOKUP_KINDS
        )
        quotes = materialize(
            _semi_join_on_columns(quotes, "record_id", deals, "quote_id")
        )
        matched_customers = materialize(
            _semi_join_on_columns(customers, "value", deals, "account_id")
        )
        contacts = _semi_join_on_columns(contacts, "record_id", quotes, "value")
        return quotes, contacts, semi_join(customers, matched_customers, "record_id")

    def current(self, deals: DataFrame) -> CustomerLookups:
        """Build customer lookups for the given deals from the latest version of each record."""
        quotes, contacts, customers = (
            last_per_key(versions, ["record_id"], RECORD_VERSION_ORDER).select(
                "record_id", "value"
            )
            for versions in self.reads_for(deals)
        )
        emails = skew_join(
            quotes.toDF("quote_id", "contact_id"),
            contacts.toDF("contact_id", "contact_email"),
            "contact_id",
        )
        return CustomerLookups(
            customers.toDF("billing_customer_id", "reference"),
            emails.drop("contact_id"),
        )


def _deduplicate_by_kind(reads: DataFrame) -> DataFrame:
    """Deduplicate each kind separately, so that a scan for one kind can skip the others."""
    deduplicated = (
        reads.where(F.col("kind") == kind).distinct() for kind in LOOKUP_KINDS
    )
    return reduce(DataFrame.union, deduplicated)


def _semi_join_on_columns(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    return semi_join(left, right.select(F.col(right_key).alias(left_key)), left_key)
