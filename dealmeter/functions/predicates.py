"""Shared column predicates for stages, flags and IDs."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealmeter.rules import Rules

# The ledger's completion flag: provisioning writes PENDING and reconciliation sets COMPLETE.
CONTRACT_LINK_FLAG = "ab_contract_assoc_complete"
PENDING = "FALSE"
COMPLETE = "true"


def equals_ignore_case(column: Column | str, text: str) -> Column:
    """Compare a column to ``text``, ignoring case. Whitespace is significant; null gives false."""
    return F.lower(column).eqNullSafe(text.lower())


def is_won(rules: Rules) -> Column:
    """Check whether ``stage_name`` and ``opp_type`` indicate a won new-customer deal."""
    return equals_ignore_case("stage_name", rules.won_stage) & equals_ignore_case(
        "opp_type", rules.new_customer_type
    )


def is_pending() -> Column:
    """Check whether a ledger row's contract link is still pending."""
    return equals_ignore_case(CONTRACT_LINK_FLAG, PENDING)


def in_usage_register(rules: Rules) -> Column:
    """Check whether a contract is in a usage billing register; null if it has no register."""
    return F.lower("register_name").contains(rules.register_token.lower())


def is_non_empty(value: Column) -> Column:
    """Check whether a string is neither null nor empty."""
    return value.isNotNull() & (value != "")


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null.

    Unlike ``dropna``, this allows predicate pushdown and lets Catalyst rewrite outer joins as
    inner joins.
    """
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))
