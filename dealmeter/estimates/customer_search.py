"""Fuzzy matching of accounts to existing billing customers.

Every match rule, including typo matching, is an equi-join on a normalised key. Billing customers
are aggregated to one candidate per key before the join, so a very common name or email address
cannot cause join fan-out and candidate lists never need to be truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions import identity
from dealmeter.relational.joins import skew_join
from dealmeter.relational.keyed import first_per_key
from dealmeter.rules import DEFAULT_RULES, ProfileDefaults, Rules
from dealmeter.sources.responses import get_latest_billing_customers
from dealmeter.sources.tables import Source, Tables

# Rules for matching an account to a customer, ordered from strongest to weakest.
MATCH_RULES = (
    "reference",
    "short_reference",
    "loose_reference",
    "name_and_email",
    "email",
    "name_and_zip",
    "first_word_and_domain",
    "similar_name_and_zip",
    "first_word_and_zip",
    "name",
)

# In shorter names, a one-character difference is too common to indicate a typo.
MIN_SIMILAR_NAME_LENGTH = 6


def fuzzy_customer_search(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each account's most likely existing billing customer, to avoid creating duplicates.

    Returns one row per account. ``match_rule`` is the strongest rule any customer matches, or null.
    ``n_candidates`` counts the customers that share the match key; the one with the lowest ID is
    returned. Provisioning recognises only the ``reference`` rule, so any other match is flagged as
    ``likely_double``, except a match on ``name`` alone: different companies often share a name.
    """
    tables = Tables(spark, source)
    customers = get_latest_billing_customers(tables.api_message)
    return search_customers(tables.crm_account, customers, rules.profile_defaults)


def search_customers(
    accounts: DataFrame, customers: DataFrame, defaults: ProfileDefaults
) -> DataFrame:
    """Return the best match in ``customers`` for each row of ``accounts``."""
    account_id = F.col("account_id")
    reference = F.col("reference")
    account_id_keys = {
        "reference": F.array(account_id),
        "short_reference": F.array(
            F.substring(account_id, 1, identity.SHORT_ID_LENGTH)
        ),
        "loose_reference": F.array(F.lower(account_id)),
    }
    normalized = F.lower(F.trim(reference))
    reference_keys = {
        "reference": F.array(reference),
        "short_reference": F.array(F.trim(reference)),
        "loose_reference": F.array_union(
            F.array(normalized), F.split(normalized, r"[^\p{L}\p{N}]+")
        ),
    }
    customer_index = (
        _build_match_keys(
            customers, "billing_customer_id", "organization", reference_keys, defaults
        )
        .groupBy("rank", "key")
        .agg(
            F.min("billing_customer_id").alias("billing_customer_id"),
            F.count("*").alias("n_candidates"),
        )
    )
    account_keys = _build_match_keys(
        accounts, "account_id", "account_name", account_id_keys, defaults
    )
    # Force a sort-merge join: Spark's size estimate ignores the exploded keys, risking a broadcast.
    matches = skew_join(
        account_keys, customer_index.hint("merge"), ["rank", "key"]
    ).drop("key")
    best_matches = first_per_key(
        matches, ["account_id"], ["rank", "billing_customer_id", "n_candidates"]
    )
    match_rule = F.get(F.lit(list(MATCH_RULES)), "rank")
    return accounts.join(best_matches, "account_id", "left").select(
        "account_id",
        "billing_customer_id",
        match_rule.alias("match_rule"),
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        match_rule.isin("reference", "name").eqNullSafe(False).alias("likely_double"),
    )


def _build_match_keys(
    df: DataFrame,
    id_column: str,
    name_column: str,
    reference_keys: dict[str, Column],
    defaults: ProfileDefaults,
) -> DataFrame:
    """Explode each record into one row per rule ``rank`` and match ``key``."""
    words = identity.tokenize_company_name(name_column)
    normalized = df.withColumns(
        {
            "name": F.nullif(F.array_join(words, ""), F.lit("")),
            "first_word": F.get(words, 0),
            "email": identity.normalize_email("email", defaults),
            "zip": identity.normalize_zip("zip", defaults),
        }
    )
    name, first_word, email, zip_code = map(
        F.col, ("name", "first_word", "email", "zip")
    )
    keys = {
        **reference_keys,
        "name_and_email": F.array(_composite_key(name, email)),
        "email": F.array(email),
        "name_and_zip": F.array(_composite_key(name, zip_code)),
        "first_word_and_domain": F.array(
            _composite_key(first_word, F.substring_index(email, "@", -1))
        ),
        "similar_name_and_zip": F.transform(
            _deletion_variants(name), lambda variant: _composite_key(variant, zip_code)
        ),
        "first_word_and_zip": F.array(_composite_key(first_word, zip_code)),
        "name": F.array(name),
    }
    ranked_keys = F.posexplode(F.array(*(keys[rule] for rule in MATCH_RULES))).alias(
        "rank", "keys"
    )
    return (
        normalized.select(id_column, ranked_keys)
        .select(id_column, "rank", F.explode("keys").alias("key"))
        .where(F.col("key") != "")
    )


def _composite_key(left: Column, right: Column) -> Column:
    """Concatenate two columns into a join key; null if either is null."""
    return F.concat(left, F.lit(" "), right)


def _deletion_variants(name: Column) -> Column:
    """Return the name and all its single-character deletions.

    Two names share a variant if they differ by one deletion, insertion, substitution or adjacent
    transposition.
    """

    def delete_char(position: Column) -> Column:
        return F.overlay(name, F.lit(""), position, F.lit(1))

    variants = F.transform(F.sequence(F.lit(1), F.length(name) + 1), delete_char)
    return F.when(F.length(name) >= MIN_SIMILAR_NAME_LENGTH, F.array_distinct(variants))
