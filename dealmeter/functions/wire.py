"""Keys and JSON serialisation for outbound requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outbound request kinds, in the order they occur for a deal.
EVENT = "event"
CUSTOMER = "customer"
PRICE_POINT = "price_point"
SUBSCRIPTION = "subscription"
CONTRACT_PATCH = "contract_patch"
REQUEST_KINDS = (EVENT, CUSTOMER, PRICE_POINT, SUBSCRIPTION, CONTRACT_PATCH)

# Allowed numeric suffixes for price point names.
NAME_SUFFIXES = range(45205, 985478 + 1)


def request_key(kind: str, *key_columns: str) -> Column:
    """Build a key from ``kind`` and ``key_columns`` that identifies a request across runs."""
    return F.concat_ws(":", F.lit(kind), *key_columns).alias("request_key")


def to_json_body(value: Column) -> Column:
    """Serialise a value to compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def get_body_field(name: str) -> Column:
    """Extract a field from a stored request's ``body``: strings unquoted, other types as JSON."""
    return F.from_json("body", f"{name} string")[name]


def body_array_length(name: str) -> Column:
    """Return the length of an array field in a stored request's ``body``."""
    return F.json_array_length(get_body_field(name)).cast("bigint")


def serialize_tier(start: Column, end: Column, price: Column) -> Column:
    """Format a tier for the billing API, with numbers as strings and null for no upper bound."""
    return F.struct(
        start.cast("string").alias("starting_quantity"),
        end.cast("string").alias("ending_quantity"),
        price.cast("string").alias("unit_price"),
    )


def price_point_name() -> Column:
    """Suffix the account name with a hash of the deal and product, stable across retries."""
    digest = F.md5(F.concat_ws(":", "opportunity_id", "product_name"))
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.concat_ws(
        "_", "account_name", NAME_SUFFIXES.start + hash_value % len(NAME_SUFFIXES)
    )
