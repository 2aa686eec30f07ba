"""Strict JSON parsing.

On its own, ``from_json`` ignores trailing text, returns partial results for truncated payloads, and
coerces any value to a string if the schema asks for one. These functions add validation of the
whole raw message and of its fields' JSON types.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_SENTINEL_TOKEN = f"token_{secrets.token_hex(16)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def parse_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON value matching ``schema``; null for anything else.

    The schema's first scalar must be a string or a variant.
    """
    return F.get(_parse_with_sentinel(text, schema), 0)


def is_json(text: Column) -> Column:
    """Check whether ``text`` is one complete JSON value of any type."""
    return _parse_with_sentinel(text, "string").isNotNull()


def parse_list(text: Column, element_type: str, field: str | None = None) -> Column:
    """Parse the JSON array at the top level, or in ``field`` if given; null if there is none."""
    if field is None:
        return parse_strict(text, f"array<{element_type}>")
    return parse_strict(text, f"struct<{field}: array<{element_type}>>")[field]


def parse_objects(text: Column, element_type: str, field: str | None = None) -> Column:
    """Parse an array of objects like ``parse_list``, but turn unexpected scalars into nulls."""
    per_element = F.transform(
        parse_list(text, "variant", field),
        lambda item: F.try_variant_get(item, "$", element_type),
    )
    return F.coalesce(parse_list(text, element_type, field), per_element)


def string_value(variant: Column) -> Column:
    """Extract a JSON string from a variant; null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def integer_value(variant: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits from a variant; null for any other value."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def to_json_literal(variant: Column) -> Column:
    """Convert a variant to JSON text, so only numbers cast to numbers; null if missing or null."""
    return F.nullif(F.to_json(variant), F.lit("null"))


def parse_bigint(literal: Column) -> Column:
    """Parse an integer-valued literal such as ``101.0`` or ``1.0E3`` as a bigint, else null."""
    as_double = literal.try_cast("double")
    is_integral = literal.rlike(r"^-?\d+(\.0+)?$") | (
        literal.contains("E") & (F.rint(as_double) == as_double)
    )
    return F.when(is_integral, literal.try_cast("decimal(38,0)").try_cast("bigint"))


def _parse_with_sentinel(text: Column, schema: str) -> Column:
    """Parse ``text`` into a ``[value, sentinel]`` array; null unless it is exactly one JSON value.

    The sentinel is the second element only if the input is not truncated and does not close the
    array. Input cannot spoof the sentinel or the array's field name, as both use a random token.
    """
    sentinel, get_token = _build_sentinel(DataType.fromDDL(schema))
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_TOKEN}":['), text, F.lit(f",{sentinel}]}}")
    )
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL_TOKEN} array<{schema}>, flawed string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        values = result[_SENTINEL_TOKEN]
        return F.when(
            result.flawed.isNull() & (get_token(F.get(values, 1)) == _SENTINEL_TOKEN),
            values,
        )

    # Bind the result to a lambda argument so it is parsed once, however often it is referenced.
    return F.get(F.transform(F.array(parsed), extract_if_valid), 0)


def _build_sentinel(dtype: DataType) -> tuple[str, Callable[[Column], Column]]:
    """Return JSON of type ``dtype`` with the token as its first scalar, and a token extractor."""
    if isinstance(dtype, ArrayType):
        inner, get_token = _build_sentinel(dtype.elementType)
        return f"[{inner}]", lambda value: get_token(F.get(value, 0))
    if isinstance(dtype, StructType):
        inner, get_token = _build_sentinel(dtype[0].dataType)
        return f'{{"{dtype[0].name}":{inner}}}', lambda value: get_token(
            value[dtype[0].name]
        )
    return f'"{_SENTINEL_TOKEN}"', lambda value: value.cast("string")
