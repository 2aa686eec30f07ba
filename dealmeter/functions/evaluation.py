"""Helpers to avoid repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that Catalyst cannot inline it into downstream expressions."""
    return F.explode(F.array(value))
