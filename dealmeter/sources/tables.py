"""Access to the input tables by name."""

from __future__ import annotations

import copy
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealmeter.sources.schemas import SCHEMAS

Source = str | os.PathLike | Mapping[str, DataFrame]


class Tables:
    """Exposes the input tables as attributes: ``tables.opportunity``, ``tables.sales_order``, ...

    ``source`` is a folder that holds each table as ``<name>.parquet``, or a mapping from table
    names to DataFrames, such as catalog or JDBC tables. DataFrames are conformed to the declared
    schemas by case-insensitive column name. A job needs only the tables that it reads.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._spark = spark
        self._folder = None if isinstance(source, Mapping) else os.fspath(source)
        self._frames = dict(source) if self._folder is None else {}

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        updated = copy.copy(self)
        updated._frames = {**self._frames, **overrides}
        return updated

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents with its declared schema."""
        schema = SCHEMAS[name]
        if name in self._frames:
            return self._frames[name].to(StructType.fromDDL(schema))
        if self._folder is None:
            raise KeyError(f"the source lacks the table {name!r}")
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no input table named {name!r}")
        return self.read(name)
