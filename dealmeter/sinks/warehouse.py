"""Warehouse load files: lossless UTF-8 CSV with uppercase headers."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dealmeter.paths import SharedPath
from dealmeter.sinks.tables import SnapshotTable

# Multiline CSV files aren't splittable, so keep each one small enough for a single task.
ROWS_PER_FILE = 1_000_000

# RFC 4180 quoting with no whitespace trimming. Null is an empty field, and an empty string is "".
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Uppercase the column names to match the warehouse's convention."""
    return df.toDF(*(name.upper() for name in df.columns))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names to match the jobs' convention."""
    return df.toDF(*(name.lower() for name in df.columns))


class TableExport(SnapshotTable):
    """A CSV export of one table. Each export atomically replaces the previous one.

    ``manifest.json`` lists the files of the current export, for loaders that aren't version-aware.
    """

    def _publish(self, df: DataFrame) -> SharedPath:
        version = super()._publish(df)
        files = sorted(
            f"{version.name}/{name}"
            for name in version.entries()
            if name.endswith(".csv")
        )
        (self.folder / "manifest.json").write_text(json.dumps({"files": files}))
        return version

    def _write(self, df: DataFrame, version: SharedPath) -> None:
        df.write.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(
            version.uri
        )

    def _scan(self, version: SharedPath, schema: StructType | str) -> DataFrame:
        # Spark reads "" as null unless nullValue is overridden, so use a sentinel that can't occur
        # in the data. Unquoted empty fields are still null.
        reader = version.spark.read.options(**CSV_DIALECT, nullValue=uuid.uuid4().hex)
        return reader.csv(
            version.uri, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
