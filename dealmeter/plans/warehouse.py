"""Jobs that load the ledger and export it with the finance tables for the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from dealmeter.operators.contracts import build_ledger_rows
from dealmeter.sinks.store import Output, Store
from dealmeter.sinks.warehouse import TableExport, uppercase_columns
from dealmeter.sources.schemas import SCHEMAS
from dealmeter.sources.tables import Source, Tables

EXPORTED_TABLES = ("billing_ledger", "core_customer", "core_contract")


def ledger_append(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Append a batch of created subscriptions to the stored ledger and return the ledger.

    The batch is the source's ``billing_ledger``, whose flags are ignored. Each subscription gets
    one pending row, taken from its earliest record, even if batches overlap.
    """
    ledger = Store(spark, output).ledger
    ledger.append(build_ledger_rows(Tables(spark, source).billing_ledger))
    return ledger.read()


def warehouse_export_reload(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export the ledger and the finance tables as CSV load files and return control totals.

    Each table overwrites its previous export under ``export/<table>``. The totals, one row per
    column, are computed by reading the files back, so they can be used to validate the load.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    totals = []
    for name in EXPORTED_TABLES:
        export = TableExport(store.root / "export" / name, SCHEMAS[name].upper())
        export.replace(uppercase_columns(tables.read(name)))
        totals.append(
            _compute_control_totals(export.read()).select(
                F.lit(name).alias("table_name"), "*"
            )
        )
    return reduce(DataFrame.unionByName, totals)


def _compute_control_totals(df: DataFrame) -> DataFrame:
    return df.agg(F.array(*map(_build_column_totals, df.schema)).alias("all")).select(
        F.inline("all")
    )


def _build_column_totals(field: StructField) -> Column:
    column = F.col(field.name)
    is_string = isinstance(field.dataType, StringType)
    n_chars = (
        F.coalesce(F.sum(F.length(column)), F.lit(0)) if is_string else F.lit(None)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("n_rows"),
        F.count_if(column.isNull()).alias("n_null"),
        F.count_distinct(column).alias("n_distinct"),
        n_chars.cast("bigint").alias("n_chars"),
    )
