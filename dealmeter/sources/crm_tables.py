"""Build the provisioning input tables from raw CRM query responses."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealmeter.functions.predicates import is_non_empty
from dealmeter.relational.keyed import last_per_key
from dealmeter.sources.responses import (
    CRM_FIELDS,
    RECORD_VERSION_ORDER,
    parse_rate_records,
    parse_crm_records,
)
from dealmeter.sources.schemas import SCHEMAS

# Maps each entity to the foreign key column that references its parent.
PARENT_KEY_BY_ENTITY = {
    "opportunity": "account_id",
    "opportunity_line": "opportunity_id",
    "crm_account": None,
    "crm_product": None,
    "sales_order": "quote_id",
    "order_item": "order_id",
    "consumption_schedule": "order_item_id",
    "consumption_rate": "schedule_id",
}
CRM_TABLES = tuple(entity for entity in PARENT_KEY_BY_ENTITY if entity in SCHEMAS)

# The CRM's timestamp format, e.g. 2025-03-01T12:00:00.000+0000.
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}\z"


def parse_entity_records(messages: DataFrame) -> DataFrame:
    """Parse and union all record versions of each ``entity``; invalid ones get a ``problem``."""
    return _union_entities(
        {entity: _parse_entity(messages, entity) for entity in PARENT_KEY_BY_ENTITY}
    )


def get_latest_valid_records(records: DataFrame) -> DataFrame:
    """Return the latest valid version of each record, with its ``message_id``.

    ``records`` is the output of ``parse_entity_records``. Deduplication sorts the rows, and nulls
    take up space in a sorted row, so each entity is deduplicated separately on its own columns.
    """
    valid_df = records.where(F.col("problem").isNull())
    return _union_entities(
        {
            entity: _get_latest_for_entity(valid_df, entity)
            for entity in PARENT_KEY_BY_ENTITY
        }
    )


def assemble_table(records: DataFrame, name: str) -> DataFrame:
    """Build one of the ``CRM_TABLES`` from the latest valid version of each record.

    Lines are nested under their deal and schedules under their order item, sorted by id.
    """
    df = records.where(F.col("entity") == name)
    if name == "opportunity":
        line = F.struct(F.col("record_id").alias("line_id"), "product_id")
        df = _nest_children(df, records, "opportunity_line", line, "opportunity_lines")
        df = df.withColumn("won_at", F.lit(None).cast("timestamp"))
    elif name == "order_item":
        df = _nest_children(
            df, records, "consumption_schedule", F.col("record_id"), "schedule_ids"
        )
    key, *value_columns = StructType.fromDDL(SCHEMAS[name]).names
    return df.select(F.col("record_id").alias(key), *value_columns)


def _union_entities(dfs_by_entity: dict[str, DataFrame]) -> DataFrame:
    dfs = (
        df.withColumn("entity", F.lit(entity)) for entity, df in dfs_by_entity.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _get_latest_for_entity(records: DataFrame, entity: str) -> DataFrame:
    fields = CRM_FIELDS.get(entity) or StructType.fromDDL(SCHEMAS[entity]).names[1:]
    entity_df = records.where(F.col("entity") == entity).select(
        "record_id", *fields, *RECORD_VERSION_ORDER
    )
    return last_per_key(entity_df, ["record_id"], RECORD_VERSION_ORDER).drop(
        "received_at", "position"
    )


def _parse_entity(messages: DataFrame, entity: str) -> DataFrame:
    if entity == "consumption_rate":
        return (
            parse_rate_records(messages, entity)
            .withColumnRenamed("rate_id", "record_id")
            .drop("raw_record")
        )
    records = parse_crm_records(messages, entity)
    problem = F.when(~is_non_empty(F.col("record_id")), "no_id")
    if entity == "order_item":
        problem = problem.when(F.col("order_id").isNull(), "no_order_id")
    elif entity == "sales_order":
        created_at = F.col("created_at")
        parsed = F.when(
            created_at.rlike(_TIMESTAMP_PATTERN), created_at.try_cast("timestamp")
        )
        records = records.withColumn("created_at", parsed)
        problem = problem.when(created_at.isNull(), "bad_created_date")
    return records.withColumn("problem", problem)


def _nest_children(
    parents: DataFrame,
    records: DataFrame,
    child_entity: str,
    element: Column,
    output_col: str,
) -> DataFrame:
    children = (
        records.where(F.col("entity") == child_entity)
        .select(
            F.col(PARENT_KEY_BY_ENTITY[child_entity]).alias("record_id"),
            element.alias("entry"),
        )
        .where(is_non_empty(F.col("record_id")))
        .groupBy("record_id")
        .agg(F.sort_array(F.collect_list("entry")).alias(output_col))
    )
    return parents.join(children, "record_id", "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )
