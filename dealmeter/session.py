"""SparkSession configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on account, quote or schedule keys rely on AQE to split skewed partitions at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew detection uses compressed size, which understates skew: rows sharing a key compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # CRM ids share long prefixes and sort slowly, so use a shuffled hash join for small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the INT96 default, this type has file statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The webhook monitors keep message ids in streaming state, which grows too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A stream builds and runs the same plans for every micro-batch: cache their generated code, and
    # don't record a Python call site for each column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "dealmeter", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which don't affect job results."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
