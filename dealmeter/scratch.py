"""Intermediate results, stored in the cluster's shared checkpoint folder.

Nothing is cached on executors, so losing an executor only requires retrying its running tasks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dealmeter.paths import TempPath, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# By default Spark assigns at most 32 files to a task, which caps it at 1.6 million rows.
ROWS_PER_SMALL_FILE = 50_000

_scoped_folders: ContextVar[list[TempPath] | None] = ContextVar(
    "made_in_scope", default=None
)


def materialize(df: DataFrame, small_files: bool = False) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a DataFrame that reads them.

    Besides truncating the lineage, this gives the optimizer accurate size statistics and enables
    column pruning for each reader.

    Scans are split by compressed size, which is a poor estimate of memory usage. If readers sort
    the result, set ``small_files`` to limit the number of rows per task.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark) / "rows"
    write_options = {"maxRecordsPerFile": ROWS_PER_SMALL_FILE} if small_files else {}
    df.write.options(**write_options).parquet(path.uri)
    return spark.read.schema(df.schema).parquet(path.uri)


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create a shared folder, deleted when the ``scratch_scope`` or the application exits."""
    folder = _get_checkpoint_root(spark).new_child("dealmeter")
    folder.make_temporary_folder()
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in a streaming job."""
    tracked_folders: list[TempPath] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def _get_checkpoint_root(spark: SparkSession) -> SharedPath:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return SharedPath(spark, root)
    if sc.master.startswith("local"):
        return SharedPath(spark, f"file://{tempfile.gettempdir()}")
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )
