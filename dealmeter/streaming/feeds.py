"""Streaming source configuration and query execution."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.paths import SharedPath
from dealmeter.relational.joins import anti_join
from dealmeter.scratch import materialize, scratch_scope
from dealmeter.sinks.store import Store
from dealmeter.sources.schemas import SCHEMAS
from dealmeter.sources.tables import Tables

# Maps each streamable table to its key column and the column that determines
# its replay order.
REPLAY_COLUMNS = {
    "opportunity_change": ("change_seq", "change_seq"),
    "api_message": ("message_id", "received_at"),
    "sales_order": ("order_id", "created_at"),
    "core_contract": ("contract_id", "created_at"),
}

# By default Spark skips a file that is a week older than the newest one it has seen.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Feed:
    """Input configuration for a stream.

    Attributes:
        folder: The landing folder, with Parquet files under ``<folder>/<table>``. If omitted, the
            source table is replayed, which backfills a new stream with the history. Later replays
            add only the table's new rows.
        interval: A trigger interval such as ``"1 minute"``, to keep watching ``folder`` instead of
            returning once the stream has caught up.
        max_files_per_batch: The maximum number of files read from ``folder`` per micro-batch.
        replay_batches: The number of consecutive micro-batches that a replay is split into.
    """

    folder: str | os.PathLike | None = None
    interval: str | None = None
    max_files_per_batch: int | None = None
    replay_batches: int = 3

    def __post_init__(self) -> None:
        if self.folder is None and (self.interval or self.max_files_per_batch):
            raise ValueError("interval and max_files_per_batch need a folder to watch")
        if self.replay_batches < 1:
            raise ValueError("a replay needs at least one batch")


REPLAY_FEED = Feed()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that writes its micro-batches with ``foreachBatch``.

    Attributes:
        name: The name of the job's checkpoint in the output folder.
        inputs: The tables that are read as streams.
        write_batch: Writes a micro-batch. After a restart it is called again with the same rows
            and batch ID, so it must be idempotent.
        prepare: Transforms the input streams into the output stream.
        kinds: The message kinds that the job needs; a replay filters out the others.
    """

    name: str
    inputs: Sequence[str]
    write_batch: Callable[[DataFrame, int], None]
    prepare: Callable[..., DataFrame] = lambda stream: stream
    kinds: Sequence[str] = ("webhook",)

    def run(self, tables: Tables, store: Store, feed: Feed) -> None:
        """Process the feed, starting from the checkpoint if there is one."""
        with store.single_run(self.name):
            if feed.folder is None:
                self._replay(tables, store, feed)
            else:
                self._consume(SharedPath(store.root.spark, feed.folder), store, feed)

    def _replay(self, tables: Tables, store: Store, feed: Feed) -> None:
        """Write rows not yet replayed to the landing folder and consume them chunk by chunk."""
        landing_dir = store.root / "replays" / self.name
        chunks = {
            name: _get_pending_chunks(
                self._wanted(tables, name), landing_dir / name, feed.replay_batches
            )
            for name in self.inputs
        }
        for index in range(max(1, *map(len, chunks.values()))):
            for name in self.inputs:
                if index < len(chunks[name]):
                    chunks[name][index].write.parquet(
                        (landing_dir / name).new_child("part").uri
                    )
            self._consume(landing_dir, store, feed)

    def _wanted(self, tables: Tables, table_name: str) -> DataFrame:
        df = tables.read(table_name)
        return (
            df.where(F.col("kind").isin(*self.kinds))
            if table_name == "api_message"
            else df
        )

    def _consume(self, landing_dir: SharedPath, store: Store, feed: Feed) -> None:
        streams = (
            _read_stream(landing_dir / name, SCHEMAS[name], feed)
            for name in self.inputs
        )
        trigger = (
            {"processingTime": feed.interval}
            if feed.interval
            else {"availableNow": True}
        )
        query = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._write_and_tidy)
            .option("checkpointLocation", (store.root / "checkpoints" / self.name).uri)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _write_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.write_batch(batch, batch_id)


def _read_stream(folder: SharedPath, schema: str, feed: Feed) -> DataFrame:
    reader = folder.spark.readStream.schema(schema).options(**FILE_SOURCE_OPTIONS)
    if feed.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", feed.max_files_per_batch)
    return reader.parquet(folder.uri)


def _get_pending_chunks(
    df: DataFrame, folder: SharedPath, n_chunks: int
) -> list[DataFrame]:
    """Return the rows not yet in the table's landing folder, split into consecutive chunks."""
    key_column, order_column = REPLAY_COLUMNS[folder.name]
    existing_paths = [folder / name for name in folder.entries()]
    if not existing_paths:
        return _split_by_range(df, order_column, n_chunks)
    landed = folder.spark.read.schema(df.schema).parquet(
        folder.uri, recursiveFileLookup=True
    )
    pending = materialize(anti_join(df, landed, key_column).select(*df.columns))
    if pending.isEmpty():
        return []
    # A partially written chunk leaves gaps, which the very next batch must fill.
    return (
        _split_by_range(pending, order_column, n_chunks)
        if all(path.is_complete() for path in existing_paths)
        else [pending]
    )


def _split_by_range(df: DataFrame, order_column: str, n_chunks: int) -> list[DataFrame]:
    """Split a table into consecutive, equal-width ranges of ``order_column``."""
    arrival = F.col(order_column).cast("bigint")
    min_value, max_value = df.agg(F.min(arrival), F.max(arrival)).first()
    if min_value is None:
        return [df] * n_chunks
    upper_bounds = [
        min_value + (max_value - min_value) * (index + 1) // n_chunks
        for index in range(n_chunks)
    ]
    later_chunks = (
        df.where((arrival > low) & (arrival <= high))
        for low, high in zip(upper_bounds, upper_bounds[1:])
    )
    return [df.where(arrival <= upper_bounds[0]), *later_chunks]
