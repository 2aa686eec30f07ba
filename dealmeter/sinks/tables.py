"""Append-only, snapshot and upsert Parquet tables that make an interrupted job safe to rerun."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dealmeter.paths import TempPath, SharedPath
from dealmeter.sinks.lock import exclusive_lock

Transform = Callable[[DataFrame], DataFrame]

WRITER_WAIT_SECONDS = 6 * 60 * 60
COMPACT_EVERY_BATCHES = 50
OWN_VERSIONS_KEPT = 10

# The v2 committer publishes files on task commit. The default waits for job commit, so the next job
# would publish a killed job's files after it has already checked for duplicates.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class _Table:
    folder: SharedPath
    schema: str

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the table's schema."""
        return StructType.fromDDL(self.schema).names

    def lock(self) -> AbstractContextManager[None]:
        """Return a context manager that holds the table's exclusive write lock."""
        return exclusive_lock(self.folder, WRITER_WAIT_SECONDS)

    def _no_rows(self) -> DataFrame:
        """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins to it."""
        empty_query = (
            f"SELECT inline(CAST(NULL AS array<struct<{self.schema}>>)) LIMIT 0"
        )
        return self.folder.spark.sql(empty_query)


@dataclass(frozen=True)
class AppendTable(_Table):
    """An append-only table with at most one row per ``key``.

    Columns are matched by name; a column missing from older files reads as null. An interrupted
    append may leave a partial write, and retrying it adds the remaining rows.
    """

    key: Sequence[str]
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return self.folder.exists()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table doesn't exist yet."""
        if not self.exists():
            return self._no_rows()
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.uri)

    def append_new(self, df: DataFrame) -> None:
        """Append the rows whose key isn't stored yet. Keys must be unique within ``df``."""
        with self.lock():
            self.append(df.join(self.read(), list(self.key), "left_anti"))

    def append(self, df: DataFrame) -> None:
        """Append ``df``. The caller must hold the lock and ensure that the rows are new."""
        writer = df.write.mode("append").options(**_TASK_COMMIT_OPTIONS)
        writer.partitionBy(*self.partition_by).parquet(self.folder.uri)


@dataclass(frozen=True)
class SnapshotTable(_Table):
    """A versioned table that is overwritten atomically.

    Each snapshot is written to a new numbered folder, and the latest complete folder is the current
    version. An interrupted overwrite therefore leaves the old or the new rows, never a mix.
    Superseded versions are retained for active readers. A long run deletes all but the last few
    versions that it wrote itself; expiring those of earlier runs is left to the operator.
    """

    _own_versions: list[TempPath] = field(
        default_factory=list, init=False, compare=False
    )

    def current_version(self) -> SharedPath | None:
        """Return the folder of the latest complete version, or None if there isn't one."""
        folders = (
            self.folder / name for _, name in sorted(self._versions(), reverse=True)
        )
        return next((folder for folder in folders if folder.is_complete()), None)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table doesn't exist yet."""
        version = self.current_version()
        return self._no_rows() if version is None else self._scan(version, self.schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, even if ``df`` is empty."""
        self.rewrite(lambda _: df.select(*self.columns))

    def rewrite(self, transform: Transform) -> DataFrame:
        """Apply ``transform`` to the current rows and overwrite the table, all under the lock.

        Returns the rows as written. Columns that ``transform`` adds, such as a per-row audit
        column, are returned too but aren't part of the table's schema.
        """
        with self.lock():
            df = transform(self.read())
            return self._scan(self._publish(df), df.schema)

    def rewrite_copy(
        self, source_df: DataFrame, key: str, transform: Transform
    ) -> DataFrame:
        """Like ``rewrite``, but first add the rows of ``source_df`` whose ``key`` is missing."""

        def merge_and_transform(existing_df: DataFrame) -> DataFrame:
            missing_df = source_df.join(existing_df, key, "left_anti")
            return transform(
                existing_df.unionByName(missing_df, allowMissingColumns=True)
            )

        return self.rewrite(merge_and_transform)

    def extend(self, get_new_rows: Transform) -> None:
        """Append the result of ``get_new_rows`` on the current rows, without rewriting any file."""
        with self.lock():
            df = get_new_rows(self.read()).select(*self.columns)
            current = self.current_version()
            if current is None:
                self._publish(df)
            else:
                df.write.mode("append").options(**_TASK_COMMIT_OPTIONS).parquet(
                    current.uri
                )

    def _publish(self, df: DataFrame) -> SharedPath:
        last_number = max((number for number, _ in self._versions()), default=0)
        version = self.folder.new_child(f"version-{last_number + 1:08d}")
        self._write(df, version)
        self._own_versions.append(version)
        if len(self._own_versions) > OWN_VERSIONS_KEPT:
            self._own_versions.pop(0).remove()
        return version

    def _scan(self, version: SharedPath, schema: StructType | str) -> DataFrame:
        return version.spark.read.schema(schema).parquet(version.uri)

    def _write(self, df: DataFrame, version: SharedPath) -> None:
        df.write.parquet(version.uri)

    def _versions(self) -> list[tuple[int, str]]:
        """List the number and folder name of every version, including incomplete ones."""
        matches = (
            re.fullmatch(r"version-(\d+)-\w+", name) for name in self.folder.entries()
        )
        return [(int(match[1]), match[0]) for match in matches if match]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated by a stream.

    An upsert only appends its rows to the ``log``, and ``winners`` deduplicates by key on read.
    The cost of an upsert thus scales with the micro-batch rather than the table, and duplicate,
    late and replayed rows don't affect the result.
    """

    log: SnapshotTable
    winners: Transform

    def read(self, narrow: Transform = lambda df: df) -> DataFrame:
        """Return the current rows. ``narrow`` may filter out entire keys before deduplication."""
        return self.winners(narrow(self.log.read()))

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, periodically compacting the log to drop superseded rows."""
        self.log.extend(lambda _: self.winners(batch_df))
        if (batch_id + 1) % COMPACT_EVERY_BATCHES == 0:
            self.log.rewrite(self.winners)
