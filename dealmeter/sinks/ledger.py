"""The ledger: the work queue of subscriptions between provisioning and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmeter.functions.predicates import COMPLETE, CONTRACT_LINK_FLAG, is_pending
from dealmeter.paths import SharedPath
from dealmeter.relational.joins import mark_matches
from dealmeter.relational.keyed import first_per_key
from dealmeter.sinks.tables import COMPACT_EVERY_BATCHES, SnapshotTable, Transform
from dealmeter.sinks.warehouse import lowercase_columns, uppercase_columns
from dealmeter.sources.schemas import SCHEMAS

ROW_KEY_COLUMNS = ("ab_subscription", "ab_reference", "recorded_at")
COPIES_PER_ARRAY = 10_000


class Ledger:
    """The stored ledger. Its files use upper-case column names, as the warehouse requires.

    Rows are never deleted. Streaming jobs record completed rows in a log inside the current
    version. The log is merged on read and compacted into the next version.
    """

    def __init__(self, folder: SharedPath) -> None:
        self._table = SnapshotTable(folder, SCHEMAS["billing_ledger"].upper())

    def read(self) -> DataFrame:
        """Return the ledger with logged completions applied and lower-case column names."""
        df = lowercase_columns(self._table.read())
        log_paths = self._completion_logs()
        if not log_paths:
            return df
        completed = df.sparkSession.read.schema(
            df.drop(CONTRACT_LINK_FLAG).schema
        ).parquet(*log_paths)
        marked = mark_matches(df, completed, ROW_KEY_COLUMNS, "is_completed")
        flag = F.when(F.col("is_completed"), COMPLETE).otherwise(
            F.col(CONTRACT_LINK_FLAG)
        )
        return marked.withColumn(CONTRACT_LINK_FLAG, flag).select(*df.columns)

    def append(self, df: DataFrame) -> None:
        """Append the earliest row for each subscription that isn't already in the ledger."""
        earliest = first_per_key(
            df, ["ab_subscription"], ["recorded_at", "ab_reference"]
        )

        def find_new_rows(existing: DataFrame) -> DataFrame:
            existing_ids = lowercase_columns(existing).select("ab_subscription")
            matched_ids = existing_ids.join(
                earliest, "ab_subscription", "left_semi"
            ).distinct()
            return uppercase_columns(
                earliest.join(matched_ids, "ab_subscription", "left_anti")
            )

        self._table.extend(find_new_rows)

    def adopt(self, df: DataFrame) -> None:
        """Atomically import the missing rows from another ledger, preserving duplicates."""
        if (
            self._table.current_version() is None
            or not _find_missing_rows(df, self.read()).isEmpty()
        ):
            self._rewrite(
                lambda existing: existing.unionByName(_find_missing_rows(df, existing))
            )

    def merge(self, snapshot: DataFrame, updated: DataFrame) -> None:
        """Atomically replace ``snapshot``, the result of an earlier ``read``, with ``updated``.

        Rows appended since that read are preserved, so provisioning can continue while a run is
        sending patches. No rows may be marked complete between the read and the merge.
        """

        def include_concurrent_appends(latest: DataFrame) -> DataFrame:
            has_same_files = set(latest.inputFiles()) == set(snapshot.inputFiles())
            if has_same_files or latest.count() == snapshot.count():
                return updated
            return updated.unionByName(_find_missing_rows(latest, snapshot))

        self._rewrite(include_concurrent_appends)

    def complete(self, df: DataFrame) -> None:
        """Atomically mark the given rows complete by writing their keys to the completion log."""
        with self._table.lock():
            log_path = (self._table.current_version() / "_completed").new_child("rows")
            df.select(*ROW_KEY_COLUMNS).write.parquet(log_path.uri)
        if len(self._completion_logs()) >= COMPACT_EVERY_BATCHES:
            self.compact()

    def compact(self) -> None:
        """Compact the completion logs, if any, into a new version."""
        if self._completion_logs():
            self._rewrite(lambda df: df)

    def _rewrite(self, transform: Transform) -> None:
        self._table.rewrite(lambda _: uppercase_columns(transform(self.read())))

    def _completion_logs(self) -> list[str]:
        version = self._table.current_version()
        if version is None:
            return []
        log_dir = version / "_completed"
        return [
            (log_dir / name).uri
            for name in log_dir.entries()
            if (log_dir / name).is_complete()
        ]


def _find_missing_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the multiset difference ``df`` minus ``existing`` by row key, ignoring flags."""
    if existing.isEmpty():
        return df
    signed_rows = df.withColumn("n", F.lit(1)).unionByName(
        existing.withColumn("n", F.lit(-1))
    )
    net_counts = signed_rows.groupBy(*ROW_KEY_COLUMNS, CONTRACT_LINK_FLAG).agg(
        F.sum("n").alias("n")
    )
    # When it is ambiguous which duplicates are new, prefer pending rows so that no work is lost.
    key_window = Window.partitionBy(*ROW_KEY_COLUMNS)
    surplus = F.greatest("n", F.lit(0))
    preceding_surplus = (
        F.sum(surplus).over(key_window.orderBy(~is_pending(), CONTRACT_LINK_FLAG))
        - surplus
    )
    missing_counts = net_counts.withColumn(
        "copies", F.least(surplus, F.sum("n").over(key_window) - preceding_surplus)
    )
    remaining = F.explode(F.sequence("copies", F.lit(1), F.lit(-COPIES_PER_ARRAY)))
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("remaining", F.lit(COPIES_PER_ARRAY)))
    )
    chunks = missing_counts.where(F.col("copies") > 0).withColumn(
        "remaining", remaining
    )
    return chunks.withColumn("copy", copy_index).select(*df.columns)
