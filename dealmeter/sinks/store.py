"""The output folder shared by a set of jobs."""

from __future__ import annotations

import os
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.paths import SharedPath
from dealmeter.scratch import create_scratch_folder
from dealmeter.senders import Sender, dry_run_sender
from dealmeter.sinks.ledger import Ledger
from dealmeter.sinks.lock import LEASE_SECONDS, exclusive_lock
from dealmeter.sinks.outbox import RequestDispatcher, Outbox
from dealmeter.sinks.tables import AppendTable, SnapshotTable, Transform, UpsertTable
from dealmeter.sources.schemas import SCHEMAS

Output = str | os.PathLike | None

# Long enough for a killed run's lease to expire, so that only an active run can block a job.
RUN_WAIT_SECONDS = LEASE_SECONDS + 10


class Store:
    """Provides the outbox, the ledger and the other tables under one output folder.

    Without a folder this is a trial run: it writes to a scratch folder that is deleted when the
    application exits, and its requests go to a dry-run sender.
    """

    def __init__(self, spark: SparkSession, output: Output = None) -> None:
        self.is_trial = output is None
        self.root = (
            create_scratch_folder(spark)
            if output is None
            else SharedPath(spark, output)
        )
        self._snapshots: dict[str, SnapshotTable] = {}
        self.outbox = Outbox(self.root)
        self.ledger = Ledger(self.root / "ledger")
        self.quarantined_messages = self.append_table(
            "quarantine/messages",
            f"{SCHEMAS['api_message']}, problem string",
            ["message_id"],
        )

    def courier(
        self,
        sender: Sender | None,
        max_attempts: int | None = None,
        trial_sender: Sender = dry_run_sender,
    ) -> RequestDispatcher:
        """Create a ``RequestDispatcher`` for this outbox.

        Only a trial run may omit ``sender``: persisted dry-run receipts would block the real calls.
        A trial run must also omit it, because its receipts are deleted before the next run.
        """
        if sender is not None and self.is_trial:
            raise ValueError(
                "a sender needs an output, or the next run would repeat every call"
            )
        if sender is None and not self.is_trial:
            raise ValueError("a run that keeps its output needs a sender")
        return RequestDispatcher(
            self.outbox, trial_sender if sender is None else sender, max_attempts
        )

    def quarantine(self, messages: DataFrame) -> None:
        """Quarantine messages that have a ``problem``, with their payloads, skipping duplicates."""
        invalid_messages = messages.where(F.col("problem").isNotNull())
        columns = ("message_id", "kind", "received_at", "payload", "problem")
        self.quarantined_messages.append_new(
            invalid_messages.select(*columns).distinct()
        )

    def single_run(self, job_name: str) -> AbstractContextManager[None]:
        """Return an exclusive lock for the job; a concurrent run raises ``LockTimeoutError``."""
        return exclusive_lock(self.root / job_name, RUN_WAIT_SECONDS)

    def append_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> AppendTable:
        """Return the append-only table ``name``."""
        return AppendTable(self.root / name, schema, key, partition_by)

    def snapshot_table(self, name: str, schema: str) -> SnapshotTable:
        """Return the snapshot table ``name``, which is overwritten in full."""
        return self._snapshots.setdefault(name, SnapshotTable(self.root / name, schema))

    def upsert_table(
        self, name: str, schema: str, deduplicate: Transform
    ) -> UpsertTable:
        """Return the upsert table ``name``; ``deduplicate`` selects the current row per key."""
        return UpsertTable(self.snapshot_table(name, schema), deduplicate)
