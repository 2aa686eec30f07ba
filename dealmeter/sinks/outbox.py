"""The outbox: every outbound write is persisted before it is sent, and each attempt gets a receipt.

The ``request_key`` is the idempotency key. A request with an accepted receipt is never updated or
resent, so every job can be rerun or restarted at any point. Until it is accepted, queueing it with
different content adds a revision, and the latest revision is the one that is sent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter import senders
from dealmeter.functions.wire import REQUEST_KINDS
from dealmeter.paths import SharedPath
from dealmeter.relational.keyed import last_per_key
from dealmeter.scratch import materialize
from dealmeter.sinks.tables import AppendTable

# target_id is the remote record that a request addresses, origin_id the deal or account it is for.
REQUEST_COLUMNS = ("request_key", "target_id", "origin_id", "body")
REQUEST_SCHEMA = ", ".join(f"{name} string" for name in REQUEST_COLUMNS)
RECEIPT_SCHEMA = (
    "request_key string, attempt bigint, ok boolean, created_id bigint, error string"
)

# Spread requests over all cores, in tasks small enough that a task retry repeats few calls.
# The session setting overrides the task count, which limits the number of concurrent calls.
REQUESTS_PER_TASK = 10_000
SENDER_TASKS_SETTING = "spark.dealmeter.senderTasks"

# Pickle the senders module by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(senders)


class Outbox:
    """Stores requests under ``outbox/kind=...`` and their receipts under ``receipts/kind=...``."""

    def __init__(self, root: SharedPath) -> None:
        self._root = root

    def add(self, kind: str, requests: DataFrame) -> None:
        """Append the requests whose keys aren't stored yet."""
        self.request_table(kind).append_new(_with_initial_revision(requests))

    def queue(self, kind: str, requests: DataFrame) -> DataFrame:
        """Store new requests, and add a revision for changed ones that aren't accepted yet.

        Returns each request's current revision, with its ``attempts`` count and ``accepted`` flag.
        """
        table = self.request_table(kind)
        requests = _with_initial_revision(requests)
        with table.lock():
            if not table.exists() and not self.receipt_table(kind).exists():
                table.append(requests)
                initial_status = {
                    "attempts": F.lit(0).cast("bigint"),
                    "accepted": F.lit(False),
                }
                return table.read().withColumns(initial_status)
        requests = materialize(requests)
        with table.lock():
            current = materialize(self._revise(kind, requests))
            table.append(current.where("is_news").drop("is_news"))
        return current.drop("is_news")

    def attach_created_ids(
        self, kind: str, queued: DataFrame, narrow: bool = True
    ) -> DataFrame:
        """Add ``ok`` and ``created_id`` from the stored receipts.

        ``narrow`` pre-filters the receipts by request key, which requires a second scan of
        ``queued``. Disable it if few receipts belong to other requests; the result is the same.
        """
        accepted = (
            self.attempts(kind).where("ok").select("request_key", "ok", "created_id")
        )
        if narrow:
            accepted = _filter_by_request_keys(accepted, queued)
        return queued.join(accepted, "request_key", "left").fillna({"ok": False})

    def requests(self, *kinds: str) -> DataFrame:
        """Return each request's latest revision and ``kind``, for ``kinds`` (default: all).

        Each column is aggregated separately, so column pruning avoids shuffling unused bodies.
        """
        revisions = _union_with_kind(
            {kind: self.request_table(kind) for kind in kinds or REQUEST_KINDS}
        )
        key, *value_columns = revisions.columns
        latest = (
            F.max_by(name, F.struct("revision")).alias(name) for name in value_columns
        )
        return revisions.groupBy(key).agg(*latest)

    def split_accepted(self, kind: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``keys`` into the stored responses of accepted requests and the remaining keys.

        The responses have the columns that ``RequestDispatcher.deliver`` returns.
        """
        receipts = _filter_by_request_keys(
            self.attempts(kind).where("ok"), self.request_table(kind).read()
        )
        accepted = receipts.select("request_key", "ok", "created_id")
        key_status = materialize(keys.distinct().join(accepted, "request_key", "left"))
        stored = self.requests(kind).drop("kind").fillna({"revision": 1})
        remaining_keys = materialize(
            key_status.where(F.col("ok").isNull()).select("request_key")
        )
        return stored.join(key_status.where("ok"), "request_key"), remaining_keys

    def attempts(self, *kinds: str) -> DataFrame:
        """Return one receipt per delivery attempt, for ``kinds`` (default: all)."""
        return _union_with_kind(
            {kind: self.receipt_table(kind) for kind in kinds or REQUEST_KINDS}
        )

    def receipts(self, *kinds: str) -> DataFrame:
        """Return the latest receipt of each request, for ``kinds`` (default: all)."""
        return last_per_key(self.attempts(*kinds), ["request_key"], ["attempt"])

    def request_table(self, kind: str) -> AppendTable:
        """Return the request table for ``kind``."""
        folder = self._root / f"outbox/kind={kind}"
        return AppendTable(folder, f"{REQUEST_SCHEMA}, revision int", ["request_key"])

    def receipt_table(self, kind: str) -> AppendTable:
        """Return the receipt table for ``kind``."""
        folder = self._root / f"receipts/kind={kind}"
        return AppendTable(folder, RECEIPT_SCHEMA, ["request_key", "attempt"])

    def _revise(self, kind: str, requests: DataFrame) -> DataFrame:
        """Resolve each request's current revision; ``is_news`` flags those that must be written."""
        request = F.struct(*requests.columns)
        revisions = self.request_table(kind).read().fillna({"revision": 1})
        history = revisions.select("request_key", request.alias("held")).unionByName(
            self.attempts(kind), allowMissingColumns=True
        )
        incoming, stored = F.col("asked"), F.col("held")
        latest = F.max_by(stored, stored.revision).alias("held")
        has_changed = stored.dropFields("revision") != incoming.dropFields("revision")
        needs_write = stored.isNull() | (has_changed & ~F.col("accepted"))
        revised = incoming.withField(
            "revision", F.coalesce(stored.revision + 1, F.lit(1))
        )
        current = F.when(needs_write, revised).otherwise(stored)
        return (
            requests.select("request_key", request.alias("asked"))
            .unionByName(
                _filter_by_request_keys(history, requests), allowMissingColumns=True
            )
            .groupBy("request_key")
            .agg(F.max(incoming).alias("asked"), latest, *_build_delivery_aggregates())
            .withColumns({"standing": current, "is_news": needs_write})
            .select("standing.*", "attempts", "accepted", "is_news")
        )


@dataclass(frozen=True)
class RequestDispatcher:
    """Dispatches outbox requests to a sender, each at most ``max_attempts`` times across runs."""

    outbox: Outbox
    sender: senders.Sender
    max_attempts: int | None = None

    def deliver(self, kind: str, requests: DataFrame) -> DataFrame:
        """Queue and send ``requests``. Returns them as stored, with ``ok`` and ``created_id``.

        Other requests in the outbox are not sent, as a newer one may have superseded them.
        """
        receipts = self.outbox.receipt_table(kind)
        with receipts.lock():
            has_history = receipts.exists()
            queued = self.outbox.queue(kind, requests)
            self._send(kind, self._still_due(queued))
        stored = queued.drop("attempts", "accepted")
        return self.outbox.attach_created_ids(kind, stored, narrow=has_history)

    def dispatch(self, kind: str, queued: DataFrame) -> None:
        """Send each pending request in ``queued`` once, and store the receipts."""
        with self.outbox.receipt_table(kind).lock():
            self._send(kind, self.due(kind, queued))

    def due(self, kind: str, queued: DataFrame) -> DataFrame:
        """Return unaccepted requests below the attempt limit, with the next ``attempt`` number."""
        receipts = _filter_by_request_keys(self.outbox.attempts(kind), queued)
        delivery_status = receipts.groupBy("request_key").agg(
            *_build_delivery_aggregates()
        )
        with_status = queued.select(*REQUEST_COLUMNS).join(
            delivery_status, "request_key", "left"
        )
        return self._still_due(with_status.fillna({"attempts": 0, "accepted": False}))

    def _still_due(self, requests: DataFrame) -> DataFrame:
        pending = requests.where(~F.col("accepted")).withColumn(
            "attempt", F.col("attempts") + 1
        )
        if self.max_attempts is None:
            return pending
        return pending.where(F.col("attempt") <= self.max_attempts)

    def _send(self, kind: str, pending: DataFrame) -> None:
        """Send ``pending``, which the caller must select and send under the receipt table's lock.

        Each task commits its receipts as soon as it finishes, so a restart repeats only the calls
        of the tasks that were interrupted.
        """
        if num_tasks := _compute_sender_task_count(pending):
            calls = pending.withColumn("kind", F.lit(kind)).select(
                *senders.Request._fields
            )
            send = partial(senders.send_batches, self.sender)
            receipts = calls.repartition(num_tasks, "request_key").mapInArrow(
                send, RECEIPT_SCHEMA
            )
            self.outbox.receipt_table(kind).append(receipts)


def _build_delivery_aggregates() -> tuple[Column, Column]:
    """Build the ``attempts`` and ``accepted`` aggregates over a request's receipts."""
    return (
        F.coalesce(F.max("attempt"), F.lit(0)).alias("attempts"),
        F.bool_or("ok").eqNullSafe(True).alias("accepted"),
    )


def _with_initial_revision(requests: DataFrame) -> DataFrame:
    return requests.select(*REQUEST_COLUMNS, F.lit(1).alias("revision"))


def _filter_by_request_keys(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Semi-join on ``request_key``. If ``requests`` is small, ``history`` is not shuffled."""
    return history.join(requests.select("request_key"), "request_key", "left_semi")


def _compute_sender_task_count(pending: DataFrame) -> int:
    spark = pending.sparkSession
    num_requests = pending.count()
    default_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_requests / REQUESTS_PER_TASK),
    )
    return min(
        num_requests,
        max(1, int(spark.conf.get(SENDER_TASKS_SETTING, str(default_tasks)))),
    )


def _union_with_kind(tables: dict[str, AppendTable]) -> DataFrame:
    dfs = (
        table.read().withColumn("kind", F.lit(kind)) for kind, table in tables.items()
    )
    return reduce(DataFrame.unionByName, dfs)
