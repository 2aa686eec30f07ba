"""Tests for table sinks, locking, scratch storage and request dispatch."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dealmeter import plans
from dealmeter.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from dealmeter.sinks import tables as table_module
from dealmeter.sinks.lock import LockTimeoutError, exclusive_lock
from dealmeter.sinks.outbox import SENDER_TASKS_SETTING
from dealmeter.sinks.store import Store
from dealmeter.sinks.warehouse import TableExport
from dealmeter.sources.schemas import SCHEMAS
from tests.support import timestamp_at, rows


def requests(spark, count: int):
    return spark.range(count).selectExpr(
        "concat('k', id) AS request_key",
        "'t' AS target_id",
        "'o' AS origin_id",
        "'{}' AS body",
    )


def test_failed_replace_preserves_existing_rows(spark, store):
    table = store.snapshot_table("numbers", "id bigint")
    table.replace(spark.range(3))

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 9, 1, 3).where(F.assert_true(F.col("id") < 8).isNull())
        )
    assert rows(table.read()) == [(0,), (1,), (2,)]

    table.rewrite(lambda df: df.where("id > 1"))
    assert rows(table.read()) == [(2,)]


def test_long_run_removes_only_its_own_old_versions(spark, output, store, monkeypatch):
    monkeypatch.setattr(table_module, "OWN_VERSIONS_KEPT", 2)
    Store(spark, output).snapshot_table("numbers", "id bigint").replace(spark.range(1))

    for row_count in range(2, 6):
        store.snapshot_table("numbers", "id bigint").replace(spark.range(row_count))

    retained_versions = sorted(
        int(path.name.split("-")[1]) for path in (output / "numbers").iterdir()
    )
    assert retained_versions == [1, 4, 5]


def test_compaction_shrinks_log_and_preserves_table_row_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_EVERY_BATCHES", 3)
    table = store.upsert_table("numbers", "id bigint", lambda df: df.distinct())

    row_counts = []
    for batch_id in range(4):
        table.upsert(spark.range(2), batch_id)
        row_counts.append((table.log.read().count(), table.read().count()))

    assert row_counts == [(2, 2), (4, 2), (2, 2), (4, 2)]


def test_concurrent_appends_do_not_create_duplicates(spark, store):
    table = store.append_table("numbers", "id bigint", ["id"])

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                table.append_new, [spark.range(start, start + 4) for start in range(3)]
            )
        )

    assert rows(table.read()) == [(i,) for i in range(6)]


def test_overlapping_batches_do_not_rewrite_ledger_files(spark, make_source, output):
    first_batch = [
        ("1", "B", "true", timestamp_at(1)),
        ("1", "A", None, timestamp_at(1)),
    ]
    plans.ledger_append(spark, make_source(billing_ledger=first_batch), output)
    original_files = {
        file: file.read_bytes() for file in (output / "ledger").rglob("*.parquet")
    }

    second_batch = [
        *first_batch,
        ("1", "C", "FALSE", timestamp_at(0)),
        ("01", "A", "0", timestamp_at(2)),
    ]
    ledger_df = plans.ledger_append(
        spark, make_source(billing_ledger=second_batch), output
    )

    assert rows(ledger_df) == [
        ("01", "A", "FALSE", timestamp_at(2)),
        ("1", "A", "FALSE", timestamp_at(1)),
    ]
    assert {file: file.read_bytes() for file in original_files} == original_files
    assert pq.read_schema(min(original_files)).names == [
        name.upper() for name in ledger_df.columns
    ]


def test_warehouse_export_round_trips_strings_and_timestamps(
    spark, example, make_source, output, store
):
    # Generate random strings from characters that commonly break CSV parsers.
    rng = random.Random(2)
    charset = " \",\\\n\r\t#'Na0\N{BYTE ORDER MARK}\N{LINE SEPARATOR}\N{NULL}🌿"
    texts = [None, "", '""', "null", "x" * 50_000]
    texts += [
        "".join(rng.choices(charset, k=rng.randrange(1, 6))) for _ in range(3_000)
    ]
    timestamps = [
        timestamp_at(0.000001),
        timestamp_at(-0.5),
        dt.datetime(1901, 1, 1, tzinfo=dt.timezone.utc),
    ]
    contracts = [
        (i, None, -1, text, texts[-i], rng.choice(timestamps))
        for i, text in enumerate(texts)
    ]
    ledger_rows = [
        (text, text, texts[-i], timestamp_at())
        for i, text in enumerate(texts)
        if text is not None
    ]

    plans.warehouse_export_reload(spark, example, output)
    source = make_source(core_contract=contracts, billing_ledger=ledger_rows)
    plans.warehouse_export_reload(spark, source, output)

    for name in ("core_contract", "billing_ledger", "core_customer"):
        reloaded_df = TableExport(
            store.root / "export" / name, SCHEMAS[name].upper()
        ).read()
        assert rows(reloaded_df) == rows(
            spark.read.parquet(str(source / f"{name}.parquet"))
        )
    export_dir = output / "export" / "core_customer"
    manifest_files = json.loads((export_dir / "manifest.json").read_text())["files"]
    assert [(export_dir / file).read_text() for file in manifest_files] == [
        "CUSTOMER_ID,CUSTOMER_NUMBER\n"
    ]


def test_lock_is_renewed_while_held_and_released_on_exit(store):
    resource = store.root / "thing"

    with exclusive_lock(resource, 0, lease_seconds=1.5):
        with pytest.raises(LockTimeoutError), exclusive_lock(
            resource, 2, lease_seconds=1.5
        ):
            pass

    with exclusive_lock(resource, 0):
        pass


def test_stale_lock_from_killed_run_expires(output, store):
    stale_lock_file = output / "_locks" / "thing" / "claim-abandoned"
    stale_lock_file.parent.mkdir(parents=True)
    stale_lock_file.touch()
    with pytest.raises(LockTimeoutError), exclusive_lock(store.root / "thing", 0):
        pass

    os.utime(stale_lock_file, (0, time.time() - 100))

    with exclusive_lock(store.root / "thing", 0):
        assert stale_lock_file.exists()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_data_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_scope_dir = get_data_dir(materialize(spark.range(1)))
    with scratch_scope():
        inner_scope_dir = get_data_dir(materialize(spark.range(1)))

    assert outer_scope_dir.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert outer_scope_dir.exists() and not inner_scope_dir.exists()


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        materialize(spark.range(1))


def test_task_retry_after_crash_writes_one_receipt_per_request(spark, store):
    def crashing_sender(request):
        if request.request_key == "k7" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return 2**63 - 1

    store.courier(crashing_sender).deliver("event", requests(spark, 20))

    assert rows(store.outbox.attempts(), "request_key", "ok", "created_id") == sorted(
        (f"k{i}", True, 2**63 - 1) for i in range(20)
    )


def test_receipts_from_completed_tasks_persist_after_job_failure(spark, output, remote):
    session = spark.newSession()
    session.conf.set(SENDER_TASKS_SETTING, "2")
    store = Store(session, output)
    receipts_dir = output / "receipts" / "kind=event"

    def partially_failing_sender(_request):
        if TaskContext.get().partitionId() == 0:
            return None
        deadline = time.monotonic() + 30
        while not any(receipts_dir.glob("*.parquet")) and time.monotonic() < deadline:
            time.sleep(0.05)
        os._exit(1)

    with pytest.raises(Py4JJavaError, match="exited unexpectedly"):
        store.courier(partially_failing_sender).deliver("event", requests(session, 20))
    accepted_keys = [key for (key,) in rows(store.outbox.attempts(), "request_key")]
    store.courier(remote.sender()).deliver("event", requests(session, 20))

    assert accepted_keys
    assert sorted(accepted_keys + remote.new_keys()) == sorted(
        f"k{i}" for i in range(20)
    )


def test_any_response_is_accepted_but_only_int64_ids_are_recorded(spark, store):
    responses = {"k0": "12", "k1": None, "k2": 2**63, "k3": 12.0}

    store.courier(lambda request: responses[request.request_key]).deliver(
        "event", requests(spark, 4)
    )

    assert [
        row[1:] for row in rows(store.outbox.receipts().drop("attempt", "kind"))
    ] == [
        (True, 12, None),
        (True, None, None),
        (True, None, f"accepted, but {2**63} is no 64-bit id"),
        (True, None, "accepted, but 12.0 is no 64-bit id"),
    ]


def test_superseded_request_is_not_resent(spark, store, remote):
    store.courier(remote.sender("k")).deliver("event", requests(spark, 2))
    remote.new_keys()

    store.courier(remote.sender()).deliver(
        "event", requests(spark, 3).where("request_key > 'k0'")
    )

    assert remote.new_keys() == ["k1", "k2"]


def test_only_rejected_requests_are_revised_and_resent(spark, store, remote):
    store.courier(remote.sender("k1")).deliver("event", requests(spark, 2))
    remote.new_keys()
    changed_df = requests(spark, 3).drop("body").selectExpr("*", "'changed' AS body")

    responses_df = store.courier(remote.sender()).deliver("event", changed_df)

    assert remote.new_keys() == ["k1", "k2"]
    assert rows(
        responses_df.selectExpr(
            "request_key", "revision", "body = 'changed' AS new", "ok"
        )
    ) == [
        ("k0", 1, False, True),
        ("k1", 2, True, True),
        ("k2", 1, True, True),
    ]
    assert rows(store.outbox.receipts().where("attempt = 2"), "request_key") == [
        ("k1",)
    ]
