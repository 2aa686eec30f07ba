"""Tests for the streaming log of quotes, contacts and billing customers. All data is synthetic."""

from __future__ import annotations

from itertools import groupby

import pyarrow.parquet as pq
import pytest

from dealmeter.sinks.tables import COMPACT_EVERY_BATCHES
from dealmeter.sources.tables import Tables
from dealmeter.streaming.directory import DIRECTORY_LOG_SCHEMA, DirectoryLog
from tests.example import make_response
from tests.support import timestamp_at, rows, capture_scans, make_webhook


@pytest.fixture
def messages(spark, make_source):
    return lambda *records: Tables(
        spark, make_source(api_message=list(records))
    ).api_message


def test_records_are_clustered_by_kind_before_and_after_compaction(store, messages):
    responses = messages(
        make_response(1, "quote", *({"Id": f"Q{n}"} for n in range(30))),
        make_response(2, "contact", *({"Id": f"C{n}"} for n in range(30))),
        make_response(3, "billing", *({"customer": {"id": n}} for n in range(30))),
    )
    directory = DirectoryLog(store, "log")
    log = store.snapshot_table("log", DIRECTORY_LOG_SCHEMA)

    def assert_deduplicated_and_clustered() -> None:
        assert log.read().count() == 90
        for file in log.read().inputFiles():
            kind_runs = [
                kind for kind, _ in groupby(pq.read_table(file)["kind"].to_pylist())
            ]
            assert len(kind_runs) == len(set(kind_runs))

    directory.learn(responses, batch_id=0)
    assert_deduplicated_and_clustered()
    directory.learn(responses, batch_id=0)
    directory.learn(messages(make_webhook(4, "O1")), COMPACT_EVERY_BATCHES - 1)
    assert_deduplicated_and_clustered()


def test_webhook_only_batch_skips_per_kind_scans(store, messages, monkeypatch):
    scans = capture_scans(monkeypatch)

    DirectoryLog(store, "log").learn(messages(make_webhook(1, "O1")), batch_id=0)

    assert scans == []


def test_returns_latest_records_despite_duplicates_and_nulls(spark, store, messages):
    responses = [
        make_response(
            1, "quote", {"Id": "7", "SBQQ__PrimaryContact__c": "7"}, {"Id": "Q2"}, {}
        ),
        make_response(
            2, "contact", {"Id": "7", "Email": "pat@acme.example"}, {"Email": "no id"}
        ),
        make_response(
            3, "billing", *({"customer": {"id": n, "reference": "A1"}} for n in (7, 8))
        ),
        make_response(4, "billing", {"customer": {"id": 8, "reference": None}}),
        (5, "quote", timestamp_at(), None),
    ]
    deals = [("A1", "7"), ("A1", "7"), (None, "Q2"), (None, None)]
    directory = DirectoryLog(store, "log")

    directory.learn(messages(), batch_id=0)
    directory.learn(messages(*responses * 2), batch_id=1)

    snapshot = directory.current(
        spark.createDataFrame(deals, "account_id string, quote_id string")
    )
    assert rows(snapshot.billing_customers) == [("7", "A1"), ("8", None)]
    assert rows(snapshot.quote_contacts) == [("7", "pat@acme.example")]
