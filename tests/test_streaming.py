"""Streaming jobs with controlled input: late and duplicate rows, failures and restarts."""

from __future__ import annotations

import inspect
import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from dealmeter import dry_run_sender, streaming
from dealmeter.definitions import render_sql_definition
from dealmeter.sinks.ledger import Ledger
from dealmeter.sinks.tables import UpsertTable
from dealmeter.streaming import Feed
from dealmeter.streaming.feeds import StreamJob
from tests.awkward import generate_edge_case_tables
from tests.example import EXAMPLE, OPEN, WON, make_response
from tests.support import (
    InjectedFailure,
    assert_same_table,
    timestamp_at,
    created_id,
    append_parquet_file,
    rows,
    run_sql,
    inject_failure,
    make_webhook,
)


@pytest.fixture
def arrive(tmp_path):
    """Append rows to a table's feed directory as a new Parquet file."""
    return lambda table, *records: append_parquet_file(
        tmp_path / "feed" / table, table, list(records)
    )


@pytest.fixture
def catch_up(spark, example, output, tmp_path):
    """Run a streaming job on the feed, resuming from its checkpoint, and return its result."""
    return lambda job, **kwargs: job(
        spark, example, output, feed=Feed(tmp_path / "feed"), **kwargs
    )


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Run a stream that fails after writing a micro-batch, but before Spark commits it."""

    def run(start_stream) -> None:
        original_write = StreamJob._write_and_tidy

        def write_then_fail(*args):
            original_write(*args)
            raise InjectedFailure

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StreamJob, "_write_and_tidy", write_then_fail)
            start_stream()

    return run


def test_detects_wins_across_batches_and_restarts(
    arrive, catch_up, store, remote, monkeypatch
):
    run = partial(catch_up, streaming.stream_won_events, sender=remote.sender())
    first_batch = [
        (1, "O1", *OPEN, timestamp_at()),
        (2, "O2", *WON, timestamp_at()),
        (3, "O3", *OPEN, timestamp_at()),
    ]
    arrive("opportunity_change", *first_batch)
    assert run().isEmpty()

    arrive(
        "opportunity_change",
        (5, "O2", *WON, timestamp_at()),
        (4, "O1", *WON, timestamp_at()),
    )
    inject_failure(monkeypatch, UpsertTable, "upsert")
    with pytest.raises(StreamingQueryException):
        run()
    arrive(
        "opportunity_change",
        first_batch[0],
        (6, "O1", *WON, timestamp_at()),
        (7, "O3", *WON, timestamp_at(days=900)),
    )

    expected = ["event:O1:4", "event:O3:7"]
    assert rows(run(), "request_key") == [(key,) for key in expected]
    assert rows(store.outbox.requests(), "request_key") == [(key,) for key in expected]
    assert remote.new_keys() == expected


def test_non_contiguous_duplicates_do_not_create_false_wins(arrive, catch_up):
    stages = [OPEN, WON, WON, OPEN]
    changes = [
        (seq, "O1", *stage, timestamp_at()) for seq, stage in enumerate(stages, 1)
    ]
    arrive("opportunity_change", *changes)
    catch_up(streaming.stream_won_events)
    arrive(
        "opportunity_change", changes[0], changes[2], (5, "O1", *WON, timestamp_at())
    )

    assert rows(catch_up(streaming.stream_won_events), "change_seq") == [(2,), (5,)]


def test_late_change_does_not_overwrite_newer_state(
    spark, example, output, tmp_path, arrive
):
    arrive("opportunity_change", (9, "O1", *WON, timestamp_at(0)))
    arrive(
        "opportunity_change",
        (2, "O1", *OPEN, timestamp_at(50)),
        (3, "O2", None, None, timestamp_at(days=-900)),
    )
    feed = Feed(tmp_path / "feed", max_files_per_batch=1)

    state_df = streaming.stream_deal_state(spark, example, output, feed=feed)

    assert rows(state_df, "opportunity_id", "change_seq", "is_won") == [
        ("O1", 9, 1),
        ("O2", 3, 0),
    ]
    assert (output / "checkpoints" / "track_deals" / "commits" / "1").exists()


def test_switching_from_replay_to_directory_feed_reads_old_files(
    spark, example, output, tmp_path, arrive, catch_up
):
    streaming.stream_deal_state(spark, example, output)
    arrive("opportunity_change", (7, "O1", *OPEN, timestamp_at()))
    for file in (tmp_path / "feed").rglob("*.parquet"):
        os.utime(file, (0, time.time() - 30 * 86400))

    assert rows(catch_up(streaming.stream_deal_state), "change_seq") == [
        (5,),
        (6,),
        (7,),
    ]


def test_replay_resumes_after_failure(spark, example, output, crash_after_writing):
    run = partial(streaming.stream_won_events, spark, example, output)
    crash_after_writing(run)

    assert rows(run(), "change_seq") == [(4,), (5,), (6,)]


@pytest.mark.parametrize(
    "name", [name for name in streaming.__all__ if name.startswith("stream_")]
)
def test_interrupted_replay_loses_no_rows_when_source_grows(
    spark, make_source, awkward, output, crash_after_writing, name
):
    tables = generate_edge_case_tables(seed=1)
    tables["opportunity_change"] = [
        row for row in tables["opportunity_change"] if row[0] < 4000
    ]
    for table, timestamp_index in (
        ("api_message", 2),
        ("sales_order", 2),
        ("core_contract", 5),
    ):
        tables[table] = [
            row for row in tables[table] if row[timestamp_index] < timestamp_at(days=2)
        ]
    job = partial(
        getattr(streaming, name), spark, output=output, feed=Feed(replay_batches=2)
    )
    if "sender" in inspect.signature(job).parameters:
        job = partial(job, sender=dry_run_sender)

    crash_after_writing(lambda: job(make_source(**tables)))

    assert_same_table(
        job(awkward).toArrow(), run_sql(awkward, render_sql_definition(name))
    )


def test_completed_replay_ingests_new_rows_on_rerun(spark, make_source, output):
    webhooks = [
        make_webhook(message_id, "O1", 100 * message_id) for message_id in range(6)
    ]
    streaming.stream_webhook_health(
        spark, make_source(api_message=webhooks[1:5:2]), output
    )

    health_df = streaming.stream_webhook_health(
        spark, make_source(api_message=webhooks), output
    )

    assert rows(health_df, "n_webhooks") == [(6,)]


@pytest.mark.parametrize(
    ("news", "emails"),
    [
        (
            make_response(20, "contact", {"Id": "C1", "Email": "new@acme.example"}),
            ["new@acme.example"],
        ),
        (make_response(20, "billing", {"customer": {"id": 8, "reference": "A1"}}), []),
    ],
)
def test_provisioning_uses_streamed_contacts_and_customers(
    arrive, catch_up, remote, news, emails
):
    arrive("api_message", news, make_webhook(21, "O1", 100))

    catch_up(streaming.stream_provision, sender=remote.sender())

    payloads = [
        json.loads(call.body) for call in remote.new_calls() if call.kind == "customer"
    ]
    assert [payload["email"] for payload in payloads] == emails


def test_resolves_customer_as_of_each_webhook(
    arrive, catch_up, remote, crash_after_writing
):
    run = partial(catch_up, streaming.stream_resolve_customers)
    arrive("api_message", make_webhook(1, "O1", 1))
    run(sender=remote.sender("customer:A1"))
    arrive(
        "api_message",
        make_response(2, "quote", {"Id": "Q1", "SBQQ__PrimaryContact__c": "C1"}),
        make_response(3, "contact", {"Id": "C1", "Email": "pat@acme.example"}),
        make_webhook(4, "O1", 4),
        make_response(5, "contact", {"Id": "C1", "Email": "lee@acme.example"}),
        make_webhook(6, "O1", 6),
        make_response(7, "billing", {"customer": {"id": 70, "reference": "A1"}}),
        make_webhook(8, "O1", 8),
        make_response(9, "billing", {"customer": {"id": 70, "reference": "A2"}}),
        make_webhook(10, "O1", 10),
        make_webhook(11, "O3", 11),
        make_webhook(12, "O4", 12),
    )
    crash_after_writing(lambda: run(sender=remote.sender()))

    resolved_df = run(sender=remote.sender())

    new_id = created_id("customer:A1")
    assert rows(
        resolved_df, "message_id", "email_source", "action", "billing_customer_id"
    ) == [
        (1, "default", "rejected", None),
        (4, "contact", "created", new_id),
        (6, "contact", "reused", new_id),
        (8, "contact", "found", 70),
        (10, "contact", "reused", new_id),
        (11, "account", "found", 70),
    ]
    emails_by_attempt = {
        call.attempt: json.loads(call.body)["email"] for call in remote.new_calls()
    }
    assert (
        set(emails_by_attempt) == {1, 2} and emails_by_attempt[2] == "pat@acme.example"
    )


def test_deals_and_customers_are_provisioned_once(
    arrive, catch_up, store, remote, monkeypatch
):
    run = partial(catch_up, streaming.stream_provision, sender=remote.sender())
    arrive("api_message", make_webhook(1, "O1"), (2, "webhook", timestamp_at(), None))
    inject_failure(monkeypatch, Ledger, "append")
    with pytest.raises(StreamingQueryException):
        run()
    arrive("api_message", make_webhook(3, "O1"), make_webhook(4, "O2", -1e8))

    assert rows(run(), "opportunity_id", "n_components") == [("O1", 2), ("O2", 0)]
    assert remote.new_keys() == [
        "customer:A1",
        "price_point:O1:Plan 1",
        "price_point:O1:Plan 2",
        "subscription:O1",
        "subscription:O2",
    ]
    assert store.ledger.read().count() == 2
    assert rows(store.quarantined_messages.read(), "message_id") == [(2,)]


def test_ledger_rows_stay_pending_until_contract_arrives(
    arrive, catch_up, remote, crash_after_writing
):
    run = partial(catch_up, streaming.stream_reconcile, sender=remote.sender())
    a1_first_contract, a1_second_contract, unrelated_contract, a2_contract = EXAMPLE[
        "core_contract"
    ]

    def get_completed_accounts(ledger_df) -> list[tuple]:
        assert ledger_df.count() == len(EXAMPLE["billing_ledger"])
        completed_df = ledger_df.where("ab_contract_assoc_complete = 'true'")
        return rows(completed_df.select("ab_reference").distinct())

    arrive("core_contract", a1_first_contract, unrelated_contract)
    crash_after_writing(run)
    assert get_completed_accounts(run()) == [("A1",)]

    arrive("core_contract", a1_second_contract, a2_contract)
    assert get_completed_accounts(run()) == [("A1",), ("A2",)]
    assert remote.new_keys() == ["contract_patch:10:9", "contract_patch:20:20"]


def test_batches_log_completions_without_rewriting_ledger(
    spark, example, output, remote
):
    streaming.stream_reconcile(spark, example, output, sender=remote.sender())

    initial_dir, compacted_dir = sorted((output / "ledger").iterdir())
    assert len(list((initial_dir / "_completed").iterdir())) == 2
    flags = rows(spark.read.parquet(str(compacted_dir)), "AB_CONTRACT_ASSOC_COMPLETE")
    assert flags == [("FALSE",), *[("true",)] * 4]


def test_webhook_matches_earliest_order_in_window(
    arrive, catch_up, crash_after_writing
):
    run = partial(catch_up, streaming.stream_await_orders)
    arrive(
        "api_message",
        make_webhook(1, "O1"),
        make_webhook(2, "O2"),
        make_webhook(9, "unknown"),
    )
    arrive("sales_order", ("early", "Q3", timestamp_at(days=-401)))
    assert rows(run(), "message_id", "order_id") == [(1, None), (2, None)]

    arrive(
        "sales_order",
        ("just in time", "Q1", timestamp_at(30)),
        ("too late", "Q2", timestamp_at(30.000001)),
    )
    crash_after_writing(run)
    assert rows(run(), "message_id", "order_id") == [(1, "just in time"), (2, None)]

    arrive(
        "sales_order",
        ("a day old", "Q1", timestamp_at(days=-1)),
        ("too old", "Q2", timestamp_at(-1, days=-1)),
    )
    arrive("api_message", make_webhook(1, "O1"), make_webhook(3, "O3", -400 * 86400))
    assert rows(run(), "message_id", "order_id") == [
        (1, "a day old"),
        (2, None),
        (3, "early"),
    ]


def test_hourly_counts_deduplicate_messages(arrive, catch_up, crash_after_writing):
    run = partial(catch_up, streaming.stream_webhook_health)
    arrive("api_message", make_webhook(1, "O1", 3599.9), make_webhook(2, "O9", 3600))
    crash_after_writing(run)
    arrive(
        "api_message",
        make_webhook(1, "O1", 3599.9),
        (3, "webhook", timestamp_at(), None),
    )

    assert rows(run()) == [(timestamp_at(0), 2, 1, 0), (timestamp_at(3600), 1, 0, 1)]


def test_drops_rows_beyond_lateness_threshold(arrive, catch_up):
    run = partial(catch_up, streaming.stream_webhook_health, lateness="1 hour")
    arrive("api_message", make_webhook(1, "O1", 36_000))
    run()
    arrive("api_message", make_webhook(2, "O1", 0), make_webhook(3, "O1", 35_000))

    assert rows(run(), "hour_start", "n_webhooks") == [
        (timestamp_at(32_400), 1),
        (timestamp_at(36_000), 1),
    ]


def test_late_webhook_merges_two_bursts(arrive, catch_up, crash_after_writing):
    run = partial(catch_up, streaming.stream_webhook_bursts)
    webhooks = [
        make_webhook(message_id, "O1", seconds)
        for message_id, seconds in enumerate([0, 5, 1205, 1300, 1900.001])
    ]
    arrive("api_message", *webhooks)
    assert rows(run()) == [
        ("O1", timestamp_at(0), timestamp_at(5), 2),
        ("O1", timestamp_at(1205), timestamp_at(1300), 2),
    ]

    arrive("api_message", webhooks[0], make_webhook(8, "O1", 605))
    crash_after_writing(run)

    assert rows(run()) == [("O1", timestamp_at(0), timestamp_at(1300), 5)]


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, example, output, tmp_path, arrive
):
    def await_batch(batch_id: int) -> None:
        commit_file = output / "checkpoints" / "track_deals" / "commits" / str(batch_id)
        deadline = time.monotonic() + 120
        while not (
            commit_file.exists() or future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.1)

    arrive("opportunity_change", (1, "O1", *OPEN, timestamp_at()))
    feed = Feed(tmp_path / "feed", interval="200 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_deal_state, spark, example, output, feed=feed
        )
        await_batch(0)
        arrive("opportunity_change", (2, "O1", *WON, timestamp_at()))
        await_batch(1)
        for query in spark.streams.active:
            query.stop()

    assert rows(future.result(), "change_seq", "is_won") == [(2, True)]


def test_trigger_interval_requires_feed_directory():
    with pytest.raises(ValueError, match="need a folder"):
        Feed(interval="1 minute")
