"""Tests for contract reconciliation, including rejections, failures and concurrent writes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from dealmeter import plans
from dealmeter.plans.reconciliation import RECONCILIATION
from dealmeter.sinks import store as store_module
from dealmeter.sinks.ledger import Ledger
from dealmeter.sinks.lock import LockTimeoutError
from dealmeter.sinks.outbox import RequestDispatcher
from dealmeter.sinks.tables import SnapshotTable
from dealmeter.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.example import EXAMPLE
from tests.support import InjectedFailure, timestamp_at, rows, inject_failure

SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
PATCHES = ["contract_patch:10:9", "contract_patch:11:9", "contract_patch:20:20"]
FLAGS_BEFORE = {"8": None, "9": "FALSE", "10": "false", "20": "FALSE", "30": "FALSE"}
FLAGS_AFTER = {"8": "true", "9": "true", "10": "true", "20": "true", "30": "FALSE"}


def collect_completion_flags(ledger_df) -> dict[str, str | None]:
    return dict(rows(ledger_df, "ab_subscription", "ab_contract_assoc_complete"))


def read_staged_accounts(store) -> list[tuple]:
    return rows(store.snapshot_table("staging/accounts", "ab_reference string").read())


def test_accounts_are_marked_complete_even_if_patch_is_rejected(
    spark, example, output, store, remote
):
    sender = remote.sender("contract_patch:11")

    assert (
        collect_completion_flags(
            plans.reconcile_contracts(spark, example, output, sender=sender)
        )
        == FLAGS_AFTER
    )
    assert remote.new_keys() == PATCHES
    assert read_staged_accounts(store) == [("A1",), ("A2",)]

    rerun_df = plans.reconcile_contracts(spark, example, output, sender=sender)

    assert collect_completion_flags(rerun_df) == FLAGS_AFTER
    assert rows(rerun_df, "n_contracts") == [(0,)] * 5
    assert remote.new_keys() == []
    assert read_staged_accounts(store) == []


def test_failed_merge_leaves_ledger_unchanged_and_rerun_completes(
    spark, example, output, store, remote, monkeypatch
):
    inject_failure(monkeypatch, Ledger, "merge")
    with pytest.raises(InjectedFailure):
        plans.reconcile_contracts(spark, example, output, sender=remote.sender())
    assert collect_completion_flags(store.ledger.read()) == FLAGS_BEFORE

    assert (
        collect_completion_flags(
            plans.reconcile_contracts(spark, example, output, sender=remote.sender())
        )
        == FLAGS_AFTER
    )
    assert remote.new_keys() == PATCHES


def test_lock_prevents_concurrent_runs(
    spark, example, output, store, remote, monkeypatch
):
    monkeypatch.setattr(store_module, "RUN_WAIT_SECONDS", 0)

    with store.single_run(RECONCILIATION), pytest.raises(LockTimeoutError):
        plans.reconcile_contracts(spark, example, output, sender=remote.sender())

    assert remote.new_keys() == []


def test_reconcile_confirmed_keeps_account_pending_if_any_patch_is_rejected(
    spark, example, output, remote
):
    rejecting_sender = remote.sender("contract_patch:11")

    first_df = plans.reconcile_confirmed(
        spark, example, output, sender=rejecting_sender
    )
    assert collect_completion_flags(first_df) == {**FLAGS_BEFORE, "20": "true"}
    assert remote.new_keys() == PATCHES

    second_df = plans.reconcile_confirmed(
        spark, example, output, sender=remote.sender()
    )
    assert collect_completion_flags(second_df) == {**FLAGS_AFTER, "8": None}
    assert remote.new_keys() == ["contract_patch:11:9"]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (plans.reconcile_contracts, FLAGS_AFTER),
        (plans.reconcile_confirmed, {**FLAGS_AFTER, "8": None}),
    ],
)
def test_row_appended_during_run_stays_pending(
    spark, example, output, store, remote, monkeypatch, job, expected
):
    original_send = RequestDispatcher._send

    def send_with_concurrent_append(*args):
        new_rows = [("99", "A1", "FALSE", timestamp_at())]
        store.ledger.append(spark.createDataFrame(new_rows, SCHEMAS["billing_ledger"]))
        original_send(*args)

    monkeypatch.setattr(RequestDispatcher, "_send", send_with_concurrent_append)

    merged_df = job(spark, example, output, sender=remote.sender())

    assert collect_completion_flags(merged_df) == {**expected, "99": "FALSE"}


def test_retries_resume_after_failure_and_quarantine_when_exhausted(
    spark, example, output, store, remote, monkeypatch
):
    sender = remote.sender("contract_patch:11")
    should_fail = iter([False, False, True])
    inject_failure(
        monkeypatch, RequestDispatcher, "_send", lambda *_: next(should_fail)
    )
    with pytest.raises(InjectedFailure):
        plans.retry_rejected_patches(spark, example, output, sender=sender)

    outcomes_df = plans.retry_rejected_patches(spark, example, output, sender=sender)

    assert rows(outcomes_df.drop("request_key")) == [
        (10, 1, True),
        (11, 3, False),
        (20, 1, True),
    ]
    calls = [(call.request_key, call.attempt) for call in remote.new_calls()]
    assert [attempt for _, attempt in calls] == [1, 1, 2, 3, 1]
    assert rows(store.outbox.attempts(), "request_key", "attempt") == calls
    quarantine_table = store.snapshot_table(
        "quarantine/contract_patches", "target_id string, error string"
    )
    assert rows(quarantine_table.read()) == [("11", "Rejected: not today")]


def test_staging_counts_pairs_and_is_overwritten_by_empty_result(
    spark, example, empty, output, store
):
    staged_df = plans.completion_staging(spark, example, output)
    assert rows(staged_df) == [("A1", "true", 2, 2, 4), ("A2", "true", 1, 1, 1)]

    assert plans.completion_staging(spark, empty, output).isEmpty()
    assert read_staged_accounts(store) == []


def test_contract_field_update_is_idempotent(spark, example, output, store):
    first_df = plans.contract_field_update(spark, example, output)
    second_df = plans.contract_field_update(spark, example, output)

    assert [row[-1] for row in rows(first_df)] == [
        "overwritten",
        "filled",
        "untouched",
        "same",
    ]
    assert [row[-1] for row in rows(second_df)] == ["same", "same", "untouched", "same"]
    assert rows(store.snapshot_table("contracts", SCHEMAS["core_contract"]).read()) == [
        (*row[:4], value, row[5])
        for row, value in zip(EXAMPLE["core_contract"], ["9", "9", None, "20"])
    ]


def simulate_quarterly_runs(
    tables: dict[str, list[tuple]],
) -> tuple[list[tuple], list[tuple]]:
    """Simulate each quarterly run in sequence and return the patch log and final ledger."""
    ledger, customer_numbers, patch_log = (
        tables["billing_ledger"],
        dict(tables["core_customer"]),
        [],
    )
    for year, month in (
        (year, month) for year in range(2023, 2027) for month in (1, 4, 7, 10)
    ):
        run_at = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
        pending = [
            row
            for row in ledger
            if row[3] < run_at and (row[2] or "").lower() == "false"
        ]
        latest_subscriptions = {
            row[1]: row[0] for row in sorted(pending, key=lambda row: (row[3], row[0]))
        }
        patches = [
            (
                run_at.date(),
                contract,
                customer_numbers[customer],
                latest_subscriptions[customer_numbers[customer]],
            )
            for contract, customer, _, register, _, created_at in tables[
                "core_contract"
            ]
            if created_at < run_at and "cash" in (register or "").lower()
            if customer_numbers.get(customer) in latest_subscriptions
        ]
        patched_accounts = {account for _, _, account, _ in patches}
        ledger = [
            (
                subscription_id,
                account,
                (
                    "true"
                    if account in patched_accounts and recorded_at < run_at
                    else flag
                ),
                recorded_at,
            )
            for subscription_id, account, flag, recorded_at in ledger
        ]
        patch_log += patches
    return sorted(patch_log), ledger


@pytest.mark.parametrize(
    "pauses", [[], [dt.date(2024, 12, 31), dt.date(2025, 4, 1), None]]
)
def test_catch_up_matches_sequential_quarterly_runs(
    spark, awkward, output, store, remote, pauses
):
    expected_log, expected_ledger = simulate_quarterly_runs(
        generate_edge_case_tables(seed=1)
    )

    for end_date in [*pauses, None]:
        patch_log_df = plans.reconcile_scheduled_runs(
            spark, awkward, output, sender=remote.sender(), through=end_date
        )
        assert rows(patch_log_df) == [
            patch for patch in expected_log if patch[0] <= (end_date or dt.date.max)
        ]

    assert Counter(rows(store.ledger.read())) == Counter(expected_ledger)
    assert (output / "patch_log" / "run_date=2025-04-01").is_dir()
    latest_patch_keys = {
        f"contract_patch:{contract}:{value}"
        for contract, value in {p[1]: p[3] for p in expected_log}.items()
    }
    assert latest_patch_keys <= set(remote.new_keys())


def test_contract_with_max_date_does_not_fail_run(spark, make_source):
    max_date = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
    contracts = [*EXAMPLE["core_contract"], (99, None, None, None, None, max_date)]
    source = make_source(**{**EXAMPLE, "core_contract": contracts})

    assert rows(
        plans.reconcile_scheduled_runs(spark, source), "run_date", "contract_id"
    ) == [(dt.date(2025, 4, 1), contract) for contract in (10, 11, 20)]


@pytest.mark.parametrize("year", [2099, 9999])
def test_future_dated_contract_does_not_block_later_patches(
    spark, make_source, output, remote, year
):
    future_contract = (
        99,
        None,
        None,
        None,
        None,
        dt.datetime(year, 12, 31, tzinfo=dt.timezone.utc),
    )
    tables = {**EXAMPLE, "core_contract": [*EXAMPLE["core_contract"], future_contract]}
    plans.reconcile_scheduled_runs(
        spark, make_source(**tables), output, sender=remote.sender()
    )
    tables["billing_ledger"] = [
        *EXAMPLE["billing_ledger"],
        ("21", "A2", "FALSE", timestamp_at(days=190)),
    ]

    patch_log_df = plans.reconcile_scheduled_runs(
        spark, make_source(**tables), output, sender=remote.sender()
    )

    assert rows(patch_log_df)[3:] == [(dt.date(2025, 10, 1), 20, "A2", "21")]
    assert remote.new_keys() == [*PATCHES, "contract_patch:20:21"]


def test_late_arriving_duplicate_ledger_rows_are_preserved(
    spark, example, make_source, output, remote
):
    plans.reconcile_contracts(spark, example, output, sender=remote.sender())
    ledger_rows = [*EXAMPLE["billing_ledger"], *EXAMPLE["billing_ledger"][-2:] * 2]
    source = make_source(**{**EXAMPLE, "billing_ledger": ledger_rows})

    for _ in range(2):
        merged_df = plans.reconcile_contracts(
            spark, source, output, sender=remote.sender()
        )
        actual = rows(merged_df, "ab_subscription", "ab_contract_assoc_complete")
        assert actual == sorted(
            (subscription_id, FLAGS_AFTER[subscription_id])
            for subscription_id, *_ in ledger_rows
        )


def test_failed_import_leaves_ledger_unchanged(spark, store, monkeypatch):
    ledger_df = spark.createDataFrame(
        EXAMPLE["billing_ledger"], SCHEMAS["billing_ledger"]
    )
    store.ledger.adopt(ledger_df.where("ab_reference = 'A1'"))

    def fail_after_partial_write(_table, df, version_path):
        df.limit(4).write.option(SUCCESS_MARKER, "false").parquet(version_path.uri)
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(SnapshotTable, "_write", fail_after_partial_write)
        store.ledger.adopt(ledger_df)
    assert store.ledger.read().count() == 3

    store.ledger.adopt(ledger_df)
    assert rows(store.ledger.read()) == rows(ledger_df)


def test_merge_skips_count_when_ledger_has_no_new_files(
    spark, example, store, monkeypatch
):
    store.ledger.adopt(spark.read.parquet(str(example / "billing_ledger.parquet")))
    snapshot_df = store.ledger.read()
    inject_failure(monkeypatch, type(snapshot_df), "count")

    store.ledger.merge(snapshot_df, snapshot_df.fillna("true"))

    assert rows(store.ledger.read()) == rows(snapshot_df.fillna("true"))
