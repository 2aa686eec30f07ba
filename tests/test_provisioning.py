"""Tests for provisioning requests and stored state, including rejections, failures and reruns."""

from __future__ import annotations

import json

import pytest

from dealmeter import Rules, plans
from dealmeter.plans.provisioning import read_subscription_requests
from dealmeter.sinks.ledger import Ledger
from dealmeter.sinks.outbox import REQUEST_SCHEMA, RequestDispatcher
from dealmeter.sinks.store import Store
from tests.support import (
    InjectedFailure,
    created_id,
    get_sql_definition_rows,
    rows,
    get_plan_scans,
    inject_failure,
    capture_scans,
)

ALL_REQUESTS = [
    "customer:A1",
    "price_point:O1:Plan 1",
    "price_point:O1:Plan 2",
    "price_point:O3:Plan 1",
    "subscription:O1",
    "subscription:O2",
    "subscription:O3",
]


def expected_subscription_id(opportunity_id: str) -> str:
    return str(created_id(f"subscription:{opportunity_id}"))


def expected_pending_rows(**account_by_deal: str) -> list[tuple]:
    return sorted(
        (expected_subscription_id(deal), account, "FALSE")
        for deal, account in account_by_deal.items()
    )


def read_ledger_rows(store: Store) -> list[tuple]:
    return rows(store.ledger.read().drop("recorded_at"))


def test_won_deals_are_provisioned_once(spark, example, output, store, remote):
    job_kwargs = {"sender": remote.sender(), "rules": Rules(product_handle="metered")}

    outcomes = rows(plans.provision_won_deals(spark, example, output, **job_kwargs))

    assert outcomes == [
        ("O1", "A1", True, "success", 2, expected_subscription_id("O1")),
        ("O2", "A1", True, "success", 0, expected_subscription_id("O2")),
        ("O3", "A2", False, "success", 1, expected_subscription_id("O3")),
    ]
    calls = {call.request_key: call for call in remote.new_calls()}
    assert list(calls) == ALL_REQUESTS
    assert calls["price_point:O1:Plan 2"].target_id == "1002"
    price_point_id = created_id("price_point:O3:Plan 1")
    assert json.loads(calls["subscription:O3"].body) == {
        "product_handle": "metered",
        "customer_reference": "A2",
        "components": [
            {"component_id": "1001", "enabled": True, "price_point_id": price_point_id}
        ],
    }

    assert (
        rows(plans.provision_won_deals(spark, example, output, **job_kwargs))
        == outcomes
    )
    assert remote.new_calls() == []
    assert rows(store.outbox.requests(), "request_key") == [
        (key,) for key in ALL_REQUESTS
    ]
    assert read_ledger_rows(store) == expected_pending_rows(O1="A1", O2="A1", O3="A2")
    assert rows(spark.read.parquet(str(output / "quarantine" / "ladders"))) == [
        ("O2", "Plan 1", 1)
    ]


def test_rejections_block_only_dependent_requests(
    spark, example, output, store, remote
):
    rejecting_sender = remote.sender("customer:A1", "price_point:O3", "subscription:O3")
    columns = ("opportunity_id", "status", "n_components")

    assert rows(
        plans.provision_won_deals(spark, example, output, sender=rejecting_sender),
        *columns,
    ) == [
        ("O1", "customer_failed", 0),
        ("O2", "customer_failed", 0),
        ("O3", "subscription_failed", 0),
    ]
    assert remote.new_keys() == [
        "customer:A1",
        "price_point:O3:Plan 1",
        "subscription:O3",
    ]
    assert read_ledger_rows(store) == []

    retried_df = plans.provision_won_deals(
        spark, example, output, sender=remote.sender()
    )

    assert rows(retried_df, *columns) == [
        ("O1", "success", 2),
        ("O2", "success", 0),
        ("O3", "success", 1),
    ]
    assert remote.new_keys() == ALL_REQUESTS
    assert rows(store.outbox.requests().where("revision > 1"), "request_key") == [
        ("subscription:O3",)
    ]


@pytest.mark.parametrize(
    ("owner", "method", "when"),
    [
        (RequestDispatcher, "_send", lambda kind, _: kind == "price_point"),
        (RequestDispatcher, "deliver", lambda kind, _: kind == "subscription"),
        (Ledger, "append", lambda _: True),
    ],
    ids=["price points queued", "price points sent", "subscriptions sent"],
)
def test_failed_run_resumes_without_resending(
    spark, example, output, store, remote, monkeypatch, owner, method, when
):
    inject_failure(monkeypatch, owner, method, when)
    with pytest.raises(InjectedFailure):
        plans.provision_won_deals(spark, example, output, sender=remote.sender())

    resumed_df = plans.provision_won_deals(
        spark, example, output, sender=remote.sender()
    )

    assert rows(resumed_df, "opportunity_id", "n_components") == [
        ("O1", 2),
        ("O2", 0),
        ("O3", 1),
    ]
    assert remote.new_keys() == ALL_REQUESTS
    assert read_ledger_rows(store) == expected_pending_rows(O1="A1", O2="A1", O3="A2")


def test_restart_appends_subscription_to_ledger_when_deal_is_missing_from_source(
    spark, example, empty, output, store, remote, monkeypatch
):
    inject_failure(monkeypatch, Ledger, "append")
    with pytest.raises(InjectedFailure):
        plans.provision_won_deals(spark, example, output, sender=remote.sender())

    plans.provision_won_deals(spark, empty, output, sender=remote.sender())

    assert read_ledger_rows(store) == expected_pending_rows(O1="A1", O2="A1", O3="A2")


def test_backfill_provisions_only_deals_missed_by_webhooks(
    spark, example, output, store, remote
):
    webhook_outcomes_df = plans.provision_webhooks(
        spark, example, output, sender=remote.sender()
    )
    backfilled_df = plans.backfill_missed_deals(
        spark, example, output, sender=remote.sender()
    )

    assert rows(webhook_outcomes_df) == [
        (1, "O1", "success", "A1", expected_subscription_id("O1"), 2),
        (2, "O1", "success", "A1", expected_subscription_id("O1"), 2),
        (3, "O5", "success", "A2", expected_subscription_id("O5"), 1),
        (4, "O4", "skipped_no_sku", None, None, None),
        (5, "O9", "no_opportunity", None, None, None),
        (6, None, "bad_event", None, None, None),
    ]
    assert rows(backfilled_df, "opportunity_id", "status") == [
        ("O2", "success"),
        ("O3", "success"),
    ]
    assert remote.new_keys().count("customer:A1") == 1
    assert read_ledger_rows(store) == expected_pending_rows(
        O1="A1", O2="A1", O3="A2", O5="A2"
    )
    assert rows(store.quarantined_messages.read(), "payload") == [('{"body": "cut sh',)]


def test_provisioning_subset_matches_full_run(spark, typical):
    expected = sorted(get_sql_definition_rows(typical, "provision_won_deals"))[::20]

    outcomes_df = plans.provision_won_deals(
        spark, typical, opportunity_ids=[row[0] for row in expected]
    )

    assert rows(outcomes_df) == expected


def test_receipts_are_filtered_only_when_other_requests_have_receipts(
    spark, store, remote
):
    dispatcher = store.courier(remote.sender("b"))

    def deliver(*keys: str):
        requests_df = spark.createDataFrame(
            [(key, None, key, "{}") for key in keys], REQUEST_SCHEMA
        )
        return dispatcher.deliver("subscription", requests_df)

    first_df = deliver("a", "b")
    second_df = deliver("c")

    columns = ("request_key", "ok", "created_id")
    assert rows(first_df, *columns) == [
        ("a", True, created_id("a")),
        ("b", False, None),
    ]
    assert rows(second_df, *columns) == [("c", True, created_id("c"))]
    assert [
        len(get_plan_scans(df))
        for df in (first_df, second_df, read_subscription_requests(store))
    ] == [2, 3, 2]


def test_persistent_output_requires_explicit_sender(spark, example, output):
    with pytest.raises(ValueError, match="needs a sender"):
        plans.provision_won_deals(spark, example, output)

    assert not output.exists()


def test_sender_requires_persistent_output(spark, example, remote):
    with pytest.raises(ValueError, match="needs an output"):
        plans.provision_won_deals(spark, example, sender=remote.sender())

    assert remote.new_keys() == []


def test_subscription_without_id_is_quarantined(spark, example, output, store):
    def sender(request):
        return (
            "sub_abc" if request.request_key == "subscription:O2" else len(request.body)
        )

    outcomes_df = plans.provision_won_deals(spark, example, output, sender=sender)

    assert ("O2", "accepted_without_id") in rows(
        outcomes_df, "opportunity_id", "status"
    )
    quarantined_df = spark.read.parquet(str(output / "quarantine" / "subscriptions"))
    assert rows(quarantined_df) == [("O2", "A1", "accepted_without_id")]
    assert len(read_ledger_rows(store)) == 2


def test_created_customers_are_appended_once(spark, example, output, remote):
    plans.billing_customer_append(spark, example, output, sender=remote.sender())
    customers_df = plans.billing_customer_append(
        spark, example, output, sender=remote.sender()
    )

    assert rows(
        customers_df, "origin", "billing_customer_id", "reference", "phone"
    ) == [
        ("created", created_id("customer:A1"), "A1", "555-555-5555"),
        ("existing", 7, "A2", None),
    ]
    assert remote.new_keys() == ["customer:A1"]


def test_cycle_produces_same_tables_after_restarts(
    spark, example, tmp_path, remote, monkeypatch
):
    def run_cycle(dir_name: str) -> list[list[tuple]]:
        sender = remote.sender("event:O3")
        store = Store(spark, tmp_path / dir_name)
        outcomes_df = plans.deal_to_contract_cycle(
            spark, example, tmp_path / dir_name, sender=sender
        )
        stored_dfs = (
            store.ledger.read(),
            store.outbox.requests(),
            store.outbox.attempts(),
        )
        return [rows(df) for df in (outcomes_df, *stored_dfs)]

    baseline_tables = run_cycle("unbroken")
    baseline_calls = remote.new_calls()
    for next_kind in ("customer", "contract_patch"):
        inject_failure(
            monkeypatch,
            RequestDispatcher,
            "deliver",
            lambda kind, _, fail_on=next_kind: kind == fail_on,
        )
        with pytest.raises(InjectedFailure):
            run_cycle("restarted")

    assert run_cycle("restarted") == baseline_tables
    assert remote.new_calls() == baseline_calls
    assert baseline_tables[0] == [
        ("O1", 1, "success", expected_subscription_id("O1"), True, 2),
        ("O3", 1, "event_failed", None, False, 0),
        ("O4", 1, "skipped_no_sku", None, False, 0),
    ]


def test_cycle_aggregates_events_once(spark, example, monkeypatch):
    scans = capture_scans(monkeypatch)

    outcomes_df = plans.deal_to_contract_cycle(spark, example)

    paths = [scan.path for scan in (*scans, *get_plan_scans(outcomes_df))]
    assert sum(path.endswith("receipts/kind=event") for path in paths) == 1
    # One scan to enqueue the events and one to aggregate them.
    assert sum(path.endswith("won_events") for path in paths) == 2


def test_enqueueing_requests_is_idempotent(spark, example, output, remote):
    queued_rows = rows(
        plans.request_outbox(spark, example, output, sender=remote.sender())
    )

    assert (
        rows(plans.request_outbox(spark, example, output, sender=remote.sender()))
        == queued_rows
    )
    outbox_df = spark.read.parquet(str(output / "outbox"))
    assert rows(outbox_df, "kind", "request_key", "target_id", "body") == queued_rows
    assert len(list((output / "outbox").glob("kind=*"))) == 5


def test_dispatch_rerun_sends_only_failed_requests(spark, example, output, remote):
    first_df = plans.dispatch_requests(
        spark, example, output, sender=remote.sender("customer")
    )
    assert rows(first_df)[-1] == (
        "customer:A1",
        "customer",
        False,
        None,
        "Rejected: not today",
    )
    assert len(remote.new_keys()) == 4

    second_df = plans.dispatch_requests(spark, example, output, sender=remote.sender())

    assert rows(second_df)[3:] == [
        ("customer:A1", "customer", True, created_id("customer:A1"), None)
    ]
    assert remote.new_keys() == ["customer:A1"]
