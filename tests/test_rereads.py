"""Tests for provisioning from raw CRM responses and revising rejected requests (synthetic data)."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from dealmeter import plans, scratch
from dealmeter.senders import validating_dry_run_sender
from dealmeter.sinks.outbox import Outbox
from tests.example import EXAMPLE, USAGE_LINES, WON
from tests.support import timestamp_at, created_id, rows, capture_scans


def make_responses(**records_by_entity: list[dict]) -> list[tuple]:
    return [
        (
            response_id,
            entity,
            timestamp_at(response_id),
            json.dumps({"records": records}),
        )
        for response_id, (entity, records) in enumerate(records_by_entity.items())
    ]


def make_rate_record(
    rate_id: str, schedule_id: str, lower_bound: float, price: float
) -> dict:
    return {
        "Id": rate_id,
        "SBQQ__OrderItemConsumptionSchedule__c": schedule_id,
        "Name": "Step",
        "SBQQ__LowerBound__c": lower_bound,
        "SBQQ__Price__c": price,
    }


def test_deal_is_provisioned_from_crm_responses_only(
    spark, make_source, output, store, remote
):
    responses = make_responses(
        opportunity=[
            {"Id": opportunity_id, "AccountId": "A1", "SBQQ__PrimaryQuote__c": "Q1"}
            for opportunity_id in ("O1", "O2", "O4")
        ],
        opportunity_line=[{"Id": "L1", "OpportunityId": "O1", "Product2Id": "P1"}],
        crm_account=[{"Id": "A1", "Name": "Acme"}],
        crm_product=[{"Id": "P1", "Name": "Plan 1", "ProductCode": "CASH"}],
        sales_order=[
            {
                "Id": "R1",
                "SBQQ__Quote__c": "Q1",
                "CreatedDate": "2025-03-01T12:00:00.000+0000",
            }
        ],
        order_item=[{"Id": "I1", "OrderId": "R1", "Product2Id": "P1"}, {"Id": "I1"}],
        consumption_schedule=[{"Id": "S1", "SBQQ__OrderItem__c": "I1"}],
        consumption_rate=[
            make_rate_record("T1", "S1", 1, 5),
            make_rate_record("T2", "S1", 11.0, 4),
            make_rate_record("T3", "S1", 2.5, 4),
        ],
    )
    source = make_source(
        **EXAMPLE,
        crm_response=[*responses, (50, "order_item", timestamp_at(), "<html>")],
    )

    outcomes_df = plans.provision_from_responses(
        spark, source, output, sender=remote.sender()
    )

    subscription_id = str(created_id("subscription:O1"))
    assert rows(outcomes_df) == [
        ("O1", "A1", "success", "pat@acme.example", 1, 2, subscription_id),
        ("O2", "A1", "no_webhook", "pat@acme.example", 0, 0, None),
        ("O4", "A1", "skipped_no_sku", "pat@acme.example", 0, 0, None),
    ]
    assert rows(store.ledger.read().drop("recorded_at")) == [
        (subscription_id, "A1", "FALSE")
    ]
    quarantined_records_df, quarantined_responses_df = (
        spark.read.parquet(str(output / "quarantine" / name))
        for name in ("crm_records", "crm_responses")
    )
    assert rows(quarantined_records_df, "record_id", "problem") == [
        ("I1", "no_order_id"),
        ("T3", "bad_bound"),
    ]
    assert rows(quarantined_responses_df, "response_id", "problem") == [
        (50, "no_record_list")
    ]


def test_deduplication_reads_pruned_columns_from_small_files(
    spark, make_source, monkeypatch
):
    responses = make_responses(
        order_item=[{"Id": "I1", "OrderId": "R1"}, {"Id": "I2", "OrderId": "R1"}],
        consumption_schedule=[{"Id": "S1", "SBQQ__OrderItem__c": "I1"}],
        consumption_rate=[
            make_rate_record("I1", "S1", lower_bound, 5)
            for lower_bound in (*range(9), 9.5)
        ],
    )
    dataframe_cls = type(spark.range(0))
    group_by_inputs = []
    original_group_by = dataframe_cls.groupBy

    def spy_group_by(self, *keys):
        if "position" in self.columns:
            group_by_inputs.append(self)
        return original_group_by(self, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", spy_group_by)
    monkeypatch.setattr(scratch, "ROWS_PER_SMALL_FILE", 4, raising=False)

    records_df = plans.load_crm_responses(spark, make_source(crm_response=responses))

    assert rows(
        records_df, "entity", "record_id", "parent_id", "lower_bound", "n_children"
    ) == [
        ("consumption_rate", "I1", "S1", 8, None),
        ("consumption_schedule", "S1", "I1", None, None),
        ("order_item", "I1", "R1", None, 1),
        ("order_item", "I2", "R1", None, 0),
    ]
    (rates_df,) = (df for df in group_by_inputs if "unit_price" in df.columns)
    assert "email" not in rates_df.columns
    rows_per_file_df = (
        rates_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert rows(rows_per_file_df, "count") == [(1,), (4,), (4,)]


def test_corrections_revise_rejected_requests_once(spark, make_source, output, store):
    tables = {
        **EXAMPLE,
        "crm_account": [("A1", "Acme", "no address"), ("A2", "Bolt")],
        "order_item": [
            ("I1", "R1", "P1", ["S1"]),
            ("I2", "R3", "P1", ["S2"]),
            ("I3", "R3", "P2", ["S2"]),
        ],
        "consumption_rate": [
            ("T1", "S1", "Step", 1, Decimal(5)),
            ("T4", "S2", "Step", 1, Decimal(-1)),
        ],
        "crm_response": make_responses(
            crm_account=[
                {"Id": "A1", "Name": "Acme", "ia_crm__Email_ID__c": "ap@acme.example"}
            ],
            crm_product=[{"Id": "P2", "Name": "Unmapped"}],
        ),
    }
    source = make_source(**tables)
    prices = '[{"starting_quantity":"1","ending_quantity":null,'
    prices += '"unit_price":"-1.000000"}]'

    for _ in range(2):
        report_df = plans.revise_rejected_requests(
            spark, source, output, sender=validating_dry_run_sender
        )

        assert rows(report_df) == [
            (
                "customer:A1",
                "customer",
                "revised",
                True,
                "no address",
                "ap@acme.example",
            ),
            (
                "price_point:O3:Plan 1",
                "price_point",
                "unchanged",
                False,
                prices,
                prices,
            ),
            ("price_point:O3:Plan 2", "price_point", "withdrawn", False, prices, None),
            ("subscription:O3", "subscription", "unchanged", False, "[]", "[]"),
        ]
        assert spark.read.parquet(str(output / "outbox")).count() == 7
        assert store.outbox.attempts().where("ok").count() == 3
        assert rows(store.ledger.read(), "ab_reference") == [("A1",)]


def test_accepted_request_is_not_rebuilt(
    spark, make_source, output, store, monkeypatch
):
    tables = {
        **EXAMPLE,
        "crm_account": [("A1", "Acme", "ap@acme.example"), ("A2", "Bolt")],
        "order_item": [("I1", "R1", "P1", ["S1"]), ("I2", "R3", "P1", ["S2"])],
        "consumption_rate": [
            ("T1", "S1", "Step", 1, Decimal(5)),
            ("T4", "S2", "Step", 1, Decimal(-1)),
        ],
        "crm_response": make_responses(
            consumption_rate=[
                make_rate_record("T1", "S1", 1, 6),
                make_rate_record("T4", "S2", 1, 2),
            ]
        ),
    }
    original_queue, built_keys = Outbox.queue, []

    def spy_queue(self, kind, requests_df):
        built_keys.extend(key for (key,) in rows(requests_df, "request_key"))
        return original_queue(self, kind, requests_df)

    monkeypatch.setattr(Outbox, "queue", spy_queue)

    report_df = plans.revise_rejected_requests(
        spark, make_source(**tables), output, sender=validating_dry_run_sender
    )

    accepted_keys = ["customer:A1", "price_point:O1:Plan 1", "subscription:O1"]
    rejected_keys = ["price_point:O3:Plan 1", "subscription:O3"]
    assert rows(report_df, "request_key", "action", "ok") == [
        (key, "revised", True) for key in rejected_keys
    ]
    assert rows(store.ledger.read(), "ab_reference") == [("A1",), ("A2",)]
    assert sorted(built_keys) == sorted([*accepted_keys, *rejected_keys * 2])


def test_readiness_is_computed_once_per_run(spark, example, monkeypatch):
    scans = capture_scans(monkeypatch)

    plans.revise_rejected_requests(spark, example)

    priced_rate_paths = [
        scan.path
        for scan in scans
        if "unit_price" in scan.held and scan.read == {"order_id"}
    ]
    assert len(priced_rate_paths) == len(set(priced_rate_paths)) == 2


def test_null_keys_and_duplicate_ids_do_not_affect_revisions(
    spark, make_source, output, store
):
    tables = {
        **EXAMPLE,
        "opportunity": [
            *[("O1", "A1", *WON, "Q1", timestamp_at(), USAGE_LINES)] * 2,
            ("O1", "A3", *WON, "Q4", timestamp_at(), USAGE_LINES),
            ("O6", None, *WON, "Q1", timestamp_at(), USAGE_LINES),
            ("O7", "A3", *WON, None, timestamp_at(), USAGE_LINES),
            ("O8", "A3", *WON, "Q1", timestamp_at(), None),
        ],
        "crm_account": [("A1", "Acme", "no address"), ("A3", "Cogs", "")],
        "sales_order": [
            *EXAMPLE["sales_order"],
            ("R4", "Q4", timestamp_at()),
            ("R5", None, timestamp_at()),
        ],
        "crm_response": make_responses(crm_account=[{"Id": "A1", "Name": "Acme"}]) * 2,
    }

    report_df = plans.revise_rejected_requests(
        spark, make_source(**tables), output, sender=validating_dry_run_sender
    )

    assert rows(report_df) == [
        ("customer:A1", "customer", "revised", True, "no address", "pat@acme.example")
    ]
    assert rows(store.ledger.read(), "ab_reference") == [("A1",)]
