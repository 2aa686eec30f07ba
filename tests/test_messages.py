"""Tests for decoding raw JSON. All payloads are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import json
from decimal import Decimal

from dealmeter import plans
from dealmeter.plans.rates import RATE_SCHEMA
from dealmeter.sources.responses import CRM_FIELDS
from tests.example import make_response
from tests.support import timestamp_at, rows


def make_envelope(body: object) -> str:
    return json.dumps({"body": body})


WEBHOOK_CASES = [
    (make_envelope('{"Opportunity_Id": " O\\u00e9 "}'), " Oé ", None),
    (make_envelope('{"Opportunity_Id": ""}'), "", None),
    (make_envelope('{"x": 1, "x": 2, "Opportunity_Id": "O1"}'), "O1", None),
    (None, None, "bad_envelope"),
    (make_envelope('{"Opportunity_Id": "O1"}')[:-1], None, "bad_envelope"),
    (make_envelope('{"Opportunity_Id": "O1"}') + " and more", None, "bad_envelope"),
    ("[" + make_envelope('{"Opportunity_Id": "O1"}') + "]", None, "bad_envelope"),
    (make_envelope({"Opportunity_Id": "O1"}), None, "bad_body"),
    (make_envelope("{'Opportunity_Id': 'O1'}"), None, "bad_body"),
    (make_envelope('{"opportunity_id": "O1"}'), None, "no_id"),
    (make_envelope('{"Opportunity_Id": 1}'), None, "no_id"),
]


def test_webhooks_are_validated_per_layer_and_quarantined_once(
    spark, make_source, output, store
):
    messages = [
        (n, "webhook", timestamp_at(), payload)
        for n, (payload, _, _) in enumerate(WEBHOOK_CASES)
    ]
    source = make_source(api_message=messages * 2)

    plans.decode_webhooks(spark, source, output)
    decoded = plans.decode_webhooks(spark, source, output)

    assert rows(decoded.drop("received_at")) == [
        (n, *case[1:]) for n, case in enumerate(WEBHOOK_CASES)
    ]
    assert rows(
        store.quarantined_messages.read(), "message_id", "payload", "problem"
    ) == [
        (n, payload, problem)
        for n, (payload, _, problem) in enumerate(WEBHOOK_CASES)
        if problem
    ]


def test_keeps_latest_record_version_even_with_null_fields(
    spark, make_source, output, store
):
    source = make_source(
        api_message=[
            make_response(
                1, "contact", {"Id": "C1", "Email": "a"}, {"Id": "", "Email": "b"}
            ),
            make_response(
                2,
                "contact",
                {"Id": "C1"},
                {"Id": "C2", "Email": "c"},
                {"Id": "C2", "Email": ""},
            ),
            (3, "contact", timestamp_at(3), '{"records": [{"Id": "C1", "Email": "d"}'),
            (4, "contact", timestamp_at(4), '{"errorCode": "BUSY"}'),
        ]
    )

    assert rows(plans.scan_crm_records(spark, source, output)) == [
        ("contact", "C1", None, None, 2),
        ("contact", "C2", None, "", 2),
    ]
    assert rows(store.quarantined_messages.read(), "message_id", "problem") == [
        (3, "not_json")
    ]


def test_every_crm_entity_round_trips(spark, make_source):
    messages, expected = [], []
    for message_id, (kind, fields) in enumerate(CRM_FIELDS.items()):
        values = {name: f' "{name}" of {kind}\n' for name in fields}
        record = {
            "Id": "X",
            "attributes": {},
            **{fields[name]: values[name] for name in fields},
        }
        messages.append(make_response(message_id, kind, record))
        expected.append(
            {"kind": kind, "record_id": "X", **values, "message_id": message_id}
        )

    scanned = plans.scan_crm_records(
        spark, make_source(api_message=messages), kinds=[*CRM_FIELDS]
    )

    actual = (row.asDict().items() for row in scanned.orderBy("message_id").collect())
    assert [
        {name: value for name, value in row if value is not None} for row in actual
    ] == expected


def make_rate_response(message_id: int, *rates: tuple[str, str, str]) -> tuple:
    records = ",".join(
        f'{{"Id": "{rate_id}", "SBQQ__OrderItemConsumptionSchedule__c": "S", "Name": "n", '
        f'"SBQQ__LowerBound__c": {lower_bound}, "SBQQ__Price__c": {price}}}'
        for rate_id, lower_bound, price in rates
    )
    return (message_id, "rate", timestamp_at(message_id), f'{{"records": [{records}]}}')


def test_refresh_rates_preserves_precision_and_is_idempotent(
    spark, make_source, output, store
):
    source = make_source(
        consumption_rate=[
            ("T1", "S", "n", 1, Decimal(4)),
            ("T2", "S", "n", 2, Decimal(4)),
        ],
        api_message=[
            make_rate_response(
                1, ("T1", "1.0", "4.0000004"), ("T2", "null", "0.0000005")
            ),
            make_rate_response(2, ("T3", "9007199254740993.0", "123456789012.3456785")),
            make_rate_response(
                3, ("T1", "1.5", "1"), ("T2", "1e-30", "1"), ("T3", "1", '"1"')
            ),
        ],
    )
    expected_rates = [
        ("T1", "S", "n", 1, Decimal(4)),
        ("T2", "S", "n", None, Decimal("0.000001")),
        ("T3", "S", "n", 9007199254740993, Decimal("123456789012.345679")),
    ]

    first_run = rows(plans.refresh_rates(spark, source, output))
    second_run = rows(plans.refresh_rates(spark, source, output))

    assert first_run == [
        (*row, action)
        for row, action in zip(expected_rates, ["kept", "updated", "inserted"])
    ]
    assert second_run == [(*row, "kept") for row in expected_rates]
    assert rows(store.snapshot_table("rates", RATE_SCHEMA).read()) == expected_rates
    rejected = spark.read.parquet(str(output / "quarantine" / "rate_records"))
    assert rows(rejected, "position", "problem") == [
        (0, "bad_bound"),
        (1, "bad_bound"),
        (2, "bad_price"),
    ]


def test_routes_every_rate_to_clean_table_or_quarantine(spark, awkward, output, store):
    validation_results = rows(
        plans.validate_rates(spark, awkward, output), "rate_id", "verdict"
    )

    clean = store.snapshot_table("clean_rates", "rate_id string").read()
    quarantined = store.snapshot_table(
        "quarantine/rates", "rate_id string, verdict string"
    ).read()
    assert (
        sorted([(rate_id, "ok") for (rate_id,) in rows(clean)] + rows(quarantined))
        == validation_results
    )
    assert quarantined.where("verdict = 'ok'").isEmpty()
