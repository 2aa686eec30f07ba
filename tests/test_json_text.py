"""Strict JSON parsing matches Python's parser on synthetic payloads corrupted at every position."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from dealmeter.functions.json_text import is_json
from dealmeter.sources.responses import (
    parse_billing_customers,
    parse_rate_records,
    record_count,
    parse_crm_records,
)
from dealmeter.sources.tables import Tables
from dealmeter.sources.webhooks import decode_messages
from tests.support import timestamp_at, rows

NOT_JSON = object()
INSERTIONS = [*'{}[]",:\\ 1x\n', "null", "},{", "],[", ']},"z":{"y":[']
# Suffixes that try to close an enclosing array or object and open a new one for the remaining text.
INJECTION_SUFFIXES = [
    '],"x":[1',
    ',null],"x":[1',
    ']},{"x":[1',
    "]} ",
    ",{}",
    ",[]",
    ',"text"',
]


def generate_corrupted_variants(text: str) -> list[str]:
    """Return variants with a truncation, deletion, insertion or substitution at each position."""
    variants = {
        text,
        f'1],"found":[{text}',
        *(text + suffix for suffix in INJECTION_SUFFIXES),
    }
    for position in range(len(text) + 1):
        head, tail = text[:position], text[position:]
        variants |= {head, tail, *(head + tail[length:] for length in (1, 2, 9))}
        variants |= {
            head + insertion + rest
            for insertion in INSERTIONS
            for rest in (tail, tail[1:])
        }
    return sorted(variants)


def try_parse_json(text: object) -> object:
    try:
        return json.loads(text) if isinstance(text, str) else NOT_JSON
    except ValueError:
        return NOT_JSON


def make_messages(spark, make_source, kind: str, payloads: list[str]):
    records = [
        (message_id, kind, timestamp_at(), payload)
        for message_id, payload in enumerate(payloads)
    ]
    return Tables(spark, make_source(api_message=records)).api_message


def test_corrupted_webhooks_match_reference_parser(spark, make_source):
    body = json.dumps({"n": [1], "Opportunity_Id": "O1", "m": {}})
    payloads = generate_corrupted_variants(
        json.dumps({"h": {"a": [1.5, None]}, "body": body, "z": [{"b": True}]})
    )
    payloads += [json.dumps({"body": body + suffix}) for suffix in INJECTION_SUFFIXES]

    def reference_decode(payload: str) -> tuple:
        if not isinstance(envelope := try_parse_json(payload), dict):
            return None, "bad_envelope"
        if not isinstance(parsed_body := try_parse_json(envelope.get("body")), dict):
            return None, "bad_body"
        opportunity_id = parsed_body.get("Opportunity_Id")
        return (
            (opportunity_id, None)
            if isinstance(opportunity_id, str)
            else (None, "no_id")
        )

    decoded = decode_messages(make_messages(spark, make_source, "webhook", payloads))

    actual = rows(decoded, "message_id", "opportunity_id", "problem")
    assert len(actual) == len(payloads)
    assert [
        (payloads[n], *result)
        for n, *result in actual
        if tuple(result) != reference_decode(payloads[n])
    ] == []


def test_corrupted_responses_match_reference_parser(spark, make_source):
    records = [{"Id": "a", "x": [1]}, {"customer": {"id": 2}}]
    documents = {"quote": {"a": 1, "records": records, "z": []}, "billing": records}
    for kind, document in documents.items():
        payloads = generate_corrupted_variants(json.dumps(document))
        payload_stats = make_messages(spark, make_source, kind, payloads).select(
            "payload", is_json(F.col("payload")), record_count()
        )

        assert [
            row
            for row in rows(payload_stats)
            if row[1:] != reference_payload_stats(kind, row[0])
        ] == []


def test_response_parsers_reject_json_wrapper_injection(spark, make_source):
    crm_payload = '{"records": [{"Id": "a"}]}'
    billing_payload = '[{"customer": {"id": 2}}]'
    cases = [
        ("quote", crm_payload, lambda messages: parse_crm_records(messages, "quote")),
        ("rate", crm_payload, parse_rate_records),
        ("billing", billing_payload, parse_billing_customers),
    ]
    for kind, valid_payload, parse in cases:
        messages = make_messages(
            spark,
            make_source,
            kind,
            [valid_payload + suffix for suffix in ("", *INJECTION_SUFFIXES)],
        )

        assert rows(parse(messages), "message_id") == [(0,)]


def reference_payload_stats(kind: str, payload: str) -> tuple[bool, int | None]:
    records = document = try_parse_json(payload)
    if kind != "billing":
        records = document.get("records") if isinstance(document, dict) else None
    return document is not NOT_JSON, len(records) if isinstance(records, list) else None
