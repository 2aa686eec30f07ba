"""Tests that detected secret spans match a reference scan. All credentials here are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealmeter.llm import queries
from dealmeter.llm.secret_scan import AllowList, peak_entropy, scan_secrets
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, read_stored_column
from tests.support import physical_plan, rows

FAKE_KEY = "q8Zr3LmX0vTb7NcY5wKd2HsJ9pGf"
FAKE_HEX_SECRET = "9f3c07a1be54d82c6a0f1e7b3d95c428"


def reference_secret_scan(text: str | None) -> tuple:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )
    counts = Counter(kind for kind, _, _ in spans)
    return (
        *(counts[kind] for kind, *_ in detectors),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def collect_detected_secrets(spark, texts: list[str], **options) -> list[list[tuple]]:
    findings = sorted(scan_secrets(make_documents(spark, texts), **options).collect())
    return [
        [(kind, texts[doc_id][start:end]) for kind, start, end in spans]
        for doc_id, spans in findings
    ]


def test_query_matches_reference_without_shuffles_or_python_udfs(
    spark, typical, tmp_path
):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "passwd",
        "AKIA",
        "ABCDEF",
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:9],
        "😀",
        *"= :'\"\n=",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret = abcdefghij",
        f"é{FAKE_HEX_SECRET} " * 5000,
    ]
    texts += read_stored_column(typical, "documents", "text").values()
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    findings_df = queries.secret_findings(spark, str(tmp_path))

    assert rows(findings_df.drop("spans")) == [
        (doc_id, *reference_secret_scan(text)) for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Exchange|Python|Arrow", physical_plan(findings_df))


def test_incremental_entropy_matches_per_window_computation(spark):
    def compute_entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(0)
    texts = [
        "".join(rng.choices(string.digits[: 1 + n % 10], k=8 + n // 4))
        for n in range(200)
    ]

    peaks_df = make_documents(spark, texts).select(
        "doc_id", peak_entropy(F.col("text"), string.digits, 8)
    )

    expected = [
        max(compute_entropy(text[i : i + 8]) for i in range(len(text) - 7))
        for text in texts
    ]
    assert [peak for _, peak in rows(peaks_df)] == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_secrets_missed_by_patterns(spark):
    padded_key = "z" * 300 + FAKE_KEY + "z" * 300
    texts = [
        f"😀 use {FAKE_KEY} here",
        FAKE_HEX_SECRET.upper(),
        "JBSW3YDP7EHK2XQ5MZRT6NCV",
        padded_key,
        f"token={FAKE_KEY}",
        FAKE_HEX_SECRET,
    ]

    assert collect_detected_secrets(spark, texts) == [
        [("entropy_base64", FAKE_KEY)],
        [("entropy_hex", FAKE_HEX_SECRET.upper())],
        [("entropy_base32", texts[2])],
        [("entropy_base64", padded_key)],
        [("assign", f"token={FAKE_KEY}")],
        [("hex", FAKE_HEX_SECRET)],
    ]


def test_allow_list_suppresses_only_entropy_spans(spark):
    allowed_texts = [
        "QuickBrownFoxJumpsOverLazyDog",
        f"sha512-{FAKE_KEY}",
        f"data:image/png;base64,{FAKE_KEY}",
        f"{FAKE_KEY}EXAMPLE",
        f"MD5: {FAKE_HEX_SECRET.upper()}",
    ]
    benign_texts = [
        "donaudampfschifffahrtsgesellschaft",
        "1Aa" * 20,
        "31415926535897932384626433",
        "7b1e9c52-4fa3-48d6-a0c7-e25d3b96f814",
    ]

    assert collect_detected_secrets(
        spark, [*allowed_texts, *benign_texts, f"md5 {FAKE_HEX_SECRET}"]
    ) == [*[[]] * 9, [("hex", FAKE_HEX_SECRET)]]
    assert all(
        collect_detected_secrets(spark, allowed_texts, allowed=AllowList((), ()))
    )


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    findings_df = scan_secrets(
        make_documents(spark, [None, FAKE_HEX_SECRET, FAKE_HEX_SECRET], [None, 1, 1])
    )

    assert rows(findings_df.select("doc_id", F.size("spans"))) == [
        (None, 0),
        (1, 1),
        (1, 1),
    ]
    assert rows(scan_secrets(make_documents(spark, []))) == []
