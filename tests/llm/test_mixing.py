"""Tests that every prefix of a mixture deviates from the target weights by less than one block."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmeter.llm import mixing
from dealmeter.llm.mixing import mix_sources
from dealmeter.llm.pfair import PfairScheduler, schedule_slots
from tests.llm.support import make_documents
from tests.support import rows


def compute_max_lag(schedule: list, quotas: dict) -> Fraction:
    allocated = Counter()
    period = sum(quotas.values())
    max_lag = 0
    for elapsed, scheduled_source in enumerate(schedule, 1):
        allocated[scheduled_source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(allocated[source] * period - quota * elapsed)
                for source, quota in quotas.items()
            ),
        )
    return Fraction(max_lag, period)


def reference_edf_schedule(quotas: list[int], n_slots: int) -> list[int]:
    """Return the source for each slot using naive earliest-deadline-first (EDF) scheduling."""
    intervals = {
        source: Fraction(sum(quotas), quota)
        for source, quota in enumerate(quotas)
        if quota
    }
    allocated, schedule = Counter(), []
    for slot in range(n_slots):
        released = [
            source
            for source in intervals
            if math.floor(allocated[source] * intervals[source]) <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda source: math.ceil(
                    (allocated[source] + 1) * intervals[source]
                ),
            )
        )
        allocated[schedule[-1]] += 1
    return schedule


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 600 + ["books"] * 90 + ["code"] * 40 + ["spam"] * 5
    return make_documents(
        spark,
        ["x" * (doc_id * 37 % 150) for doc_id in range(len(sources))],
        sources=sources,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=12).filter(any),
    st.integers(1, 40),
)
def test_segmented_schedule_meets_quotas_with_bounded_lag(quotas, segment_length):
    scheduler, n_slots, last_slots, schedule = (
        PfairScheduler(quotas),
        2 * sum(quotas),
        {},
        [],
    )
    for start in range(0, n_slots, segment_length):
        end = min(start + segment_length, n_slots)
        history = [(slot, backlog) for backlog, slot in last_slots.items()]
        schedule += [
            source for _, _, source, _, _ in scheduler.fill(start, end, history)
        ]
        last_slots |= {
            backlog: slot for slot, backlog in scheduler.last_backlogs(start, end)
        }

    assert schedule == reference_edf_schedule(quotas, n_slots)
    assert [schedule.count(source) for source in range(len(quotas))] == [
        2 * quota for quota in quotas
    ]
    assert compute_max_lag(schedule, dict(enumerate(quotas))) < 1


def test_distributed_schedule_matches_sequential_reference(spark):
    quotas = [10**20 + 1, 7 * 10**19, 0, 3 * 10**18, 10**17, 3 * 10**16, 10**16, 1]

    slots = rows(schedule_slots(spark, quotas, 20_001), "slot", "source_no")

    assert slots == list(enumerate(reference_edf_schedule(quotas, 20_001)))


def test_large_mixture_preserves_exact_proportions_and_includes_small_source(spark):
    sizes = {"books": 120_011, "letters": 7, "web": 140_003}
    docs_df = make_documents(
        spark, ["x" * (size - 1) for size in sizes.values()], sources=list(sizes)
    )

    spans = mix_sources(docs_df, sizes, block_chars=1).toArrow().sort_by("slot")

    assert spans["slot"].to_pylist() == list(range(sum(sizes.values())))
    assert compute_max_lag(spans["source"].to_pylist(), sizes) < 1


@pytest.mark.parametrize("epochs", [1, 3])
def test_mixture_matches_weights_until_a_source_is_exhausted(docs, epochs):
    weights = {"web": 0.5, "books": 0.3, "code": 0.2, "absent": 9}

    spans = mix_sources(docs, weights, block_chars=100, epochs=epochs).collect()

    selected = sorted(
        (span for span in spans if span.selected),
        key=lambda span: (span.slot, span.block_offset),
    )
    schedule = {span.slot: span.source for span in selected}
    block_sizes = Counter()
    for span in selected:
        assert (
            span.release <= span.slot < span.deadline
            and span.target_weight == weights[span.source]
        )
        assert (
            span.block_offset == block_sizes[span.slot]
            and span.source == schedule[span.slot]
        )
        block_sizes[span.slot] += span.length
    assert list(schedule) == list(range(len(schedule)))
    assert sum(size != 100 for size in block_sizes.values()) <= 1
    assert (
        compute_max_lag(list(schedule.values()), {"web": 5, "books": 3, "code": 2}) < 1
    )
    assert all(span.selected for span in spans if span.source == "code")
    assert {(span.slot, span.selected) for span in spans if span.source == "spam"} == {
        (None, False)
    }
    lengths = Counter()
    for span in spans:
        lengths[span.doc_id] += span.length
    assert lengths == {
        doc_id: epochs * (doc_id * 37 % 150 + 1) for doc_id in range(735)
    }


def test_default_weights_downsample_only_larger_than_average_sources(docs):
    mixture_df = mix_sources(docs, block_chars=100)

    assert set(rows(mixture_df.where("NOT selected"), "source")) == {("web",)}
    assert rows(mixture_df) == rows(mix_sources(docs.repartition(7), block_chars=100))


def test_mixes_edge_case_rows(spark):
    docs_df = make_documents(
        spark,
        [None, "", "", "x" * 99_999, "y"],
        [1, 2, 2, 3, None],
        [None, "", "", "a", "b"],
    )

    mixture_df = mix_sources(docs_df, {"": 1, "a": 2}, block_chars=50_000)

    assert rows(
        mixture_df, "doc_id", "source", "start", "length", "slot", "selected"
    ) == [
        (1, "", 0, 1, 1, True),
        (2, "", 0, 1, 1, True),
        (3, "a", 0, 50_000, 0, True),
        (3, "a", 50_000, 50_000, 2, True),
    ]


def test_empty_input_returns_empty_mixture(spark):
    assert rows(mix_sources(make_documents(spark, []))) == []


def test_weighting_only_missing_sources_selects_nothing(docs):
    assert set(rows(mix_sources(docs, {"absent": 1}), "slot", "selected")) == {
        (None, False)
    }


def test_rejects_too_many_sources(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="more than 3 sources"):
        mix_sources(docs)
