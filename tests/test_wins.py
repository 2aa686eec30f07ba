"""Win detection, win event publishing and opportunity snapshot upserts."""

from __future__ import annotations

from dealmeter import Request, Rules, plans
from dealmeter.plans.wins import detect_events
from dealmeter.scratch import materialize
from dealmeter.sources.tables import Tables
from tests.example import EXAMPLE
from tests.support import timestamp_at, physical_plan, rows, use_tiny_slices


def make_change_feed(**stages_by_deal: list) -> list[tuple]:
    """Build a "New Logo" change row for each stage of each deal, with decreasing timestamps."""
    deal_stages = [
        (deal, stage) for deal, stages in stages_by_deal.items() for stage in stages
    ]
    return [
        (seq, deal, stage, "New Logo", timestamp_at(-seq))
        for seq, (deal, stage) in enumerate(deal_stages, 1)
    ]


def test_only_transitions_to_won_stage_count_as_wins(spark, make_source):
    changes = make_change_feed(
        again=["Open", "Closed Won", "CLOSED WON", "Open", "closed won"],
        born_won=["Closed Won"],
        from_null=[None, "Closed Won"],
        padded=["Open", "Closed Won "],
    )

    wins_df = plans.won_transitions(spark, make_source(opportunity_change=changes * 2))

    assert rows(wins_df.drop("changed_at")) == [
        ("again", 2, "Open", 1),
        ("again", 5, "Open", 2),
        ("from_null", 8, None, 1),
    ]


def test_sliced_feed_with_nulls_and_duplicates_is_scanned_once(
    spark, make_source, monkeypatch
):
    use_tiny_slices(monkeypatch)
    changes = make_change_feed(
        O1=["Open", "Closed Won"] * 10, nameless=["Open", "Closed Won"]
    )
    changes = [
        (seq, None if deal == "nameless" else deal, *rest)
        for seq, deal, *rest in changes
    ]
    source = make_source(
        opportunity_change=changes * 2, opportunity=[("O1",), ("O1",), (None,)]
    )
    tables = Tables(spark, source)
    materialized_dfs = []

    def materialize_spy(df):
        df.collect()
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(plans.wins, "materialize", materialize_spy, raising=False)

    events_df = detect_events(tables.opportunity_change, tables.opportunity, Rules())

    assert sorted(row.change_seq for row in events_df.collect()) == list(
        range(2, 21, 2)
    )
    executed_plans = "".join(
        physical_plan(df).partition("== Initial Plan")[0]
        for df in (*materialized_dfs, events_df)
    )
    assert "_slice" in executed_plans
    assert executed_plans.count("FileScan parquet [change_seq") == 1


def test_won_stage_is_configurable(spark, make_source):
    source = make_source(
        opportunity_change=make_change_feed(deal=["Open", "Signed", "Closed Won"])
    )

    wins_df = plans.won_transitions(spark, source, rules=Rules(won_stage="signed"))

    assert rows(wins_df, "change_seq") == [(2,)]


def test_stage_periods_ignore_case_and_duplicates(spark, make_source):
    changes = make_change_feed(deal=[None, None, "Open", "OPEN", "open", "Open "])

    history_df = plans.stage_history(spark, make_source(opportunity_change=changes * 2))

    assert rows(
        history_df, "period_no", "stage_name", "from_seq", "to_seq", "n_changes"
    ) == [
        (1, None, 1, 3, 2),
        (2, "Open", 3, 6, 3),
        (3, "Open ", 6, None, 1),
    ]


def test_rerun_retries_only_rejected_events(spark, example, output, store, remote):
    first_run_df = plans.publish_won_events(
        spark, example, output, sender=remote.sender("event:O3")
    )
    assert rows(first_run_df, "opportunity_id", "ok") == [
        ("O1", True),
        ("O3", False),
        ("O4", True),
    ]
    assert remote.new_keys() == ["event:O1:4", "event:O3:5", "event:O4:6"]

    second_run_df = plans.publish_won_events(
        spark, example, output, sender=remote.sender()
    )

    assert rows(second_run_df, "ok") == [(True,)] * 3
    assert remote.new_calls() == [
        Request("event", "event:O3:5", "O3", '{"Opportunity_Id":"O3"}', attempt=2)
    ]
    assert store.outbox.requests().count() == store.outbox.receipts().count() == 3


def test_replaying_stale_changes_does_not_revert_snapshot(
    spark, make_source, output, store
):
    changes = make_change_feed(O5=["Proposal", "Closed Lost"], O6=["Open"])
    deals = EXAMPLE["opportunity"][4:]

    full_source = make_source(opportunity=deals, opportunity_change=changes)
    first_run_df = plans.opportunity_upsert(spark, full_source, output)
    stale_source = make_source(opportunity=deals, opportunity_change=changes[:1])
    second_run_df = plans.opportunity_upsert(spark, stale_source, output)

    columns = ("opportunity_id", "stage_name", "action")
    assert rows(first_run_df, *columns) == [
        ("O5", "Closed Lost", "updated"),
        ("O6", "Open", "inserted"),
    ]
    assert rows(second_run_df, *columns) == [
        ("O5", "Closed Lost", "kept"),
        ("O6", "Open", "kept"),
    ]
    lines_ddl = "opportunity_lines array<struct<product_id: string>>"
    snapshot_df = store.snapshot_table(
        "opportunities", f"stage_name string, {lines_ddl}"
    ).read()
    assert rows(snapshot_df) == [
        ("Closed Lost", [{"product_id": "P1"}]),
        ("Open", None),
    ]
