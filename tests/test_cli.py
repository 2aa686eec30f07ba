"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from dealmeter import Rules, cli
from dealmeter.rules import ProfileDefaults
from tests.support import rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_job_accepts_paths_rules_and_sender(
    spark, run, example, output, store, tmp_path
):
    rules_path = tmp_path / "rules.json"
    report_path = tmp_path / "report"
    rules_path.write_text(json.dumps({"register_token": "SERVICES"}))

    run(
        "reconcile_contracts",
        *("--input", example, "--output", output, "--report", report_path),
        *("--rules", rules_path, "--sender", "dealmeter:dry_run_sender"),
    )

    assert rows(store.outbox.requests(), "request_key") == [("contract_patch:12:9",)]
    assert spark.read.parquet(str(report_path)).count() == 5


def test_stream_accepts_feed_options_and_prints_result(run, example, output, capsys):
    run(
        "stream_deal_state",
        "--input",
        example,
        "--output",
        output,
        "--feed-replay-batches",
        1,
    )

    assert "Closed Won" in capsys.readouterr().out
    assert not (output / "checkpoints" / "track_deals" / "commits" / "1").exists()


@pytest.mark.parametrize(
    ("job", "complaint"),
    [
        ("price_tiers", "unrecognized arguments"),
        ("provision_won_deals", "needs --output"),
    ],
)
def test_rejects_sender_when_unsupported_or_unsafe(
    run, example, capsys, job, complaint
):
    with pytest.raises(SystemExit):
        run(job, "--input", example, "--sender", "dealmeter:dry_run_sender")

    assert complaint in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()

    assert all(name in help_text for name in cli.JOBS)


def test_rules_from_json_uses_defaults_for_omitted_keys():
    assert Rules.from_json(
        '{"sku_token": "X", "profile_defaults": {"city": "Y"}}'
    ) == Rules(sku_token="X", profile_defaults=ProfileDefaults(city="Y"))
    with pytest.raises(TypeError):
        Rules.from_json('{"sku": "X"}')
