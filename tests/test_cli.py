import json

import pytest

from roaslake.cli import EXIT_OK, EXIT_STOPPED, main
from roaslake.sources.line_formats import INSIGHT_CSV_HEADER
from roaslake.sources.outbox import Outbox
from roaslake.sources.report_store import read_report
from tests.support import load, collect_sorted_rows

CLOCK_OPTION = "--clock 2025-01-02T06:30+01:00"


@pytest.fixture(scope="module")
def raw_folders(spark, tmp_path_factory):
    """Run ``ingest`` on one orders file and one ad insights file; return the raw table paths."""
    root = tmp_path_factory.mktemp("ingested")
    order_record = {
        "order_id": 1,
        "customer_id": 1,
        "created_at": "2025-01-01T12:00:00Z",
    }
    content_by_source = {
        "shop": json.dumps(order_record | {"total_price": 18, "_dlt_load_id": load(2)}),
        "ads": f"{','.join(INSIGHT_CSV_HEADER)}\n2025-01-01,7,Winter,10,100,5,{load(2)}",
    }
    for source, content in content_by_source.items():
        landing_dir = root / f"{source}-landing"
        landing_dir.mkdir()
        (landing_dir / "first").write_text(content)
        command = (
            f"ingest --source {source} --landing {landing_dir} --tables {root}/{source}"
        )
        assert main(command.split(), spark) == EXIT_OK
    return f"{root}/shop/raw", f"{root}/ads/raw"


@pytest.fixture
def sources(raw_folders):
    return "--orders {} --insights {}".format(*raw_folders)


@pytest.fixture
def call(spark, capsys):
    def call_main(command):
        status = main(command.split(), spark)
        return status, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return call_main


def test_run_publishes_or_reports_stop_reasons(spark, tmp_path, call, sources):
    command = f"run {sources} --report {tmp_path}/report --outbox {tmp_path}/outbox"

    status, (summary,) = call(
        f"{command} {CLOCK_OPTION} --threshold 2 --start-date 2024-12-30"
    )
    assert (status, summary["text"]) == (EXIT_OK, "ROAS-Warnung: 1,80 am 2025-01-01")

    status, (summary,) = call(f"{command} --clock 2025-02-01")
    assert (status, summary["outcome"], len(summary["stop_reasons"])) == (
        EXIT_STOPPED,
        "stale_source",
        2,
    )
    assert read_report(spark, f"{tmp_path}/report").count() == 3


@pytest.mark.parametrize(
    ("clock", "status", "exit_status"),
    [("2025-01-03T12:00", "warn", EXIT_OK), ("2025-01-05", "error", EXIT_STOPPED)],
)
def test_freshness_fails_only_on_error(call, sources, clock, status, exit_status):
    actual_exit_status, lines = call(f"freshness {sources} --clock {clock}")
    assert (actual_exit_status, [line["status"] for line in lines]) == (
        exit_status,
        [status] * 2,
    )


def test_freshness_thresholds_are_configurable_per_source(call, sources):
    command_after_28h = f"freshness {sources} --clock 2025-01-03T08:00"
    _, lines = call(f"{command_after_28h} --warn-hours ads=30")
    assert {line["source"]: line["status"] for line in lines} == {
        "shop": "warn",
        "ads": "pass",
    }
    assert call(f"{command_after_28h} --error-hours shop=27")[0] == EXIT_STOPPED


def test_run_on_empty_directories_stops_as_stale(tmp_path, call):
    storage_args = f"--report {tmp_path}/report --outbox {tmp_path}/outbox"
    status, (summary,) = call(
        f"run --orders {tmp_path} --insights {tmp_path} {storage_args}"
    )
    assert (status, summary["outcome"]) == (EXIT_STOPPED, "stale_source")


def test_raw_table_lifecycle_from_append_to_rollback(spark, tmp_path, call, sources):
    raw_args = f"--raw {tmp_path}/raw"
    state_args = f"--report {tmp_path}/report --state {tmp_path}/state"
    input_args = f"--orders {tmp_path}/raw/shop --insights {tmp_path}/raw/ads"
    assert call(f"append {sources} {raw_args}")[1][0] == {
        "source": "shop",
        "appended": 1,
    }
    _, (summary,) = call(
        f"run-incremental {input_args} {state_args} --outbox {tmp_path}/outbox {CLOCK_OPTION}"
    )
    assert summary["outcome"] == "published"

    assert call(f"compact {raw_args} {CLOCK_OPTION} --keep-days 0") == (EXIT_OK, [])
    assert call(f"publish {input_args} --target from_cli {CLOCK_OPTION}") == (
        EXIT_OK,
        [],
    )
    assert spark.table("from_cli_staging.stage_orders").count() == 1

    _, changes = call(
        f"rollback {raw_args} {state_args} --loads shop={load(2)} {CLOCK_OPTION}"
    )
    assert changes == [{"source": "shop", "change": "removed", "count": 1}]
    report = read_report(spark, f"{tmp_path}/report")
    assert collect_sorted_rows(
        report, "meta_spend_eur", "revenue_eur", "new_customers"
    ) == [(10, 0, 0)]
    assert call(f"freshness {input_args} {CLOCK_OPTION}")[0] == EXIT_STOPPED


def test_build_alert_backfill_and_export_as_separate_steps(
    spark, tmp_path, call, sources, monkeypatch
):
    report_args = f"--report {tmp_path}/report"
    outbox_args = f"--outbox {tmp_path}/outbox"
    status, models = call(
        f"build {sources} {report_args} --catalog-table marketing_report {CLOCK_OPTION}"
    )
    assert (status, [model["status"] for model in models]) == (EXIT_OK, ["pass"] * 6)

    monkeypatch.setenv("FCT_TABLE", "marketing_report")
    _, (decision,) = call(f"alert {outbox_args} {CLOCK_OPTION}")
    assert decision["action"] == "no_action"

    monkeypatch.setenv("ROAS_THRESHOLD", "2")
    call(f"backfill {report_args} {outbox_args} {CLOCK_OPTION}")
    assert collect_sorted_rows(
        Outbox(spark, f"{tmp_path}/outbox").read(), "action"
    ) == [("roas_alert",)]

    call(f"export {report_args} --file {tmp_path}/report.csv")
    assert "\n2025-01-01,10.00,18.00," in (tmp_path / "report.csv").read_text()


@pytest.mark.parametrize(
    "command",
    [
        "refresh --orders {} --insights {}",
        "follow --order-folder {} --insight-folder {} --batch-bytes 100",
    ],
)
def test_incremental_commands_publish_report(
    spark, tmp_path, call, raw_folders, command
):
    storage_args = f"--report {tmp_path}/report --state {tmp_path}/state --buckets 2"
    assert call(f"{command.format(*raw_folders)} {storage_args} {CLOCK_OPTION}") == (
        EXIT_OK,
        [],
    )
    report = read_report(spark, f"{tmp_path}/report")
    assert collect_sorted_rows(
        report, "meta_spend_eur", "revenue_eur", "new_customers"
    ) == [(10, 18, 1)]
