import json

import pytest

from roaslake.operators.alerts import (
    ALERT_MEASURES,
    classify_days,
    classify_yesterday,
    get_yesterday_metrics,
)
from roaslake.operators.loads import filter_loaded_as_of
from roaslake.operators.messages import route_alerts
from roaslake.operators.replay import replay_runs
from roaslake.operators.report import build_report_from_raw
from roaslake.plans.alerting import queue_daily_alert, backfill_alerts, run_alert
from roaslake.sources.outbox import Outbox
from roaslake.sources.report_store import ReportStore
from roaslake.streaming.jobs import RUNS_SCHEMA
from tests.support import (
    make_df,
    make_insight,
    jan,
    load,
    make_morning_settings,
    order,
    raw_insights,
    raw_orders,
    make_report,
    collect_sorted_rows,
)


def get_alert_message(spark, *days, threshold=1.5):
    decision = classify_yesterday(
        make_report(spark, *days), make_morning_settings(2, threshold=threshold)
    )
    return route_alerts(decision).first()


def test_classify_days_assigns_expected_actions(spark):
    expected = {
        (0, 300, 5, 0): "no_action",
        (200, 0, 0, 0): "data_warning",
        (200, 240, 3, 0): "roas_alert",
        (200, 300, 4, 0): "no_action",
        (200, 560, 9, 0): "no_action",
        (100_000, 149_999.99, 9, 0): "roas_alert",
    }
    days = classify_days(
        make_report(spark, *expected), make_morning_settings(8).period, threshold=1.5
    )
    actions = [
        action for _, action in collect_sorted_rows(days, "report_date", "action")
    ]
    assert actions == [*expected.values(), "missing_data"]


def test_roas_alert_payload_has_header_six_fields_and_footer(spark):
    message = get_alert_message(spark, (1234.5, 1481.4, 21, 17))
    payload = json.loads(message.payload)
    header, metrics, footer = payload.pop("blocks")

    assert (
        payload
        == {"text": message.text}
        == {"text": "ROAS-Warnung: 1,20 am 2025-01-01"}
    )
    assert header["text"] == {"type": "plain_text", "text": "ROAS unter der Schwelle"}
    assert [field["text"] for field in metrics["fields"]] == [
        "*Datum*\n2025-01-01",
        "*Blended ROAS*\n1,20 (Schwelle 1,5)",
        "*Meta-Spend*\n1.234,50 €",
        "*Umsatz*\n1.481,40 €",
        "*Neukunden*\n17",
        "*CAC*\n72,62 €",
    ]
    assert footer["elements"][0]["text"].startswith("Blended ROAS = Gesamtumsatz")
    assert [(block.pop("type"), *block) for block in (header, metrics, footer)] == [
        ("header", "text"),
        ("section", "fields"),
        ("context", "elements"),
    ]


def test_roas_alert_shows_threshold_and_dash_for_undefined_cac(spark):
    payload = get_alert_message(spark, (100, 180, 2, 0), threshold=2).payload
    assert "1,80 (Schwelle 2,0)" in payload and "*CAC*\\n–" in payload


@pytest.mark.parametrize(
    ("days", "text"),
    [
        (
            [(200, 0, 0, 0)],
            ":warning: Bitte prüfen: Am 2025-01-01 gab es Meta-Spend von 200,00 €, aber keine "
            "einzige Bestellung. Möglich sind ein Ladefehler bei Shopify oder ein Problem im Shop, "
            "zum Beispiel beim Checkout. Es wurde kein ROAS-Alert gesendet.",
        ),
        (
            [],
            ":warning: Für gestern gibt es keine Zeile in daily_performance. "
            "Bitte die Pipeline prüfen.",
        ),
    ],
)
def test_data_quality_warnings_use_plain_text_payload(spark, days, text):
    message = get_alert_message(spark, *days)
    assert message.text == text
    assert json.loads(message.payload) == {"text": message.text}


def test_yesterday_metrics_deduplicates_report_rows(spark):
    report = make_report(spark, (200, 100, 1, 1))
    assert collect_sorted_rows(
        get_yesterday_metrics(report.union(report), make_morning_settings(2)),
        "report_date",
    ) == [(jan(1),)]


@pytest.mark.parametrize("day", [(500, 1400, 30, 12), (0, 300, 8, 3)])
def test_no_alert_is_queued_for_roas_above_threshold_or_zero_spend(
    spark, tmp_path, day
):
    outbox = Outbox(spark, str(tmp_path))
    decision = queue_daily_alert(
        make_report(spark, day), outbox, make_morning_settings(2)
    )
    assert collect_sorted_rows(decision, "action", "text", "payload") == [
        ("no_action", None, None)
    ]
    assert outbox.read().isEmpty()


def test_alert_job_reads_config_from_environment_and_is_idempotent(spark, tmp_path):
    ReportStore(spark, f"{tmp_path}/report").replace(
        make_report(spark, (100, 180, 2, 1))
    )
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    default_env = {"FCT_TABLE": f"{tmp_path}/report"}
    strict_env = default_env | {"ROAS_THRESHOLD": "2"}

    actions = [
        run_alert(spark, outbox, make_morning_settings(2), env).first().action
        for env in (default_env, strict_env, strict_env)
    ]

    assert actions == ["no_action", "roas_alert", "roas_alert"]
    assert outbox.read().count() == 1
    with pytest.raises(ValueError, match="FCT_TABLE"):
        run_alert(spark, outbox, make_morning_settings(2), {})


def test_backfill_appends_new_actions_and_preserves_existing_alerts(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    backfill_alerts(
        make_report(spark, (10, 10, 1, 1), (10, 0, 0, 0)),
        outbox,
        make_morning_settings(3),
        "first",
    )
    backfill_alerts(
        make_report(spark, (10, 12, 1, 1), (10, 5, 1, 1)),
        outbox,
        make_morning_settings(3),
        "second",
    )
    assert collect_sorted_rows(
        outbox.read(), "report_date", "action", "raised_by", "left(text, 18)"
    ) == [
        (jan(1), "roas_alert", "first", "ROAS-Warnung: 1,00"),
        (jan(2), "data_warning", "first", ":warning: Bitte pr"),
        (jan(2), "roas_alert", "second", "ROAS-Warnung: 0,50"),
    ]


def test_replay_matches_full_report_rebuild_for_each_run(spark):
    orders = raw_orders(
        spark,
        order(1, at=1, load_id=load(2)),
        order(2, customer=2, at=1, price=30.0, load_id=load(4)),
        order(1, customer=3, at=1, load_id=load(3)),
        order(3, at=2, price=99.0, load_id=load(3)),
        order(4, customer=2, at=2, load_id=load(3)),
    )
    insights = raw_insights(
        spark,
        make_insight(1),
        make_insight(2),
        make_insight(2, spend=20.0, load_id=load(3)),
    )
    settings_by_day = {day: make_morning_settings(day) for day in (1, 2, 3)}
    runs = [
        (day, run_settings.clock.replace(tzinfo=None), None)
        for day, run_settings in settings_by_day.items()
    ]

    replay = replay_runs(
        orders, insights, make_df(spark, runs, RUNS_SCHEMA), make_morning_settings(9)
    )

    def recompute_decision(settings):
        snapshots = filter_loaded_as_of(orders, settings.clock), filter_loaded_as_of(
            insights, settings.clock
        )
        decision = classify_yesterday(
            build_report_from_raw(*snapshots, settings), settings
        )
        return collect_sorted_rows(decision, "report_date", *ALERT_MEASURES, "action")[
            0
        ]

    rows = collect_sorted_rows(
        replay, "report_date", *ALERT_MEASURES, "action", "overturned"
    )
    assert [row[:-1] for row in rows] == [
        recompute_decision(settings) for settings in settings_by_day.values()
    ]
    assert [row[-1] for row in rows] == [False, True, False]
