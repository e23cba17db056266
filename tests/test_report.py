from decimal import Decimal

from roaslake.operators.alerts import classify_report
from roaslake.operators.report import build_report_from_raw
from roaslake.operators.staging import stage_insights, stage_orders
from roaslake.plans.quarantine import QUARANTINED_ROWS_SCHEMA, publish_with_quarantine
from roaslake.sources.raw import ADS, SHOP
from roaslake.sources.report_store import REPORT_COLUMNS
from roaslake.sources.tables import SnapshotTable
from tests.support import (
    make_df,
    make_insight,
    jan,
    load,
    make_morning_settings,
    order,
    raw_insights,
    raw_orders,
    collect_sorted_rows,
)


def report(spark, orders=(), insights=(), today=5):
    raw_dfs = raw_orders(spark, *orders), raw_insights(spark, *insights)
    return build_report_from_raw(*raw_dfs, make_morning_settings(today))


def test_four_day_report_matches_manually_calculated_values(spark):
    """Cover a reload, two first-day orders, an order after midnight, a guest and restated spend."""
    orders = [
        order("o1", "c1", at=1, price=50.0),
        order("o1", "c1", at=1, price=50.0, load_id=load(3)),
        order("o2", "c1", at=1, price=30.0),
        order("o3", "c2", at="2025-01-01 23:30", price=40.0, code="INFLU10"),
        order("o4", "c1", at=3, price=20.0),
        order("o5", None, at=3, price=25.0, code=""),
    ]
    insights = [
        make_insight(1, "k1", spend=40.0, impressions=1000, clicks=20),
        make_insight(1, "k1", spend=45.0, impressions=1100, clicks=22, load_id=load(3)),
        make_insight(2, "k1", spend=30.0, impressions=800, clicks=15),
        make_insight(4, "k1", spend=20.0, impressions=500, clicks=10),
    ]
    report_df = build_report_from_raw(
        make_df(spark, orders, SHOP.schema.replace("_id bigint", "_id string")),
        make_df(spark, insights, ADS.schema.replace("_id bigint", "_id string")),
        make_morning_settings(5),
    )

    assert dict(report_df.dtypes) == REPORT_COLUMNS
    assert [
        tuple(
            float(round(value, 4)) if isinstance(value, Decimal) else value
            for value in row
        )
        for row in collect_sorted_rows(report_df)
    ] == [
        (jan(1), 45, 80, 2, 1, 1.7778, 45, 1.7778, 45, 22, 1100, 0, 0),
        (jan(2), 30, 40, 1, 1, 1.3333, 30, 1.6, 37.5, 15, 800, 1, 0),
        (jan(3), 0, 45, 2, 0, None, None, 2.2, 37.5, 0, 0, 0, 1),
        (jan(4), 20, 0, 0, 0, 0, None, 1.7368, 47.5, 10, 500, 0, 0),
    ]
    daily_actions = collect_sorted_rows(
        classify_report(report_df, 1.5), "report_date", "action"
    )
    assert [action for _, action in daily_actions] == [
        "no_action",
        "roas_alert",
        "no_action",
        "data_warning",
    ]


def test_empty_sources_produce_zero_filled_days(spark):
    assert collect_sorted_rows(report(spark, today=3)) == [
        (jan(day), 0, 0, 0, 0, None, None, None, None, 0, 0, 0, 0) for day in (1, 2)
    ]


def test_report_is_empty_until_first_day_closes(spark):
    assert report(spark, [order(1)], today=1).isEmpty()


def test_rolling_window_spans_seven_days_and_excludes_dates_before_report_start(spark):
    days = range(0, 9)
    orders = [order(day, at=day, price=7.0 * day) for day in days]
    report_df = report(
        spark, orders, [make_insight(day, spend=1.0) for day in days], today=9
    )
    roas_7d_by_day = dict(
        collect_sorted_rows(report_df, "day(report_date)", "blended_roas_7d")
    )
    assert (roas_7d_by_day[1], roas_7d_by_day[7], roas_7d_by_day[8]) == (7, 28, 35)


def test_customer_acquired_before_report_start_is_not_counted_as_new(spark):
    report_df = report(
        spark, [order(1, at=-400), order(2, at=1), order(3, customer=2, at=1)], today=2
    )
    assert collect_sorted_rows(report_df, "orders", "new_customers") == [(2, 1)]


def test_corrected_order_counts_only_on_updated_date(spark):
    report_df = report(
        spark, [order(1, at=1), order(1, at=2, load_id=load(3))], today=3
    )
    assert collect_sorted_rows(report_df, "report_date", "orders", "new_customers") == [
        (jan(1), 0, 0),
        (jan(2), 1, 1),
    ]


def test_invalid_rows_are_quarantined_without_fallback_to_older_versions(
    spark, tmp_path
):
    orders = [
        order(1, at=1, price=5.0),
        order(1, at=1, price=-5.0, load_id=load(3)),
        order(2, at=2),
        order(None, at=2, price=None),
    ]
    insights = [make_insight(1, spend=-1.0), make_insight(2, spend=None)]
    report_df = publish_with_quarantine(
        stage_orders(raw_orders(spark, *orders)),
        stage_insights(raw_insights(spark, *insights)),
        make_morning_settings(3).period,
        f"{tmp_path}/report",
        f"{tmp_path}/rows",
    )

    count_cols = (
        "orders",
        "new_customers",
        "quarantined_orders",
        "quarantined_insights",
    )
    assert collect_sorted_rows(report_df, "report_date", *count_cols) == [
        (jan(1), 0, 0, 1, 1),
        (jan(2), 1, 1, 1, 0),
    ]
    quarantined_df = SnapshotTable(
        spark, f"{tmp_path}/rows", QUARANTINED_ROWS_SCHEMA
    ).read()
    assert collect_sorted_rows(
        quarantined_df, "failed_checks", "get_json_object(record, '$.order_id')"
    ) == [
        (["order_id_not_null", "order_value_eur_not_null"], None),
        (["order_value_eur_min_0"], "1"),
        (["spend_eur_min_0"], None),
    ]
