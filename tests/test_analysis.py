"""Test the analysis queries against hand-calculated results for a small synthetic dataset.

day     spend   revenue   orders   new customers   action
1 Jan   40      80        2        1               none
2 Jan   40      30        2        1               ROAS alert
4 Jan   20      0         0        0               data warning
5 Jan   20      0         0        0               data warning
1 Feb   0       60        1        0               none
"""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from roaslake.analysis.campaigns import detect_campaign_spend_spikes
from roaslake.analysis.incidents import decompose_roas_drops
from roaslake.analysis.pacing import compute_budget_pacing, evaluate_overrun_warnings
from roaslake.operators.report import build_report_from_raw
from roaslake.operators.staging import stage_insights
from roaslake.queries import alerts, analysis, quality, report, steps
from roaslake.sources.raw import ADS, BUDGETS, CHARGES, REFUNDS, SHOP
from roaslake.streaming.jobs import RUNS_SCHEMA
from tests.support import (
    LOG_SCHEMA,
    make_df,
    make_insight,
    jan,
    load,
    make_load_log_entries,
    make_morning_settings,
    order,
    raw_insights,
    raw_orders,
    collect_sorted_rows,
)

ORDERS = [
    order(1, customer=1, at=-1, price=20.0, load_id=load(0)),
    order(2, customer=1, at=1, price=30.0),
    order(3, customer=2, at=1, price=40.0, code=" WIN "),
    order(3, customer=2, at=1, price=50.0, code=" WIN ", load_id=load(4)),
    order(4, customer=None, at="2025-01-01 23:30", price=10.0, load_id=load(3)),
    order(5, customer=3, at=2, price=20.0, load_id=load(6)),
    order(6, customer=2, at=32, price=60.0, code="WIN", load_id=load(33)),
]
INSIGHTS = [
    make_insight(-5, campaign=2, spend=25.0, load_id=load(-4)),
    make_insight(1, campaign=1, spend=30.0),
    make_insight(1, campaign=1, spend=40.0, load_id=load(4)),
    make_insight(2, campaign=1, spend=10.0, load_id=load(3)),
    make_insight(2, campaign=2, spend=30.0, load_id=load(3)),
    make_insight(4, campaign=1, spend=20.0, load_id=load(5)),
    make_insight(5, campaign=2, spend=20.0, load_id=load(6)),
]
REFUND_VERSIONS = [
    (1, 2, 9.0, None, load(8)),
    (1, 5, 50.0, datetime(2025, 1, 7, 23), load(9)),
]
PLANS = [(jan(1), 1, 999.0, load(0)), (jan(20), 1, 155.0, load(1))]
LOAD_LOG = [
    *make_load_log_entries("shop", 0, 2, 3, 6, 7, 33),
    *make_load_log_entries("ads", -4, 2, 3, 4, 5, 6),
]
TABLES = {
    "raw_orders": (ORDERS, SHOP.schema),
    "raw_insights": (INSIGHTS, ADS.schema),
    "incoming_orders": ([], SHOP.schema),
    "incoming_insights": ([], ADS.schema),
    "load_log": (LOAD_LOG, LOG_SCHEMA),
    "scheduled_runs": ([(1, datetime(2025, 1, 5, 5, 30), None)], RUNS_SCHEMA),
    "order_charges": ([(3, 9.0, 9.0, load(2)), (3, 8.0, 2.0, load(4))], CHARGES.schema),
    "order_refunds": (REFUND_VERSIONS, REFUNDS.schema),
    "ad_budgets": (PLANS, BUDGETS.schema),
}

# Maps each query to a filter condition followed by the expected rows.
CASES = {
    analysis.trailing_windows: (
        "report_date = '2025-01-08' AND window_days < 28",
        (jan(8), 7, 7, 80, 30, 1, 0.375, 80),
        (jan(8), 14, 8, 120, 110, 2, Decimal("0.916666667"), 60),
    ),
    analysis.period_performance: (
        "grain = 'year' OR period_start < '2025-01-01'",
        ("week", jan(-1), 5, 120, 110, 4, 2, 3, Decimal("0.916666667"), 60),
        ("year", jan(1), 365, 120, 170, 5, 2, 3, Decimal("1.416666667"), 60),
    ),
    analysis.spend_restatements: ("true", (jan(1), "1", 30, 40, 10, 2, 3)),
    analysis.spend_maturity: (
        "age_days IN (0, 2, 3)",
        (0, 0, 145, 145, 6, 0),
        (2, 135, 145, 10, 1, 135 / 145),
        (3, 145, 145, 0, 0, 1),
    ),
    analysis.late_orders: (
        "month(order_date) = 1",
        (jan(1), 2, 0, 0, 1),
        (jan(2), 2, 1, 20, 4),
    ),
    analysis.order_corrections: ("true", (jan(1), 1, 40, 50, 10)),
    analysis.timezone_impact: (
        "report_date <= '2025-01-02'",
        (jan(1), 40, 80, 2, 90, 2.25, 0, False),
        (jan(2), 40, 30, 0.75, 20, 0.5, 1, False),
    ),
    analysis.short_history_impact: (
        "false_new_customers > 0",
        (jan(1), 1, 40, 2, 1, 20),
    ),
    analysis.revenue_by_customer_type: (
        "report_date = '2025-01-01'",
        (jan(1), "guest", 0, 0, 0),
        (jan(1), "new", 1, 50, 1.25),
        (jan(1), "returning", 1, 30, 0.75),
    ),
    analysis.roas_without_discounts: (
        "report_date <= '2025-01-02'",
        (jan(1), 40, 30, 0, 0.75, None, 0.75, None),
        (jan(2), 40, 30, 1, 0.75, 40, 0.75, 80),
    ),
    analysis.discount_code_performance: (
        "true",
        ("WIN", 2, 110, 1, 1, jan(1), jan(32)),
    ),
    analysis.customer_lifetime: (
        "true",
        ("1", jan(-1), jan(1), 2, 50, 50, 2, None),
        ("2", jan(1), jan(32), 2, 110, 110, 31, 40),
        ("3", jan(2), jan(2), 1, 20, 20, None, 40),
    ),
    analysis.cohort_payback: (
        "active_customers > 0",
        (jan(1), 0, 2, 120, 2, 70, 70, 1, Decimal("0.583333333")),
        (jan(1), 1, 2, 120, 1, 60, 130, 0.5, Decimal("1.083333333")),
    ),
    analysis.campaign_efficiency: (
        "campaign_id = '1'",
        (jan(1), "1", 70, 300, 15, 3, 0.05, 70 / 15, 70_000 / 300, 70 / 120),
    ),
    analysis.campaign_trailing_spend: (
        "campaign_id = '1' AND spend_date >= '2025-01-03'",
        ("1", jan(3), False, 0, 0, 50, 10, 5),
        ("1", jan(4), True, 20, 5, 70, 15, Decimal("4.666666667")),
    ),
    analysis.net_roas: (
        "report_date <= '2025-01-02'",
        (jan(1), 40, 80, 8, 2, 0, 70, 1, 1.75, 1.75),
        (jan(2), 40, 30, 0, 0, 50, -20, 2, -0.5, 0.625),
    ),
    analysis.budget_pacing: (
        "report_date IN ('2025-01-02', '2025-02-01')",
        (jan(2), "campaign", "1", 155, 50, 10, 5, 775, 620),
        (jan(2), "campaign", "2", None, 30, None, None, 465, None),
        (jan(2), "total", None, 155, 80, 10, 8, 1240, 1085),
        (jan(32), "total", None, None, 0, None, None, 0, None),
    ),
    analysis.refund_maturity: ("age_days IN (5, 6)", (5, 0, 50, 0), (6, 50, 50, 1)),
    analysis.budget_overrun_warnings: (
        "true",
        (jan(1), "1", 155, 70, jan(7), "false_alarm"),
    ),
    alerts.alert_streaks: (
        "true",
        (jan(2), jan(2), "roas_alert", 1, 40, 30, 0.75),
        (jan(4), jan(5), "data_warning", 2, 40, 0, 0),
    ),
    alerts.threshold_sweep: (
        "if(basis = 'daily', threshold IN (2, 2.25), threshold = 1.25)",
        ("7d", 1.25, 6, 2, 357, 0),  # 6 to 11 January
        ("daily", 2, 1, 2, 362, 40),
        ("daily", 2.25, 2, 2, 361, 80),
    ),
    alerts.alert_day_top_campaigns: (
        "true",
        (jan(2), 1, "1", 10, 0, 10),
        (jan(2), 2, "2", 30, 25, 5),
    ),
    alerts.roas_drop_causes: ("true", (jan(2), 0.75, 2, 2, 1, 0.5, 0.375, "basket")),
    quality.load_audit: (
        "state != 'complete'",
        ("shop", load(4), "unlogged", 1, 1, jan(1), jan(1), None),
        ("shop", load(7), "empty", 0, 0, None, None, datetime(2025, 1, 7, 4, 10)),
    ),
    quality.freshness_history: (
        "source = 'shop'",
        (
            1,
            "shop",
            datetime(2025, 1, 4, 4),
            91_800,
            "pass",
            datetime(2025, 1, 3, 4, 10),
            "error",
        ),
    ),
    report.report_from_completed_loads: (
        "report_date = '2025-01-01'",
        (jan(1), 40, 70, 2, 1, 1.75, 40, 1.75, 40, 5, 100, 1, 0),
    ),
}


@pytest.fixture(scope="module")
def tiny_shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for name, (rows, schema) in TABLES.items():
        make_df(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_calculated_results(spark, tiny_shop, query):
    condition, *expected = CASES[query]
    assert collect_sorted_rows(query(spark, tiny_shop).filter(condition)) == expected


def test_lag_correlation_pairs_spend_with_later_revenue(spark, tiny_shop):
    spend, revenue = np.zeros(365), np.zeros(365)
    spend[[0, 1, 3, 4]], revenue[[0, 1, 31]] = (40, 40, 20, 20), (80, 30, 60)
    actual = analysis.spend_revenue_lag_correlation(spark, tiny_shop).filter(
        "lag_days = 2"
    )
    correlation = np.corrcoef(spend[:-2], revenue[2:])[0, 1]
    assert collect_sorted_rows(actual) == [(2, 363, pytest.approx(correlation), None)]


def test_spike_requires_seven_prior_days_and_spend_above_three_times_median(spark):
    spend = [10.0, 10.0, 10.0, 10.0, 10.0, 10.0, 99.0, 30.0, 30.01]
    raw = raw_insights(
        spark, *(make_insight(day, spend=amount) for day, amount in enumerate(spend, 1))
    )
    spikes = detect_campaign_spend_spikes(stage_insights(raw))
    assert collect_sorted_rows(spikes) == [("1", jan(9), Decimal("30.01"), 8, 10)]


def test_budget_overrun_is_predicted_unless_on_last_day_of_month(spark):
    spend = {1: (10, 110.01), 2: (31, 110.01), 3: (31, 110.0)}
    insights = raw_insights(
        spark, *(make_insight(day, n, amount) for n, (day, amount) in spend.items())
    )
    budgets = make_df(
        spark, [(jan(1), n, 100.0, load(1)) for n in spend], BUDGETS.schema
    )

    def collect_warnings_through(day):
        pacing = compute_budget_pacing(
            stage_insights(insights), budgets, make_morning_settings(day + 1).period
        )
        return collect_sorted_rows(
            evaluate_overrun_warnings(pacing), "campaign_id", "warned_on", "outcome"
        )

    assert collect_warnings_through(31) == [
        ("1", jan(10), "foreseen"),
        ("2", None, "missed"),
    ]
    assert collect_warnings_through(30) == []


def test_low_roas_has_no_attributed_cause_when_all_factors_improve(spark):
    orders = [
        order(0, at=1, price=1.0),
        *(order(n, at=2, price=2.0) for n in range(1, 6)),
    ]
    insights = [make_insight(1), make_insight(2, impressions=200, clicks=20)]
    daily_report = build_report_from_raw(
        raw_orders(spark, *orders),
        raw_insights(spark, *insights),
        make_morning_settings(3),
    )
    assert collect_sorted_rows(decompose_roas_drops(daily_report, 1.5))[1][3:] == (
        2,
        2,
        1.25,
        2,
        None,
    )


def test_ordered_report_is_sorted_by_date(spark, tiny_shop):
    dates = [
        row.report_date for row in steps.ordered_report(spark, tiny_shop).collect()
    ]
    assert dates == [jan(day) for day in range(1, 366)]
