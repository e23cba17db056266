from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from roaslake.operators.anomalies import (
    detect_duplicate_checkouts,
    detect_undersized_loads,
)
from roaslake.operators.checks import (
    ModelChecks,
    RowCheck,
    UniqueCheck,
    at_least,
    not_null,
)
from roaslake.operators.freshness import source_freshness
from roaslake.operators.gaps import find_checkout_gaps, find_missing_spend_days
from roaslake.operators.reconcile import RECONCILED_MEASURES, reconcile
from roaslake.operators.staging import stage_insights, stage_orders
from roaslake.settings import Settings
from roaslake.sources.raw import ADS, SHOP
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
    make_report,
    collect_sorted_rows,
)

CHECKS = ModelChecks(
    "sample",
    UniqueCheck(("key",)),
    (
        not_null("key"),
        at_least("amount", 0),
        RowCheck("large", "amount > 4", severity="warn"),
    ),
)


@pytest.fixture
def sample(spark):
    rows = [("a", -0.01), ("a", 0.0), ("a", 5.0), (None, None), (None, None)]
    return make_df(spark, rows, "key string, amount double")


def test_nulls_count_as_duplicates_only_in_composite_keys(sample):
    assert collect_sorted_rows(UniqueCheck(("key",)).violations(sample)) == [("a", 3)]
    assert collect_sorted_rows(UniqueCheck(("key", "amount")).violations(sample)) == [
        (None, None, 2)
    ]


def test_model_checks_report_failure_counts_for_all_checks(sample):
    assert collect_sorted_rows(
        CHECKS.run(sample), "check_name", "failures", "status", "row_count"
    ) == [
        ("amount_min_0", 1, "error", 5),
        ("key_not_null", 2, "error", 5),
        ("key_unique", 1, "error", 5),
        ("large", 1, "warn", 5),
    ]


def test_empty_model_passes_all_checks(sample):
    assert (
        collect_sorted_rows(CHECKS.run(sample.limit(0)), "failures", "status")
        == [(0, "pass")] * 4
    )


@pytest.mark.parametrize(
    ("hours", "seconds", "status"),
    [
        (-1, 0, "pass"),
        (26, 0, "pass"),
        (26, 1, "warn"),
        (48, 0, "warn"),
        (48, 1, "error"),
    ],
)
def test_freshness_thresholds(spark, hours, seconds, status):
    age = timedelta(hours=hours, seconds=seconds)
    orders = raw_orders(
        spark, order(1, load_id=load(2)), order(2, load_id="999999999.9")
    )
    settings = Settings(clock=datetime(2025, 1, 2, 4) + age)
    assert collect_sorted_rows(
        source_freshness({SHOP: orders, ADS: raw_insights(spark)}, settings)
    ) == [
        ("ads", None, None, None, "error"),
        ("shop", datetime(2025, 1, 2, 4), None, age.total_seconds(), status),
    ]


def test_checkout_gap_requires_three_full_hours_regardless_of_start_time(spark):
    times = [
        "01 00:00",
        "01 02:59:59.999",
        "01 05:59:59.998",
        "01 08:59:59.998",
        "03 23:00",
    ]
    raw = raw_orders(
        spark, *(order(n, at=f"2025-01-{time}") for n, time in enumerate(times))
    )
    gaps = find_checkout_gaps(stage_orders(raw))
    assert collect_sorted_rows(gaps, "gap_seconds", "empty_days") == [
        (3 * 3600, 0),
        (62 * 3600, 2),
    ]


def test_missing_spend_days_distinguish_missing_data_from_zero_spend(spark):
    spend_by_day = {-3: 5.0, 2: None, 3: 5.0, 4: 0.0}
    insights = raw_insights(
        spark, *(make_insight(day, spend=s) for day, s in spend_by_day.items())
    )
    missing_days = find_missing_spend_days(
        stage_orders(raw_orders(spark)),
        stage_insights(insights),
        make_morning_settings(5).period,
    )
    assert collect_sorted_rows(
        missing_days, "report_date", "reason", "last_spend_date"
    ) == [
        (jan(1), "no_rows", jan(-3)),
        (jan(2), "null_spend", jan(-3)),
        (jan(4), "zero_spend", jan(3)),
    ]


def test_reconcile_rounds_half_to_even_and_ignores_extra_days(spark):
    expected = make_report(spark, (1000, 1000, 1, 0), (1000, 1000.1, 1, 0))
    actual = make_report(
        spark, (1000, 1000.05, 1, 0), (1000, 1000.15, 1, 0), (1, 1, 1, 1)
    )
    assert collect_sorted_rows(
        reconcile(expected, actual, ["blended_roas", "blended_cac_eur"])
    ) == [(jan(2), "blended_roas", Decimal("1.0001"), Decimal("1.0002"))]


def test_reconcile_flags_all_measures_of_missing_day_including_nulls(spark):
    expected = make_report(spark, (1, 1, 1, 1), (0, 0, 0, 0))
    differences = reconcile(expected, expected.filter("day(report_date) = 1"))
    assert collect_sorted_rows(differences, "report_date", "column_name") == [
        (jan(2), measure) for measure in sorted(RECONCILED_MEASURES)
    ]


def test_duplicate_checkout_requires_same_customer_and_amount_within_ten_minutes(spark):
    times = ["22:51", "22:59", "23:08", "23:18"]
    rows = [order(n, at=f"2025-01-01 {time}") for n, time in enumerate(times)]
    rows += [
        order(10, price=11.0, at="2025-01-01 22:52"),
        order(11, 2, at="2025-01-01 22:52"),
    ]
    rows += [order(12, customer=None), order(13, customer=None), order(14, at=None)]
    rows += [order(100 + n, customer=99, price=float(1 + n % 39)) for n in range(40)]
    duplicates = detect_duplicate_checkouts(stage_orders(raw_orders(spark, *rows)))
    assert collect_sorted_rows(duplicates) == [
        (jan(1), 1, 10, 1, 1),
        (jan(2), 1, 10, 0, 0),
    ]


def test_detects_undersized_loads_when_empty_redelivered_or_supplemental(spark):
    afternoon_load_id = f"{float(load(2)) + 36_000}"
    sizes = {load(1): 10, load(2): 10, afternoon_load_id: 1, load(3): 5, load(4): 4}
    rows = [
        order(n, load_id=load_id)
        for load_id, size in sizes.items()
        for n in range(size)
    ]
    load_log = make_df(spark, make_load_log_entries("shop", 1, 2, 3, 4, 5), LOG_SCHEMA)
    undersized = detect_undersized_loads(
        {SHOP: raw_orders(spark, *rows, *rows[-4:])}, load_log
    )
    assert collect_sorted_rows(
        undersized, "load_id", "key_count", "usual_keys", "adds_to_main_load"
    ) == [
        (afternoon_load_id, 1, 10, True),
        (load(4), 4, 10, False),
        (load(5), 0, 7.5, False),
    ]
