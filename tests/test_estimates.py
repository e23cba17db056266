"""Test sketches and models against brute-force results, known values and held-out data."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from roaslake.estimates.carryover import fit_carryover
from roaslake.estimates.repeat_purchase import predict_repeat_purchases
from roaslake.estimates.resampling import compute_weekly_roas_intervals
from roaslake.estimates.segments import segment_customers
from roaslake.estimates.settlement import estimate_final_spend
from roaslake.estimates.spend_response import (
    recommend_budget,
    revenue_forecast,
    decompose_revenue,
)
from roaslake.operators.daily import daily_spend
from roaslake.operators.staging import stage_insights, stage_orders
from roaslake.queries import estimates
from roaslake.queries.dataset import load_history_models
from roaslake.queries.report_sql import STAGE_ORDERS
from tests.support import (
    assert_same_rows,
    make_insight,
    jan,
    load,
    make_morning_settings,
    order,
    raw_insights,
    raw_orders,
    make_report,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def load_staged_orders(tables) -> pd.DataFrame:
    return run_sql(STAGE_ORDERS, tables).to_pandas()


def to_sorted_pandas(df, *order_by) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(order_by), ignore_index=True)


def generate_daily_spend(num_days):
    """Generate a spend series with daily noise and a slow sinusoidal trend."""
    noise = np.random.default_rng(0).uniform(-200, 200, num_days)
    return (1000 + 600 * np.sin(np.arange(num_days) / 9) + noise).round(2)


def test_approx_active_customers_are_within_five_percent(spark, tables):
    customers_by_day = (
        load_staged_orders(tables)
        .dropna(subset="customer_id")
        .groupby("order_date")
        .customer_id.agg(set)
    )
    result = estimates.approx_active_customers(spark, tables).collect()
    assert len(result) == 365 * 3
    for day, window_days, estimate in result:
        end_day = (day - jan(0)).days
        window = map(jan, range(max(end_day - window_days + 1, 1), end_day + 1))
        exact = len(
            set().union(
                *(customers_by_day.get(order_date, ()) for order_date in window)
            )
        )
        assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_quantile_rank_error_is_within_half_a_percentile(spark, tables):
    orders = load_staged_orders(tables).dropna(subset=["order_date", "order_value_eur"])
    amounts_by_month = orders.groupby(
        orders.order_date.map(lambda day: day.replace(day=1))
    ).order_value_eur
    result = estimates.approx_order_value_quantiles(spark, tables).collect()
    assert len(result) == 5 * amounts_by_month.ngroups
    for month, percentile, count, value in result:
        amounts = amounts_by_month.get_group(month)
        assert count == len(amounts)
        assert (amounts < value).sum() <= count * (percentile + 0.5) / 100
        assert (amounts <= value).sum() >= count * (percentile - 0.5) / 100


def test_approx_frequent_keys_match_exact_counts(spark, tables):
    orders = load_staged_orders(tables)
    expected = [
        (kind, value, count, len(orders))
        for kind, column in (
            ("customer", "customer_id"),
            ("discount_code", "discount_code"),
        )
        for value, count in orders[column].value_counts().items()
        if count >= 0.004 * len(orders)
    ]
    assert expected and collect_sorted_rows(
        estimates.approx_frequent_keys(spark, tables)
    ) == sorted(expected)


def test_roas_intervals_match_order_level_poisson_bootstrap(spark, tables):
    orders = load_staged_orders(tables).dropna(subset=["order_date", "order_value_eur"])
    rng = np.random.default_rng(1)
    weeks = estimates.roas_resampling_interval(spark, tables).collect()
    assert len(weeks) == 53
    for week in weeks:
        days = [
            day
            for day in pd.date_range(week.week_start, periods=7).date
            if day.year == 2025
        ]
        amounts = orders.order_value_eur[orders.order_date.isin(days)]
        assert week.revenue_eur == amounts.sum()
        if not week.spend_eur:
            assert (week.roas, week.roas_low, week.roas_high) == (None, None, None)
            continue
        resampled = rng.poisson(size=(5000, len(amounts))) @ amounts.to_numpy(float)
        bounds = np.percentile(resampled / float(week.spend_eur), [2, 8, 92, 98])
        assert (
            bounds[0] <= week.roas_low <= bounds[1]
            and bounds[2] <= week.roas_high <= bounds[3]
        )


def test_roas_intervals_for_weeks_with_zero_or_one_order(spark):
    orders = stage_orders(raw_orders(spark, order(1, price=50.0), order(2, price=None)))
    spend = daily_spend(
        stage_insights(raw_insights(spark, make_insight(1), make_insight(6)))
    )
    weeks = compute_weekly_roas_intervals(
        orders, spend, make_morning_settings(8).period
    )
    assert collect_sorted_rows(weeks, "roas", "roas_low", "roas_high") == [
        (0, 0, 0),
        (5, 0, 15),
    ]


def test_carryover_recovers_known_decay(spark):
    spend = generate_daily_spend(120)
    adstock = pd.Series(spend).ewm(alpha=1 - 0.62, adjust=False).mean()
    rows = [
        (day_spend, 500 + 2 * effect, 1, 1) for day_spend, effect in zip(spend, adstock)
    ]

    fit = to_sorted_pandas(fit_carryover(make_report(spark, *rows)), "report_date")

    assert set(fit.decay) == {0.62}
    np.testing.assert_allclose(fit.carried_spend, adstock)
    np.testing.assert_allclose(
        fit.correlation, adstock.corr(fit.revenue_eur.astype(float))
    )


def test_fitted_decay_maximizes_correlation(spark, tables):
    fit = to_sorted_pandas(estimates.spend_carryover_fit(spark, tables), "report_date")
    spend = fit.meta_spend_eur.astype(float)
    revenue = fit.revenue_eur.astype(float)
    max_correlation = max(
        spend.ewm(alpha=1 - decay, adjust=False).mean().corr(revenue)
        for decay in np.linspace(0, 0.95, 777)
    )
    assert fit.correlation[0] == pytest.approx(max_correlation, abs=1e-5)


def test_constant_spend_has_no_carryover(spark):
    fit = fit_carryover(
        make_report(spark, *[(0.1, revenue, 1, 1) for revenue in range(9)])
    )
    assert set(collect_sorted_rows(fit, "decay", "correlation")) == {(0, None)}


@pytest.mark.parametrize(
    "spend",
    [generate_daily_spend(70), np.full(70, 99.9), np.tile([5.0, 0, 0, 7, 0, 0, 1], 10)],
    ids=["varied", "constant", "weekly"],
)
def test_response_model_matches_least_squares_fit(spark, spend):
    revenue = np.random.default_rng(2).uniform(0, 5000, 70).round(2)
    report = make_report(
        spark,
        *[
            (day_spend, day_revenue, 1, 1)
            for day_spend, day_revenue in zip(spend, revenue)
        ]
    )
    days = np.arange(6, 70)
    design_matrix = np.column_stack(
        [np.eye(7)[days % 7], days, *(spend[days - lag] for lag in range(7))]
    )
    weights, _, rank, _ = np.linalg.lstsq(design_matrix, revenue[6:])

    fit = to_sorted_pandas(decompose_revenue(report), "report_date")

    np.testing.assert_allclose(fit.fitted_revenue, design_matrix @ weights)
    np.testing.assert_allclose(
        fit.ad_revenue + fit.baseline_revenue, fit.fitted_revenue
    )
    if rank == design_matrix.shape[1]:
        np.testing.assert_allclose(fit.ad_revenue, design_matrix[:, 8:] @ weights[8:])


def test_forecast_beats_mean_baseline_without_target_leakage(spark, medium_tables):
    report = load_history_models(spark, medium_tables).daily_performance
    train_mean = float(
        report.where("month(report_date) < 12")
        .selectExpr("avg(revenue_eur)")
        .first()[0]
    )
    forecast = to_sorted_pandas(
        estimates.revenue_forecast(spark, medium_tables), "report_date"
    )
    actual = forecast.revenue_eur.astype(float)
    assert len(forecast) == 31
    assert (forecast.forecast_revenue - actual).abs().mean() <= 0.6 * (
        train_mean - actual
    ).abs().mean()

    masked_report = report.selectExpr(
        "report_date",
        "meta_spend_eur",
        "if(month(report_date) < 12, revenue_eur, 0) revenue_eur",
    )
    masked_forecast = to_sorted_pandas(
        revenue_forecast(masked_report, date(2025, 12, 1)), "report_date"
    )
    assert list(masked_forecast.forecast_revenue) == list(forecast.forecast_revenue)


def test_no_sales_yields_zero_forecast_and_no_budget_recommendation(spark):
    report = make_report(spark, *[(0, 0, 0, 0)] * 10)
    assert collect_sorted_rows(
        revenue_forecast(report, jan(10)), "forecast_revenue", "forecast_roas"
    ) == [(0, None)]
    assert recommend_budget(report, threshold=1.5).isEmpty()


def test_recommends_budget_where_known_response_curve_meets_threshold(spark):
    spend = generate_daily_spend(150)
    effect = np.sqrt(pd.Series(spend).rolling(7, min_periods=1).mean())
    report = make_report(
        spark, *[(s, 48 * e, 1, round(3 * e)) for s, e in zip(spend, effect)]
    )

    (recommended,) = (
        recommend_budget(report, threshold=1.5).where("recommended").collect()
    )

    assert (
        1023.9 <= recommended.daily_budget_eur <= 1024
        and recommended.expected_roas >= 1.5
    )
    assert recommended.expected_new_customers == pytest.approx(3 * 32, rel=0.03)
    for threshold in (0.1, 10):
        (out_of_range,) = (
            recommend_budget(report, threshold).where("recommended").collect()
        )
        assert float(out_of_range.daily_budget_eur) == pytest.approx(
            (48 / threshold) ** 2, rel=1e-3
        )
        assert (
            out_of_range.extrapolated
            and threshold <= out_of_range.expected_roas < 1.001 * threshold
        )


def test_recommends_no_budget_when_response_curve_never_meets_threshold(spark):
    spend = generate_daily_spend(150)
    effect = np.sqrt(pd.Series(spend).rolling(7, min_periods=1).mean())
    report = make_report(
        spark, *[(s, 48 * e - 100, 1, round(3 * e)) for s, e in zip(spend, effect)]
    )
    assert recommend_budget(report, threshold=10).where("recommended").isEmpty()


def test_final_spend_estimate_learns_twentyfold_restatement(spark):
    rows = [
        make_insight(1),
        make_insight(1, spend=200.0, load_id=load(9)),
        make_insight(3, load_id=load(4)),
    ]
    predictions = estimate_final_spend(raw_insights(spark, *rows), jan(3))
    assert collect_sorted_rows(predictions, "predicted_spend") == [(200,)]


def test_final_spend_estimate_beats_early_spend_baseline(spark, medium_tables):
    predictions = estimates.final_spend_estimate(spark, medium_tables)
    matured = predictions.where("spend_date <= '2025-12-03'")
    row_count, prediction_error, baseline_error = matured.selectExpr(
        "count(*)",
        "sum(abs(predicted_spend - final_spend_eur))",
        "double(sum(abs(early_spend_eur - final_spend_eur)))",
    ).first()
    assert row_count >= 500 and prediction_error <= 0.75 * baseline_error


def test_final_spend_estimate_trains_only_on_days_before_cutoff(spark):
    rows = [
        make_insight(3, campaign=2, spend=0.0, load_id=load(4)),
        make_insight(None),
        make_insight(3, None),
    ]
    for day, final_spend in ((1, 12.0), (3, 500.0)):
        rows += [
            make_insight(day, load_id=load(day + 1)),
            make_insight(day, spend=final_spend, load_id=load(9)),
        ]
    raw = raw_insights(spark, *rows)
    assert collect_sorted_rows(estimate_final_spend(raw, jan(3))) == [
        (jan(3), "1", 10, 500, 12)
    ]
    assert collect_sorted_rows(
        estimate_final_spend(raw, jan(1)), "predicted_spend"
    ) == [(10,), (10,)]


def test_repeat_purchase_model_meets_auc_and_calibration_targets(spark, medium_tables):
    predictions = estimates.repeat_purchase_model(spark, medium_tables)
    matured = to_sorted_pandas(
        predictions.where("first_order_date <= '2025-10-02'"), "customer_id"
    )
    num_positives = matured.repeated.sum()
    num_negatives = (~matured.repeated).sum()
    rank_sum = matured.repeat_probability.rank()[matured.repeated].sum()
    area_under_roc = (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )
    assert area_under_roc >= 0.65
    assert matured.repeat_probability.mean() == pytest.approx(
        matured.repeated.mean(), abs=0.04
    )


def test_repeat_purchase_requires_order_one_to_ninety_days_after_first(spark):
    second_order_days = {1: 1, 2: 2, 3: 91, 4: 92, 5: None}
    rows = [order(customer, customer, price=None) for customer in second_order_days]
    rows += [
        order(-customer, customer, at=day, price=-5.0)
        for customer, day in second_order_days.items()
    ]
    untrained = predict_repeat_purchases(stage_orders(raw_orders(spark, *rows)), jan(1))
    assert collect_sorted_rows(
        untrained, "customer_id", "repeated", "repeat_probability"
    ) == [(str(customer), customer in (2, 3), 0.5) for customer in second_order_days]


def test_segments_are_compact_converged_and_deterministic(spark, medium_tables):
    result = estimates.customer_segments(spark, medium_tables)
    customers = to_sorted_pandas(result, "customer_id")
    features = customers[["recency_days", "orders", "revenue_eur"]].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert distances[customers.index, customers.segment].sum() <= 0.3 * points.size
    repartitioned = load_history_models(spark, medium_tables).stage_orders.repartition(
        3
    )
    assert_same_rows(segment_customers(repartitioned, date(2026, 1, 1)), result)


def test_all_segments_are_populated_for_near_identical_customers(spark):
    prices = [base + cents / 100 for base in (100, 5000) for cents in range(300)]
    raw = raw_orders(
        spark, *(order(n, n, price=price) for n, price in enumerate(prices))
    )
    segments = segment_customers(stage_orders(raw), today=jan(9))
    assert collect_sorted_rows(segments.select("segment").distinct()) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert_same_rows(
        segment_customers(stage_orders(raw).repartition(3), jan(9)), segments
    )


@pytest.mark.parametrize("customers", [0, 3])
def test_identical_customers_share_a_segment(spark, customers):
    orders = stage_orders(
        raw_orders(spark, *(order(n, n, price=-1.0) for n in range(customers)))
    )
    segments = segment_customers(orders, today=jan(0))
    assert (
        collect_sorted_rows(segments.drop("customer_id"))
        == [(-1, 1, Decimal(-1), 0)] * customers
    )
