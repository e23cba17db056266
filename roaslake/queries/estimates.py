"""Queries using sketches and statistical models. Results are approximate, within a tolerance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roaslake.analysis import distributions
from roaslake.estimates import segments, spend_response
from roaslake.estimates.carryover import fit_carryover
from roaslake.estimates.repeat_purchase import predict_repeat_purchases
from roaslake.estimates.resampling import compute_weekly_roas_intervals
from roaslake.estimates.settlement import estimate_final_spend
from roaslake.queries.dataset import NEW_YEAR_SETTINGS, load_history_models


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per day and over trailing 7- and 28-day windows."""
    models = load_history_models(spark, data_dir)
    return distributions.active_customers(models.stage_orders, models.period)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly order value percentiles."""
    return distributions.estimate_order_value_percentiles(
        load_history_models(spark, data_dir).stage_orders
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts and discount codes, such as marketplaces and leaked codes."""
    return distributions.find_frequent_keys(
        load_history_models(spark, data_dir).stage_orders
    )


def roas_resampling_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 90% confidence interval for weekly ROAS to distinguish real drops from noise."""
    models = load_history_models(spark, data_dir)
    return compute_weekly_roas_intervals(
        models.stage_orders, models.daily_spend, models.period
    )


def spend_carryover_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ROAS on carryover-adjusted spend (adstock), using the best-fit decay rate."""
    return fit_carryover(load_history_models(spark, data_dir).daily_performance)


def revenue_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily revenue into a baseline and the part associated with the past week's spend."""
    return spend_response.decompose_revenue(
        load_history_models(spark, data_dir).daily_performance
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December's daily revenue and ROAS from its spend, training on earlier months."""
    report = load_history_models(spark, data_dir).daily_performance
    return spend_response.revenue_forecast(report, first_forecast_day=date(2025, 12, 1))


def budget_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate daily budgets and flag the one maximizing new customers at acceptable ROAS."""
    report = load_history_models(spark, data_dir).daily_performance
    return spend_response.recommend_budget(report, NEW_YEAR_SETTINGS.threshold)


def final_spend_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict final spend per campaign day since October from the value reported next morning."""
    raw_insights = load_history_models(spark, data_dir).raw_insights
    return estimate_final_spend(raw_insights, first_scored_day=date(2025, 10, 1))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 90-day repeat purchase probability for each customer acquired since July."""
    orders = load_history_models(spark, data_dir).stage_orders
    return predict_repeat_purchases(orders, first_scored_day=date(2025, 7, 1))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, order count and revenue (RFM)."""
    orders = load_history_models(spark, data_dir).stage_orders
    return segments.segment_customers(orders, today=NEW_YEAR_SETTINGS.clock.date())
