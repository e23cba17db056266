"""Analytical queries on reporting periods, late-arriving data, customers and campaigns."""

from pyspark.sql import DataFrame, SparkSession

from roaslake.analysis import (
    campaigns,
    customer_value,
    lateness,
    net_revenue,
    pacing,
    periods,
    sensitivity,
)
from roaslake.operators.staging import build_order_version_history
from roaslake.queries.dataset import load_history_models, table_path
from roaslake.sources.raw import BUDGETS, CHARGES, REFUNDS, read_source


def trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, ROAS and CAC over trailing 7-, 14- and 28-day windows."""
    return periods.compute_trailing_metrics(
        load_history_models(spark, data_dir).daily_performance
    )


def period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report by week, month, quarter and year, with exact distinct customer counts."""
    models = load_history_models(spark, data_dir)
    return periods.compute_period_performance(
        models.stage_orders, models.daily_spend, models.period
    )


def spend_revenue_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate ad spend with subsequent revenue and new customers, by lag in days."""
    return periods.compute_lag_correlation(
        load_history_models(spark, data_dir).daily_performance
    )


def spend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign days whose spend was restated after it was first reported."""
    return lateness.find_spend_restatements(
        load_history_models(spark, data_dir).raw_insights
    )


def spend_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported spend with its final value at each age up to 28 days."""
    return lateness.compute_spend_maturity(
        load_history_models(spark, data_dir).raw_insights
    )


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily orders and revenue that arrived too late for the next morning's report."""
    return lateness.late_orders(load_history_models(spark, data_dir).raw_orders)


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily revenue changes from orders corrected after their first load."""
    return lateness.summarize_order_corrections(
        build_order_version_history(load_history_models(spark, data_dir).raw_orders)
    )


def timezone_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how daily revenue and ROAS would change if order dates were in UTC."""
    models = load_history_models(spark, data_dir)
    return sensitivity.compute_timezone_impact(
        models.stage_orders,
        models.daily_spend,
        models.period,
        models.settings.threshold,
    )


def short_history_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how excluding orders before 2025 would bias new customer counts and CAC."""
    models = load_history_models(spark, data_dir)
    return sensitivity.compute_short_history_impact(
        models.stage_orders, models.daily_spend, models.period
    )


def roas_without_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conservative ROAS and CAC by excluding orders with a discount code."""
    models = load_history_models(spark, data_dir)
    return sensitivity.compute_roas_without_discounts(
        models.stage_orders, models.daily_spend, models.period
    )


def revenue_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily revenue and ROAS by customer type: new, returning and guest."""
    models = load_history_models(spark, data_dir)
    return customer_value.compute_revenue_by_customer_type(
        models.stage_orders, models.daily_spend, models.period
    )


def discount_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and new customers by discount code."""
    return customer_value.compute_discount_code_performance(
        load_history_models(spark, data_dir).stage_orders
    )


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime value to date, days to repeat purchase and CAC."""
    models = load_history_models(spark, data_dir)
    return customer_value.compute_customer_lifetime_value(
        models.stage_orders, models.daily_performance
    )


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and ad spend payback for each monthly acquisition cohort."""
    models = load_history_models(spark, data_dir)
    return customer_value.compute_cohort_payback(
        models.stage_orders, models.daily_spend, models.period
    )


def campaign_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly CTR, CPC, CPM and share of spend for each campaign."""
    return campaigns.compute_campaign_efficiency(
        load_history_models(spark, data_dir).stage_insights
    )


def campaign_trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per campaign with trailing 7-day spend, clicks and CPC."""
    return campaigns.compute_campaign_trailing_spend(
        load_history_models(spark, data_dir).stage_insights
    )


def campaign_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a campaign's spend exceeds three times its trailing median."""
    return campaigns.detect_campaign_spend_spikes(
        load_history_models(spark, data_dir).stage_insights
    )


def net_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and 7-day ROAS on revenue net of refunds, VAT and shipping."""
    models = load_history_models(spark, data_dir)
    return net_revenue.net_roas(
        models.raw_orders,
        read_source(spark, CHARGES, table_path(data_dir, "order_charges")),
        read_source(spark, REFUNDS, table_path(data_dir, "order_refunds")),
        models.daily_spend,
        models.settings,
    )


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-to-date spend with the planned budget, in total and per campaign."""
    models = load_history_models(spark, data_dir)
    budgets = read_source(spark, BUDGETS, table_path(data_dir, "ad_budgets"))
    return pacing.compute_budget_pacing(models.stage_insights, budgets, models.period)


def refund_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of refunds by order age, showing when net ROAS stabilizes."""
    models = load_history_models(spark, data_dir)
    refunds = read_source(spark, REFUNDS, table_path(data_dir, "order_refunds"))
    return net_revenue.compute_refund_maturity(
        models.raw_orders, refunds, models.settings
    )


def budget_overrun_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List campaign months with an actual or projected overrun, and the first warning date."""
    return pacing.evaluate_overrun_warnings(budget_pacing(spark, data_dir))
