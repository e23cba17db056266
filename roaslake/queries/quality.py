"""Queries for data quality checks, source freshness and load audits."""

from pyspark.sql import DataFrame, SparkSession

from roaslake.operators import anomalies, checks, freshness, gaps, loads
from roaslake.operators.reconcile import reconcile
from roaslake.operators.staging import stage_insights, stage_orders
from roaslake.plans.build import check_models
from roaslake.queries.dataset import (
    load_history_models,
    load_models_with_incoming,
    table,
)
from roaslake.sources.raw import ADS, SHOP

_DUPLICATE_COUNT_COLUMNS = ("n_records", "n_loads", "conflicting_loads")


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and status of each source's latest load: warn after 26 hours, error after 48."""
    models = load_history_models(spark, data_dir)
    return freshness.source_freshness(models.raw_by_source, models.settings).drop(
        "unreadable_load"
    )


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's freshness at every past run, based on load ids and on the load log."""
    models = load_models_with_incoming(spark, data_dir)
    load_log_df = table(spark, data_dir, "load_log")
    runs_df = table(spark, data_dir, "scheduled_runs")
    return freshness.compute_freshness_history(
        models.raw_by_source, load_log_df, runs_df, models.settings
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine data quality checks on the staged tables and report, and return their failure counts."""
    _, results_df = check_models(load_models_with_incoming(spark, data_dir))
    return results_df


def check_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order ids, each with the number of loads that have internally conflicting rows."""
    non_null_id_df = load_history_models(spark, data_dir).raw_orders.filter(
        "order_id IS NOT NULL"
    )
    duplicates_df = loads.find_duplicate_keys(non_null_id_df, SHOP)
    return duplicates_df.selectExpr(
        "string(order_id) AS order_id", *_DUPLICATE_COUNT_COLUMNS
    )


def check_unique_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (date, campaign) keys, each with the number of loads that have internally conflicting rows."""
    duplicates_df = loads.find_duplicate_keys(
        load_history_models(spark, data_dir).raw_insights, ADS
    )
    return duplicates_df.selectExpr(
        "date AS spend_date",
        "string(campaign_id) AS campaign_id",
        *_DUPLICATE_COUNT_COLUMNS
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with a null order id or amount, including their load id."""
    orders_df = stage_orders(
        load_models_with_incoming(spark, data_dir).raw_orders, with_load_id=True
    )
    projected_df = orders_df.drop("created_at_utc", "discount_code")
    return checks.find_missing_values(projected_df, checks.REQUIRED_ORDER_COLUMNS)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders and ad insights with a negative amount, including their load id."""
    models = load_models_with_incoming(spark, data_dir)
    return checks.negative_amounts(
        stage_orders(models.raw_orders, with_load_id=True),
        stage_insights(models.raw_insights, with_load_id=True),
    )


def spend_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with ad spend but no orders."""
    violations_df = checks.SPEND_WITHOUT_ORDERS.violations(
        load_history_models(spark, data_dir).daily_performance
    )
    return violations_df.select("report_date", "meta_spend_eur")


def missing_spend_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-spend days, on which no alert can fire, with the reason spend is zero."""
    models = load_history_models(spark, data_dir)
    return gaps.find_missing_spend_days(
        models.stage_orders, models.stage_insights, models.period
    )


def checkout_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of at least three hours between consecutive orders."""
    return gaps.find_checkout_gaps(load_history_models(spark, data_dir).stage_orders)


def reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published report values that change when rebuilt with the incoming loads."""
    return reconcile(
        expected=load_history_models(spark, data_dir).daily_performance,
        actual=load_models_with_incoming(spark, data_dir).daily_performance,
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load log against the rows actually ingested by each load."""
    sources = load_models_with_incoming(spark, data_dir).raw_by_source
    return loads.audit_loads(sources, table(spark, data_dir, "load_log"))


def undersized_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads that are empty or below half the typical record count, which freshness checks miss."""
    sources = load_models_with_incoming(spark, data_dir).raw_by_source
    return anomalies.detect_undersized_loads(
        sources, table(spark, data_dir, "load_log")
    )


def repeated_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize likely duplicate orders per day: same customer and amount within ten minutes."""
    return anomalies.detect_duplicate_checkouts(
        load_history_models(spark, data_dir).stage_orders
    )
