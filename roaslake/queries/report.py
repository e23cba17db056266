"""Queries for the six models and for variants of the daily performance report."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roaslake.operators import customers
from roaslake.operators.loads import filter_to_completed_loads, filter_loaded_as_of
from roaslake.operators.report import build_report_from_raw
from roaslake.plans.quarantine import publish_with_quarantine
from roaslake.queries.dataset import (
    load_history_models,
    load_models_with_incoming,
    table,
)
from roaslake.sources.folders import new_workspace
from roaslake.sources.raw import ADS, SHOP
from roaslake.sources.report_store import ReportStore, export_csv, read_csv_export

DEFAULT_AS_OF_TIME = datetime(2025, 10, 15, 4, 30, tzinfo=UTC)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, typed row per order, dated in Berlin time."""
    return load_history_models(spark, data_dir).stage_orders


def stage_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each campaign's daily metrics."""
    return load_history_models(spark, data_dir).stage_insights


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first order date across the full history."""
    return load_history_models(spark, data_dir).first_orders


def orders_with_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's first order date and type (new, returning or guest)."""
    return customers.classify_orders_by_customer_type(
        load_history_models(spark, data_dir).stage_orders
    )


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue, new customers, guest orders and discounted orders per Berlin day."""
    return load_history_models(spark, data_dir).daily_orders


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad spend, impressions and clicks per day."""
    return load_history_models(spark, data_dir).daily_spend


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the report of daily and 7-day blended ROAS and CAC, and read it back."""
    store = ReportStore(spark, new_workspace(spark, "report"))
    store.replace(load_history_models(spark, data_dir).daily_performance)
    return store.read()


def export_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report to a single CSV file sorted by date, and read it back with row numbers."""
    csv_path = f"{new_workspace(spark, 'export')}/daily_performance.csv"
    export_csv(load_history_models(spark, data_dir).daily_performance, csv_path)
    return read_csv_export(spark, csv_path)


def report_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from valid rows only, with daily counts of quarantined rows."""
    models = load_models_with_incoming(spark, data_dir)
    workspace = new_workspace(spark, "quarantine")
    return publish_with_quarantine(
        models.stage_orders,
        models.stage_insights,
        models.period,
        report_location=f"{workspace}/report",
        quarantine_location=f"{workspace}/rows",
    )


def report_from_completed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report using only loads marked as completed in the load log."""
    models = load_history_models(spark, data_dir)
    load_log = table(spark, data_dir, "load_log")
    return build_report_from_raw(
        filter_to_completed_loads(models.raw_orders, SHOP, load_log),
        filter_to_completed_loads(models.raw_insights, ADS, load_log),
        models.settings,
    )


def report_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Build a point-in-time report from the loads available at ``as_of``."""
    models = load_history_models(spark, data_dir)
    return build_report_from_raw(
        filter_loaded_as_of(models.raw_orders, as_of),
        filter_loaded_as_of(models.raw_insights, as_of),
        replace(models.settings, clock=as_of),
    )
