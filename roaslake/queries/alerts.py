"""Queries for alert classification, message payloads and historical alert analysis."""

from pyspark.sql import DataFrame, SparkSession

from roaslake.analysis import incidents
from roaslake.functions.sql import literal
from roaslake.operators import alerts, messages
from roaslake.operators.replay import replay_runs
from roaslake.queries.dataset import (
    NEW_YEAR_SETTINGS,
    WEEK_LATER_SETTINGS,
    load_history_models,
    load_models_with_incoming,
    table,
)
from roaslake.queries.report import daily_performance


def _classify_expected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the days up to 7 January against a report last built a week earlier."""
    report = load_history_models(spark, data_dir).daily_performance
    return alerts.classify_days(
        report, WEEK_LATER_SETTINGS.period, WEEK_LATER_SETTINGS.threshold
    )


def _build_messages_for_action(
    action: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    matching_days = _classify_expected_days(spark, data_dir).filter(
        f"action = {literal(action)}"
    )
    return messages.with_messages(matching_days)


def classify_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each expected day an action, separating real ROAS drops from bad or missing data."""
    return _classify_expected_days(spark, data_dir).selectExpr(
        "report_date", "has_row", "meta_spend_eur", "orders", "blended_roas", "action"
    )


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates up to 7 January that are missing from the report stored on 1 January."""
    stored_report = daily_performance(spark, data_dir)
    classified_days = alerts.classify_days(
        stored_report, WEEK_LATER_SETTINGS.period, WEEK_LATER_SETTINGS.threshold
    )
    return classified_days.filter("NOT has_row").select("report_date")


def report_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's metrics as used by the alert."""
    return alerts.get_yesterday_metrics(
        load_history_models(spark, data_dir).daily_performance, NEW_YEAR_SETTINGS
    )


def report_day_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the previous day's metrics for each scheduled run, using that run's threshold."""
    runs = table(spark, data_dir, "scheduled_runs")
    return alerts.classify_runs(
        runs, load_history_models(spark, data_dir).daily_performance, NEW_YEAR_SETTINGS
    )


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report day's metrics as the German text used in alerts."""
    return messages.format_report(
        load_history_models(spark, data_dir).daily_performance
    )


def roas_alert_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full chat payload (header, metrics and footnote) for each day with low ROAS."""
    return _build_messages_for_action(alerts.ROAS_ALERT, spark, data_dir).selectExpr(
        "report_date", "text", "array_join(fields, ' | ') AS field_texts", "payload"
    )


def data_warning_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat payload for each day with spend but no orders."""
    messages_df = _build_messages_for_action(alerts.DATA_WARNING, spark, data_dir)
    return messages_df.select("report_date", "text", "payload")


def missing_data_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat payload for each expected day that is missing from the report."""
    messages_df = _build_messages_for_action(alerts.MISSING_DATA, spark, data_dir)
    return messages_df.select("report_date", "text", "payload")


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the single message to send, if any, for each expected day."""
    return messages.route_alerts(_classify_expected_days(spark, data_dir))


def alert_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alert days into incidents."""
    return incidents.find_alert_streaks(
        load_history_models(spark, data_dir).daily_performance,
        NEW_YEAR_SETTINGS.threshold,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each threshold from 1 to 3 would trigger."""
    return incidents.count_alerts_by_threshold(
        load_history_models(spark, data_dir).daily_performance
    )


def alert_day_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by week-over-week spend increase for each ROAS alert."""
    models = load_history_models(spark, data_dir)
    return incidents.find_top_spend_increases(
        models.daily_performance, models.raw_insights, NEW_YEAR_SETTINGS.threshold
    )


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each past run on point-in-time data and flag whether later data changed its action."""
    models = load_models_with_incoming(spark, data_dir)
    runs = table(spark, data_dir, "scheduled_runs")
    return replay_runs(models.raw_orders, models.raw_insights, runs, models.settings)


def roas_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the factor that fell most per ROAS alert: reach, CTR, conversion rate or order value."""
    report = load_history_models(spark, data_dir).daily_performance
    return incidents.decompose_roas_drops(report, NEW_YEAR_SETTINGS.threshold)
