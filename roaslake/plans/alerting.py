"""Alert jobs that evaluate a stored report and queue messages in the outbox."""

import os
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roaslake.frames import materialize
from roaslake.operators.alerts import classify_days, classify_yesterday
from roaslake.operators.messages import route_alerts, with_messages
from roaslake.settings import DEFAULT_THRESHOLD, Settings
from roaslake.sources.outbox import Outbox
from roaslake.sources.report_store import read_report

THRESHOLD_ENV_VAR = "ROAS_THRESHOLD"
REPORT_TABLE_ENV_VAR = "FCT_TABLE"


def get_alert_threshold(environment: Mapping[str, str] = os.environ) -> float:
    """Read the alert threshold from ``ROAS_THRESHOLD``, defaulting to 1.5."""
    return float(environment.get(THRESHOLD_ENV_VAR, DEFAULT_THRESHOLD))


def run_alert(
    spark: SparkSession,
    outbox: Outbox,
    settings: Settings,
    environment: Mapping[str, str] = os.environ,
) -> DataFrame:
    """Run the standalone alert job, for deployments that schedule it separately from the build.

    ``FCT_TABLE`` sets the report's table name or path and ``ROAS_THRESHOLD`` sets the threshold.
    """
    if not environment.get(REPORT_TABLE_ENV_VAR):
        raise ValueError(
            f"set {REPORT_TABLE_ENV_VAR} to the table or folder of the stored report"
        )
    report_df = read_report(spark, environment[REPORT_TABLE_ENV_VAR])
    alert_settings = replace(settings, threshold=get_alert_threshold(environment))
    return queue_daily_alert(report_df, outbox, alert_settings)


def queue_daily_alert(
    report_df: DataFrame, outbox: Outbox, settings: Settings
) -> DataFrame:
    """Classify the last closed day and queue a message if one is needed and not already queued.

    Returns a single row with the day's metrics, ``action``, ``text`` and ``payload``.
    """
    alert_df = materialize(with_messages(classify_yesterday(report_df, settings)))
    outbox.add(alert_df.filter("text IS NOT NULL"), raised_by="daily")
    return alert_df.drop("threshold", "has_row", "fields")


def backfill_alerts(
    report_df: DataFrame,
    outbox: Outbox,
    settings: Settings,
    raised_by: str = "backfill",
) -> None:
    """Queue alerts not yet raised for any report day, for example after a restatement."""
    outbox.add(
        route_alerts(classify_days(report_df, settings.period, settings.threshold)),
        raised_by,
    )
