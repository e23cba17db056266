"""Input tables and the two as-of timestamps used by the built-in queries.

A data directory contains one ``<name>.parquet`` for each of these tables:

- ``raw_orders``, ``raw_insights``: everything loaded up to the morning of 1 January 2026;
- ``incoming_orders``, ``incoming_insights``: the following week's incremental loads;
- ``order_file_lines``, ``insight_file_lines``: unparsed landing files, one row per line;
- ``order_charges``, ``order_refunds``, ``ad_budgets``: VAT and shipping, refunds, monthly budgets;
- ``load_log``: the loader's log of finished loads;
- ``scheduled_runs``: start times of the morning job.

The as-of timestamps are fixed so that query results do not depend on the current date.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roaslake.plans.models import InputLocations, Models
from roaslake.settings import Settings

NEW_YEAR_SETTINGS = Settings(clock=datetime(2026, 1, 1, 5, 30, tzinfo=UTC))
WEEK_LATER_SETTINGS = Settings(clock=datetime(2026, 1, 8, 5, 30, tzinfo=UTC))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def inputs(data_dir: str, *prefixes: str) -> InputLocations:
    """Return order and insight paths for the given table prefixes: ``raw``, ``incoming`` or both."""
    return InputLocations(
        orders=[table_path(data_dir, f"{prefix}_orders") for prefix in prefixes],
        insights=[table_path(data_dir, f"{prefix}_insights") for prefix in prefixes],
    )


def load_history_models(spark: SparkSession, data_dir: str) -> Models:
    """Return the models as of 1 January 2026; the report covers 2025."""
    return Models(spark, inputs(data_dir, "raw"), NEW_YEAR_SETTINGS)


def incoming(spark: SparkSession, data_dir: str) -> Models:
    """Return the models built from the incoming week's loads only."""
    return Models(spark, inputs(data_dir, "incoming"), WEEK_LATER_SETTINGS)


def load_models_with_incoming(spark: SparkSession, data_dir: str) -> Models:
    """Return the models for historical and incoming loads; the report ends on 7 January 2026."""
    return Models(spark, inputs(data_dir, "raw", "incoming"), WEEK_LATER_SETTINGS)
