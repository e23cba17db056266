"""Date spine helpers for building gap-free daily series.

These DataFrames have one row per day of a period regardless of input volume, so it is safe to
broadcast them and to run unpartitioned window functions over them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from roaslake.functions.sql import literal
from roaslake.settings import Period


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``report_date`` row for each day in the period."""
    day_offsets = spark.range(0, period.days, numPartitions=1)
    return day_offsets.selectExpr(
        f"date_add({literal(period.first)}, int(id)) AS report_date"
    )


def join_calendar(period: Period, **totals_by_date: DataFrame) -> DataFrame:
    """Left join daily totals onto the period's date spine, leaving nulls for missing days.

    Each keyword names the date column its DataFrame is grouped by. Dates outside the period are
    excluded.
    """
    spark = next(iter(totals_by_date.values())).sparkSession
    daily_df = build_date_spine(spark, period)
    for date_column, totals in totals_by_date.items():
        period_totals = totals.filter(period.contains(date_column))
        by_report_date = period_totals.withColumnRenamed(date_column, "report_date")
        daily_df = daily_df.join(broadcast(by_report_date), "report_date", "left")
    return daily_df


def join_calendar_zero_filled(period: Period, **totals_by_date: DataFrame) -> DataFrame:
    """Apply ``join_calendar`` and fill missing or null numeric values with 0."""
    return join_calendar(period, **totals_by_date).fillna(0)


def trailing_sum(measure: str, window_days: int) -> str:
    """Return the SQL expression for a rolling sum over ``window_days`` ending on ``report_date``.

    Requires a gap-free daily series. The first days of the series have a partial window.
    """
    return (
        f"sum({measure}) OVER (ORDER BY report_date ROWS {window_days - 1} PRECEDING)"
    )
