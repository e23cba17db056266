"""Detection of gaps in orders or ad spend that the daily metrics alone do not explain."""

from datetime import timedelta

from pyspark.sql import DataFrame

from roaslake.functions.dates import local_date, seconds_between, unix_time
from roaslake.functions.money import money_sum
from roaslake.functions.sql import named_columns
from roaslake.operators.calendar import join_calendar_zero_filled
from roaslake.settings import DEFAULT_TIME_ZONE, Period

MIN_OUTAGE_DURATION = timedelta(hours=3)


def find_checkout_gaps(
    orders: DataFrame,
    min_duration: timedelta = MIN_OUTAGE_DURATION,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Return shop-wide gaps of at least ``min_duration`` between consecutive orders.

    To avoid sorting all orders, they are grouped into time buckets of that length, leaving a few
    rows per day. No such gap fits inside a bucket, so only each bucket's first and last order matter.
    """
    bucket_seconds = int(min_duration.total_seconds())
    buckets = (
        orders.filter("created_at_utc IS NOT NULL")
        .groupBy(
            *named_columns(
                slot=f"floor({unix_time('created_at_utc')} / {bucket_seconds})"
            )
        )
        .agg(
            *named_columns(earliest="min(created_at_utc)", latest="max(created_at_utc)")
        )
    )
    start_date = local_date("gap_start", time_zone)
    end_date = local_date("gap_end", time_zone)
    duration_cols = named_columns(
        gap_seconds=seconds_between("gap_start", "gap_end"),
        empty_days=f"greatest(datediff({end_date}, {start_date}) - 1, 0)",
    )
    return (
        buckets.select(
            *named_columns(
                gap_start="lag(latest) OVER (ORDER BY slot)", gap_end="earliest"
            )
        )
        .select("*", *duration_cols)
        .filter(f"gap_seconds >= {bucket_seconds}")
    )


def find_missing_spend_days(
    orders: DataFrame, insights: DataFrame, period: Period
) -> DataFrame:
    """Return days with no spend, on which ROAS is undefined and no alert can fire.

    ``reason`` distinguishes missing data (``no_rows``, ``null_spend``) from paused ads (``zero_spend``).
    ``last_spend_date`` is the most recent earlier day with spend, which may precede the period.
    """
    sales = orders.groupBy("order_date").agg(
        *named_columns(
            orders="count(order_id)", revenue_eur=money_sum("order_value_eur")
        )
    )
    spend = insights.groupBy(*named_columns(report_date="spend_date")).agg(
        *named_columns(spend_eur="sum(spend_eur)", insight_rows="count(*)")
    )
    last_spend_date = (
        "max(if(spend_eur > 0, report_date, NULL)) OVER (ORDER BY report_date)"
    )
    return (
        join_calendar_zero_filled(period, order_date=sales)
        .join(spend, "report_date", "full")
        .select("*", *named_columns(last_spend_date=last_spend_date))
        .filter(f"{period.contains('report_date')} AND coalesce(spend_eur, 0) = 0")
        .selectExpr(
            "report_date",
            """CASE
                   WHEN insight_rows IS NULL THEN 'no_rows'
                   WHEN spend_eur IS NULL THEN 'null_spend'
                   ELSE 'zero_spend'
               END AS reason""",
            "coalesce(insight_rows, 0) AS insight_rows",
            "orders",
            "revenue_eur",
            "last_spend_date",
        )
    )
