"""Build the daily report of blended ROAS and CAC.

"Blended" metrics compare total revenue and all new customers with ad spend, without campaign
attribution. The CAC denominator is new customers, not orders.
"""

from pyspark.sql import DataFrame

from roaslake.functions.money import ratio
from roaslake.functions.sql import named_columns
from roaslake.operators.calendar import join_calendar_zero_filled, trailing_sum
from roaslake.operators.daily import daily_orders, daily_spend
from roaslake.operators.staging import stage_insights, stage_orders
from roaslake.settings import Period, Settings
from roaslake.sources.report_store import REPORT_COLUMNS

ROLLING_WINDOW_DAYS = 7


def weekly_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio of rolling 7-day sums, which smooths out click-to-purchase lag."""
    return ratio(
        trailing_sum(numerator, ROLLING_WINDOW_DAYS),
        trailing_sum(denominator, ROLLING_WINDOW_DAYS),
    )


def join_daily_totals(
    period: Period, daily_spend_df: DataFrame, **totals_by_date_column: DataFrame
) -> DataFrame:
    """Join ``meta_spend_eur`` and other daily totals to the period's dates, zero-filling gaps."""
    daily_totals_df = join_calendar_zero_filled(
        period, spend_date=daily_spend_df, **totals_by_date_column
    )
    return daily_totals_df.withColumnRenamed("spend_eur", "meta_spend_eur")


def daily_performance(
    daily_orders_df: DataFrame, daily_spend_df: DataFrame, period: Period
) -> DataFrame:
    """Build the report from daily totals: one row per day, including days without orders or spend.

    ROAS is null on days without spend, and CAC is null on days without new customers.
    """
    ratio_columns = named_columns(
        blended_roas=ratio("revenue_eur", "meta_spend_eur"),
        blended_cac_eur=ratio("meta_spend_eur", "new_customers"),
        blended_roas_7d=weekly_ratio_sql("revenue_eur", "meta_spend_eur"),
        blended_cac_7d_eur=weekly_ratio_sql("meta_spend_eur", "new_customers"),
    )
    daily_totals_df = join_daily_totals(
        period, daily_spend_df, order_date=daily_orders_df
    )
    return daily_totals_df.select("*", *ratio_columns).selectExpr(*REPORT_COLUMNS)


def build_report_from_raw(
    raw_orders_df: DataFrame, raw_insights_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build the report through the last closed day from raw orders and ad insights."""
    orders_df = stage_orders(raw_orders_df, settings.time_zone)
    insights_df = stage_insights(raw_insights_df)
    return daily_performance(
        daily_orders(orders_df), daily_spend(insights_df), settings.period
    )
