"""Individual pipeline steps from raw rows to alerts, showing inputs alongside outputs.

Use these queries to trace an incorrect metric back to the step that introduced the error.
"""

from pyspark.sql import DataFrame, SparkSession

from roaslake.functions import dates, loads, text
from roaslake.functions.loads import LOAD_ID
from roaslake.functions.money import cast_money, round_money, ratio
from roaslake.functions.sql import named_columns
from roaslake.operators import calendar, customers
from roaslake.operators.checks import UniqueCheck
from roaslake.operators.report import ROLLING_WINDOW_DAYS, join_daily_totals
from roaslake.operators.versions import get_latest_versions
from roaslake.plans import build
from roaslake.plans.alerting import backfill_alerts
from roaslake.queries.dataset import NEW_YEAR_SETTINGS, load_history_models
from roaslake.settings import Period
from roaslake.sources.folders import new_workspace
from roaslake.sources.outbox import Outbox
from roaslake.sources.raw import ADS, SHOP


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw versions of each order."""
    return load_history_models(spark, data_dir).raw_orders


def scan_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw versions of each campaign's daily metrics."""
    return load_history_models(spark, data_dir).raw_insights


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order IDs that fail the uniqueness check before deduplication."""
    return UniqueCheck(SHOP.keys).violations(scan_orders(spark, data_dir))


def repeated_campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insight keys that fail the uniqueness check before deduplication."""
    return UniqueCheck(ADS.keys).violations(scan_insights(spark, data_dir))


def load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop load's numeric version, timestamp and last closed day at load time."""
    return (
        scan_orders(spark, data_dir)
        .select(LOAD_ID)
        .distinct()
        .select(
            *named_columns(
                load_id=LOAD_ID,
                load_version=loads.load_version(),
                loaded_at=loads.loaded_at(),
                last_closed_day=dates.last_closed_day(
                    loads.loaded_at(), NEW_YEAR_SETTINGS.time_zone
                ),
            )
        )
    )


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each order, before cleaning."""
    return get_latest_versions(scan_orders(spark, data_dir), SHOP)


def latest_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each campaign and date, before cleaning."""
    return get_latest_versions(scan_insights(spark, data_dir), ADS)


def cleaned_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders with their string ID, local date, rounded amount and trimmed discount code."""
    return scan_orders(spark, data_dir).select(
        "*",
        *named_columns(
            order_id_text="string(order_id)",
            order_date=dates.local_date("created_at", NEW_YEAR_SETTINGS.time_zone),
            order_value_eur=round_money("total_price"),
            trimmed_code=text.blank_to_null("discount_code"),
        ),
    )


def identified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders, excluding guest orders, which never count toward new customers."""
    return customers.filter_identified_orders(
        load_history_models(spark, data_dir).stage_orders
    )


def view_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five staging and intermediate models as views, and count their rows in SQL."""
    build.register_views(load_history_models(spark, data_dir))
    return build.count_view_rows(spark)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date spine for the full reportable range, from the first order through yesterday."""
    (first_day,) = (
        load_history_models(spark, data_dir)
        .stage_orders.selectExpr("min(order_date)")
        .first()
    )
    period = Period(
        first_day or NEW_YEAR_SETTINGS.start_date, NEW_YEAR_SETTINGS.last_closed_day
    )
    return calendar.build_date_spine(spark, period)


def calendar_with_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily ad totals to the date spine, leaving nulls on days without ad data."""
    models = load_history_models(spark, data_dir)
    return calendar.join_calendar(models.period, spend_date=models.daily_spend)


def calendar_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily order totals to the date spine, leaving nulls on days without orders."""
    models = load_history_models(spark, data_dir)
    return calendar.join_calendar(models.period, order_date=models.daily_orders)


def zero_filled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight zero-filled totals for each report date, before ratios are computed."""
    models = load_history_models(spark, data_dir)
    return join_daily_totals(
        models.period, models.daily_spend, order_date=models.daily_orders
    )


def daily_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ROAS and CAC with their numerators and denominators."""
    return zero_filled_days(spark, data_dir).select(
        "report_date",
        "meta_spend_eur",
        "revenue_eur",
        "new_customers",
        *named_columns(
            blended_roas=ratio("revenue_eur", "meta_spend_eur"),
            blended_cac_eur=ratio("meta_spend_eur", "new_customers"),
        ),
    )


def weekly_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day ROAS and CAC with the trailing sums they are computed from."""
    trailing_sums = named_columns(
        spend_7d_eur=cast_money(
            calendar.trailing_sum("meta_spend_eur", ROLLING_WINDOW_DAYS)
        ),
        revenue_7d_eur=cast_money(
            calendar.trailing_sum("revenue_eur", ROLLING_WINDOW_DAYS)
        ),
        new_customers_7d=calendar.trailing_sum("new_customers", ROLLING_WINDOW_DAYS),
    )
    report = load_history_models(spark, data_dir).daily_performance
    return report.select(
        "report_date", *trailing_sums, "blended_roas_7d", "blended_cac_7d_eur"
    )


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report sorted by date for display, without storing it."""
    return load_history_models(spark, data_dir).daily_performance.orderBy("report_date")


def queued_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for the whole report and return the outbox rows queued for delivery."""
    outbox = Outbox(spark, new_workspace(spark, "outbox"))
    backfill_alerts(
        load_history_models(spark, data_dir).daily_performance,
        outbox,
        NEW_YEAR_SETTINGS,
    )
    return outbox.read()
