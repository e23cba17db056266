"""Alert classification for report dates.

Daily runs, backfills and streaming run triggers share the same rules: a DataFrame of *requests*,
each with a ``report_date`` and a ``threshold``, is joined to the report.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roaslake.functions.dates import last_closed_day
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.calendar import build_date_spine
from roaslake.operators.checks import SPEND_WITHOUT_ORDERS
from roaslake.settings import Period, Settings

MISSING_DATA = "missing_data"
DATA_WARNING = "data_warning"
ROAS_ALERT = "roas_alert"
NO_ACTION = "no_action"

ALERT_MEASURES = (
    "meta_spend_eur",
    "revenue_eur",
    "orders",
    "new_customers",
    "blended_roas",
    "blended_cac_eur",
)


def action(has_row: str = "has_row", roas: str = "blended_roas") -> str:
    """Return the SQL expression for a day's action, based on report columns and ``threshold``.

    Spend with no orders is far more likely to be a failed load or a broken checkout than a drop in
    ROAS, so it gets a separate warning. Without spend, ROAS is undefined and cannot be compared.
    """
    return f"""
        CASE
            WHEN NOT ({has_row}) THEN {literal(MISSING_DATA)}
            WHEN {roas} IS NULL THEN {literal(NO_ACTION)}
            WHEN {SPEND_WITHOUT_ORDERS.fails_when} THEN {literal(DATA_WARNING)}
            WHEN double({roas}) < threshold THEN {literal(ROAS_ALERT)}
            ELSE {literal(NO_ACTION)}
        END"""


def classify_report(report: DataFrame, threshold: float) -> DataFrame:
    """Add ``threshold`` and ``action`` columns to each row of the report."""
    with_threshold = report.select(
        "*", *named_columns(threshold=literal(float(threshold)))
    )
    return with_threshold.select("*", *named_columns(action=action(has_row="true")))


def classify(requests: DataFrame, report: DataFrame) -> DataFrame:
    """Left join requests to the report, adding ``has_row``, the daily measures and ``action``.

    The report has one row per day, so it is small enough to broadcast.
    """
    daily_measures = report.selectExpr(
        "report_date", "true AS has_row", *ALERT_MEASURES
    )
    return (
        requests.join(broadcast(daily_measures), "report_date", "left")
        .selectExpr(
            *requests.columns, "has_row IS NOT NULL AS has_row", *ALERT_MEASURES
        )
        .select("*", *named_columns(action=action()))
    )


def classify_days(report: DataFrame, period: Period, threshold: float) -> DataFrame:
    """Classify every day in the period, including days missing from the report."""
    dates = build_date_spine(report.sparkSession, period)
    return classify(
        dates.select("*", *named_columns(threshold=literal(float(threshold)))), report
    )


def get_yesterday_metrics(report: DataFrame, settings: Settings) -> DataFrame:
    """Return yesterday's metrics as one row, or no rows if the report does not cover that day."""
    yesterday = report.filter(f"report_date = {literal(settings.last_closed_day)}")
    return yesterday.selectExpr("report_date", *ALERT_MEASURES).limit(1)


def classify_yesterday(report: DataFrame, settings: Settings) -> DataFrame:
    """Classify the last closed day, always returning exactly one row."""
    day = settings.last_closed_day
    return classify_days(
        get_yesterday_metrics(report, settings), Period(day, day), settings.threshold
    )


def build_run_requests(runs: DataFrame, settings: Settings) -> DataFrame:
    """Build a request for the day before each run started, using its threshold or the default."""
    return runs.select(
        "run_id",
        "started_at",
        *named_columns(
            report_date=last_closed_day("started_at", settings.time_zone),
            threshold=f"coalesce(roas_threshold, {literal(float(settings.threshold))})",
        ),
    )


def classify_runs(runs: DataFrame, report: DataFrame, settings: Settings) -> DataFrame:
    """Classify every scheduled run against the same report. ``runs`` may be a stream."""
    return classify(build_run_requests(runs, settings).drop("started_at"), report)
