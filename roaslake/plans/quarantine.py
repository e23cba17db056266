"""Report publishing with a quarantine, so that a few invalid rows do not block the daily run."""

from pyspark.sql import DataFrame

from roaslake.frames import materialize_together, union_all
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.calendar import join_calendar_zero_filled
from roaslake.operators.checks import INSIGHT_CHECKS, ORDER_CHECKS, ModelChecks
from roaslake.operators.daily import daily_orders, daily_spend
from roaslake.operators.report import daily_performance
from roaslake.settings import Period
from roaslake.sources.report_store import REPORT_SCHEMA
from roaslake.sources.tables import SnapshotTable

QUARANTINED_ROWS_SCHEMA = (
    "model string, record_date date, failed_checks array<string>, record string"
)
PARTIAL_REPORT_SCHEMA = (
    f"{REPORT_SCHEMA}, quarantined_orders bigint, quarantined_insights bigint"
)


def publish_with_quarantine(
    orders: DataFrame,
    insights: DataFrame,
    period: Period,
    report_location: str,
    quarantine_location: str,
) -> DataFrame:
    """Quarantine staged rows that fail an ``error`` check and publish a report of the valid rows.

    Each invalid row is stored as JSON with the names of its failed checks, with no fallback to an
    older version. Returns the stored report, which includes daily counts of quarantined rows.
    """
    spark = orders.sparkSession
    valid_orders, invalid_orders = ORDER_CHECKS.split(orders)
    valid_insights, invalid_insights = INSIGHT_CHECKS.split(insights)
    invalid_dfs = [
        _to_quarantine_records(invalid_orders, ORDER_CHECKS, "order_date"),
        _to_quarantine_records(invalid_insights, INSIGHT_CHECKS, "spend_date"),
    ]
    quarantined_df, orders_by_day, spend_by_day = materialize_together(
        union_all(invalid_dfs), daily_orders(valid_orders), daily_spend(valid_insights)
    )
    SnapshotTable(spark, quarantine_location, QUARANTINED_ROWS_SCHEMA).replace(
        quarantined_df
    )

    quarantine_counts = quarantined_df.groupBy("record_date").agg(
        *named_columns(
            quarantined_orders=f"count_if(model = {literal(ORDER_CHECKS.model)})",
            quarantined_insights=f"count_if(model = {literal(INSIGHT_CHECKS.model)})",
        )
    )
    report = daily_performance(orders_by_day, spend_by_day, period)
    store = SnapshotTable(spark, report_location, PARTIAL_REPORT_SCHEMA)
    store.replace(
        report.join(
            join_calendar_zero_filled(period, record_date=quarantine_counts),
            "report_date",
        )
    )
    return store.read()


def _to_quarantine_records(
    invalid_df: DataFrame, checks: ModelChecks, date_column: str
) -> DataFrame:
    staged_columns = ", ".join(
        name for name in invalid_df.columns if name != "failed_checks"
    )
    return invalid_df.select(
        *named_columns(
            model=literal(checks.model),
            record_date=date_column,
            failed_checks="failed_checks",
            record=f"to_json(struct({staged_columns}))",
        )
    )
