"""Streaming jobs. Each takes streaming DataFrames and a sink, and returns the started query."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roaslake.frames import union_all
from roaslake.functions.money import MONEY_TYPE
from roaslake.operators.alerts import classify_runs
from roaslake.operators.loads import count_load_defects
from roaslake.operators.messages import route_alerts
from roaslake.plans.current import CurrentRecords
from roaslake.plans.ingest import FileLoader
from roaslake.plans.refresh import IncrementalReport, OrderTotals, SpendTotals
from roaslake.session import session_options
from roaslake.settings import Period, Settings
from roaslake.sources.outbox import OUTBOX_KEY, Outbox
from roaslake.sources.raw import Source
from roaslake.sources.report_store import ReportStore
from roaslake.sources.tables import SnapshotTable
from roaslake.streaming.runner import StreamRunner

RUNS_SCHEMA = "run_id bigint, started_at timestamp_ntz, roas_threshold double"
LOAD_DEFECTS_SCHEMA = (
    "source string, load_id string, row_count bigint, null_ids bigint, null_dates bigint, "
    f"null_amounts bigint, negative_amounts bigint, amount_eur {MONEY_TYPE}"
)


def load_files(
    lines: DataFrame, loader: FileLoader, runner: StreamRunner
) -> StreamingQuery:
    """Ingest landing files as they arrive, loading each line exactly once.

    ``lines`` comes from ``scan_lines(spark.readStream, folder)``.
    """
    return runner.start(
        lines, lambda batch_df, batch_id: loader.load(batch_df, runner.label(batch_id))
    )


def keep_records_current(
    raw: DataFrame, records: CurrentRecords, runner: StreamRunner
) -> StreamingQuery:
    """Upsert each micro-batch, keeping the latest load per key regardless of arrival order."""
    return runner.start(raw, lambda batch_df, _: records.merge(batch_df))


def keep_totals_current(
    raw: DataFrame, totals: OrderTotals | SpendTotals, runner: StreamRunner
) -> StreamingQuery:
    """Update a source's stored daily totals after each micro-batch of raw rows."""
    return runner.start(raw, lambda batch_df, _: totals.update(batch_df))


def keep_report_current(
    raw_orders: DataFrame,
    raw_insights: DataFrame,
    report: IncrementalReport,
    current_period: Callable[[], Period],
    runner: StreamRunner,
) -> StreamingQuery:
    """Publish a full report after each micro-batch, re-evaluating ``current_period`` each time.

    Both streams advance independently within one query, so the report has a single writer.
    """
    combined_df = union_all(
        [
            raw_orders.selectExpr("struct(*) AS shop"),
            raw_insights.selectExpr("struct(*) AS ads"),
        ]
    )

    def refresh_report(batch_df: DataFrame, _: int) -> None:
        orders = batch_df.filter("shop IS NOT NULL").select("shop.*")
        insights = batch_df.filter("ads IS NOT NULL").select("ads.*")
        report.refresh(orders, insights, current_period())

    return runner.start(combined_df, refresh_report)


def monitor_loads(
    raw_by_source: Mapping[Source, DataFrame],
    counts: SnapshotTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Maintain defect counts per load.

    The state is one small row per load. Spark creates a state store per shuffle partition and
    commits each one every micro-batch, so the query starts with a low partition count.
    """
    defects = count_load_defects(raw_by_source)
    with session_options(defects.sparkSession, {"spark.sql.shuffle.partitions": "2"}):
        return runner.start(
            defects,
            lambda batch_df, _: counts.replace(batch_df),
            output_mode="complete",
        )


def answer_runs(
    runs: DataFrame,
    store: ReportStore,
    outbox: Outbox,
    settings: Settings,
    runner: StreamRunner,
) -> StreamingQuery:
    """Classify each run trigger against the latest stored report and queue deduplicated alerts."""

    def enqueue_alerts(batch_df: DataFrame, _: int) -> None:
        alerts = route_alerts(classify_runs(batch_df, store.read(), settings))
        outbox.add(alerts.dropDuplicates(list(OUTBOX_KEY)), raised_by="run trigger")

    return runner.start(runs, enqueue_alerts)
