"""The daily pipeline: source freshness, models, data quality checks, report and alert.

The job does not checkpoint its progress. The report is written atomically and the outbox
deduplicates alerts, so the job is idempotent and can be rerun after a crash at any point.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from roaslake.frames import run_in_parallel, create_summary_df, union_all
from roaslake.functions.loads import LOAD_ID, is_valid_load_time
from roaslake.functions.sql import named_columns
from roaslake.operators.checks import (
    ERROR,
    INSIGHT_CHECKS,
    ORDER_CHECKS,
    REPORT_CHECKS,
    WARN,
    ModelChecks,
    build_quality_report,
    worst_status,
)
from roaslake.operators.freshness import source_freshness
from roaslake.plans.alerting import queue_daily_alert
from roaslake.plans.build import check_models
from roaslake.plans.current import CurrentRecords
from roaslake.plans.models import InputLocations, Models
from roaslake.plans.refresh import CheckTotals, IncrementalReport
from roaslake.settings import Settings
from roaslake.sources.outbox import Outbox
from roaslake.sources.raw import ADS, SHOP, Source
from roaslake.sources.report_store import ReportStore

log = logging.getLogger(__name__)

STALE_SOURCE = "stale_source"
FAILED_CHECKS = "failed_checks"
PUBLISHED = "published"

BEFORE_REPORT = "before_report"
BEFORE_ALERT = "before_alert"
AFTER_ALERT = "after_alert"
STEPS = (BEFORE_REPORT, BEFORE_ALERT, AFTER_ALERT)


@dataclass(frozen=True)
class RunResult:
    """The outcome and validation results of a pipeline run.

    Attributes:
        outcome: ``published``, or the failure reason: ``stale_source`` or ``failed_checks``.
        sources: One row per source, as returned by ``source_freshness``.
        checks: One row per check, as returned by ``build_quality_report``; empty if none ran.
        action: The alert action for yesterday's metrics, if the report was published.
        text: The message for that action, if it has one.
    """

    report_date: date
    outcome: str
    sources: Sequence[Row]
    checks: Sequence[Row] = ()
    action: str | None = None
    text: str | None = None

    @property
    def freshness(self) -> str:
        return worst_status(source.status for source in self.sources)

    def count_checks(self, status: str) -> int | None:
        """Count the checks with the given status, or return ``None`` if no checks ran."""
        return (
            sum(check.status == status for check in self.checks)
            if self.checks
            else None
        )

    @property
    def stop_reasons(self) -> list[str]:
        """One message for each source or check that stopped the run."""
        return self._findings(ERROR)

    @property
    def warnings(self) -> list[str]:
        """One message for each source or check with a non-blocking warning."""
        return self._findings(WARN)

    def _findings(self, status: str) -> list[str]:
        freshness_messages = [
            (
                f"source {source.source} is old, newest load: {source.max_loaded_at}"
                if source.unreadable_load is None
                else f"source {source.source} has a load whose id is no time: {source.unreadable_load}"
            )
            for source in self.sources
            if source.status == status
        ]
        check_messages = [
            f"check {check.check_name} of {check.model} has failures: {check.failures}"
            for check in self.checks
            if check.status == status
        ]
        return freshness_messages + check_messages


@dataclass(frozen=True)
class PreparedRun:
    """The state of a run after validation, before it accesses the report store or the outbox.

    Attributes:
        sources: One row per source, as returned by ``source_freshness``.
        checks: One row per check, as returned by ``build_quality_report``; empty if none ran.
        report: The report to publish, unless the run was stopped.
        stopped_by: ``stale_source`` or ``failed_checks``, if a quality gate stopped the run.
    """

    sources: Sequence[Row]
    checks: Sequence[Row] = ()
    report: DataFrame | None = None
    stopped_by: str | None = None


def _log_step(step: str) -> None:
    log.info("daily run reached step %s", step)


def run_daily(
    spark: SparkSession,
    inputs: InputLocations,
    store: ReportStore,
    outbox: Outbox,
    settings: Settings,
    on_step: Callable[[str], None] = _log_step,
) -> RunResult:
    """Run the daily pipeline once.

    A stale source or a failed ``error`` check stops the run before any write, leaving the last
    valid report in place. Warnings are non-blocking. ``on_step`` is called at each of ``STEPS``.
    """
    return publish_if_valid(
        prepare_run(spark, inputs, settings), store, outbox, settings, on_step
    )


def prepare_run(
    spark: SparkSession, inputs: InputLocations, settings: Settings
) -> PreparedRun:
    """Check source freshness, then build and validate the models without publishing."""
    models = Models(spark, inputs, settings)
    freshness_rows = source_freshness(models.raw_by_source, settings).collect()
    return _apply_quality_gates(freshness_rows, partial(check_models, models))


def run_incrementally(
    raw_by_source: Mapping[Source, DataFrame],
    state_location: str,
    store: ReportStore,
    outbox: Outbox,
    settings: Settings,
    on_step: Callable[[str], None] = _log_step,
) -> RunResult:
    """Process only each source's new rows, with the same result as ``run_daily`` on all rows.

    New rows are merged into the state before validation, so they persist even if the run stops,
    and a later load can correct invalid records. Only loads whose ID is not a valid timestamp are
    excluded; such a load stops the run that receives it.
    """
    spark = store.spark
    report = IncrementalReport(state_location, store, settings.time_zone)

    def ingest_source(
        source: Source, checks: ModelChecks
    ) -> tuple[DataFrame, DataFrame]:
        raw_df = raw_by_source[source]
        totals = report.totals[source]
        location = f"{state_location}/{source.name}_checks"
        check_totals = CheckTotals(spark, location, totals.records, checks)
        unmerged_loads = _merge_valid_loads(totals.records, raw_df)
        run_in_parallel(spark, totals.catch_up, check_totals.catch_up)
        return check_totals.loads().union(unmerged_loads), check_totals.results()

    (order_loads, order_checks), (insight_loads, insight_checks) = run_in_parallel(
        spark,
        partial(ingest_source, SHOP, ORDER_CHECKS),
        partial(ingest_source, ADS, INSIGHT_CHECKS),
    )

    def build_report() -> tuple[DataFrame, DataFrame]:
        report_df = report.draft(settings.period)
        report_checks = build_quality_report({REPORT_CHECKS: report_df})
        return report_df, union_all([order_checks, insight_checks, report_checks])

    freshness_rows = source_freshness(
        {SHOP: order_loads, ADS: insight_loads}, settings
    ).collect()
    return publish_if_valid(
        _apply_quality_gates(freshness_rows, build_report),
        store,
        outbox,
        settings,
        on_step,
    )


def publish_if_valid(
    run: PreparedRun,
    store: ReportStore,
    outbox: Outbox,
    settings: Settings,
    on_step: Callable[[str], None] = _log_step,
) -> RunResult:
    """Write the report and queue the alert, unless a quality gate stopped the run."""
    report_date = settings.last_closed_day
    if run.stopped_by:
        return RunResult(report_date, run.stopped_by, run.sources, run.checks)

    on_step(BEFORE_REPORT)
    store.replace(run.report)
    on_step(BEFORE_ALERT)
    decision = queue_daily_alert(store.read(), outbox, settings).first()
    on_step(AFTER_ALERT)
    return RunResult(
        report_date, PUBLISHED, run.sources, run.checks, decision.action, decision.text
    )


def _merge_valid_loads(records: CurrentRecords, raw_df: DataFrame) -> DataFrame:
    """Merge loads with valid timestamp IDs and return additional IDs for the freshness check.

    The state already holds the latest valid load, so only an invalid ID is missing. An Observation
    captures it during the merge's scan. If the merge writes nothing, Spark may have pruned that
    scan and its Observation as an empty relation; only then are the IDs reread from the input.
    """
    observation = Observation()
    previous_version = records.version()
    flagged_df = raw_df.select("*", *named_columns(has_load_time=is_valid_load_time()))
    flagged_df = flagged_df.observe(
        observation,
        *named_columns(**{LOAD_ID: f"max(if(has_load_time, NULL, {LOAD_ID}))"}),
    )
    records.merge(flagged_df.filter("has_load_time").drop("has_load_time"))
    if records.version() == previous_version:
        return raw_df.select(LOAD_ID)
    return create_summary_df(
        raw_df.sparkSession, [observation.get], f"{LOAD_ID} string"
    )


def _apply_quality_gates(
    freshness_rows: Sequence[Row],
    build_report: Callable[[], tuple[DataFrame, DataFrame]],
) -> PreparedRun:
    """Check freshness, then data quality. ``build_report`` returns the report and check results."""
    if any(source.status == ERROR for source in freshness_rows):
        return PreparedRun(freshness_rows, stopped_by=STALE_SOURCE)

    report_df, checks_df = build_report()
    check_rows = checks_df.collect()
    if any(check.status == ERROR for check in check_rows):
        return PreparedRun(freshness_rows, check_rows, stopped_by=FAILED_CHECKS)
    return PreparedRun(freshness_rows, check_rows, report_df)
