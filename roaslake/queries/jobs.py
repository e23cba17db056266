"""Queries that run each job end to end and return its persisted results."""

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roaslake.frames import run_in_parallel, create_summary_df, union_all
from roaslake.functions.money import MONEY_TYPE, cast_money, money_sum
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.checks import ERROR, WARN
from roaslake.operators.loads import is_loaded_as_of
from roaslake.plans import build
from roaslake.plans.alerting import REPORT_TABLE_ENV_VAR, backfill_alerts, run_alert
from roaslake.plans.catalog import get_qualified_name, publish_models
from roaslake.plans.daily_run import (
    PUBLISHED,
    STEPS,
    RunResult,
    prepare_run,
    publish_if_valid,
    run_daily,
    run_incrementally,
)
from roaslake.plans.models import InputLocations, Models
from roaslake.queries.dataset import (
    NEW_YEAR_SETTINGS,
    WEEK_LATER_SETTINGS,
    load_history_models,
    load_models_with_incoming,
    incoming,
    inputs,
)
from roaslake.settings import FreshnessThresholds, Settings
from roaslake.sources.folders import new_workspace
from roaslake.sources.outbox import Outbox
from roaslake.sources.raw import ADS
from roaslake.sources.report_store import ReportStore
from roaslake.sources.tables import AppendTable

_MODEL_AMOUNTS = {
    "stage_orders": money_sum("order_value_eur"),
    "stage_insights": money_sum("spend_eur"),
    "first_orders": cast_money("NULL"),
    "daily_orders": money_sum("revenue_eur"),
    "daily_spend": money_sum("spend_eur"),
    "daily_performance": money_sum("revenue_eur"),
}


class _SimulatedCrash(Exception):
    """Raised to abort a run and simulate a crash."""


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job and return its outcome, stored totals and any alert raised."""
    store, outbox = _create_storage(spark)
    result = run_daily(spark, inputs(data_dir, "raw"), store, outbox, NEW_YEAR_SETTINGS)
    storage_summary = (
        _summarize_storage(store, outbox) if result.outcome == PUBLISHED else {}
    )
    return create_summary_df(
        spark,
        [storage_summary | _summarize_run(result)],
        "report_date date, freshness string, outcome string, failed_checks bigint, "
        f"warned_checks bigint, report_rows bigint, meta_spend_eur {MONEY_TYPE}, revenue_eur {MONEY_TYPE}, "
        "new_customers bigint, action string, text string",
    )


def daily_run_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four daily jobs on shared storage: three on increasingly stale sources, then one on invalid loads."""
    store, outbox = _create_storage(spark)
    runs = [
        (inputs(data_dir, "raw"), _settings_after_new_year(days)) for days in range(3)
    ]
    runs.append((inputs(data_dir, "raw", "incoming"), WEEK_LATER_SETTINGS))
    rows = []
    for run_no, (sources, settings) in enumerate(runs, start=1):
        result = run_daily(spark, sources, store, outbox, settings)
        rows.append(
            _summarize_storage(store, outbox)
            | _summarize_run(result)
            | {"run_no": run_no}
        )
    return create_summary_df(
        spark,
        rows,
        "run_no int, report_date date, freshness string, outcome string, failed_checks bigint, "
        f"action string, report_rows bigint, revenue_eur {MONEY_TYPE}, outbox_rows bigint",
    ).withColumnsRenamed(
        {"report_rows": "stored_days", "revenue_eur": "stored_revenue_eur"}
    )


def incremental_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five incremental daily jobs. The fourth has no new loads and a relaxed ads freshness threshold."""
    workspace = new_workspace(spark, "job")
    store, outbox = _open_storage(spark, workspace)
    history_models = load_history_models(spark, data_dir)
    incoming_models = incoming(spark, data_dir)
    first_settings = _settings_after_new_year(-22)
    second_settings = _settings_after_new_year(-21)
    loaded_by_first = is_loaded_as_of(first_settings.clock)
    loaded_by_second = is_loaded_as_of(second_settings.clock)
    relaxed_thresholds = {ADS.name: FreshnessThresholds(warn_after=timedelta(hours=30))}
    runs = [
        (first_settings, history_models, loaded_by_first),
        (
            second_settings,
            history_models,
            f"{loaded_by_second} AND NOT {loaded_by_first}",
        ),
        (NEW_YEAR_SETTINGS, history_models, f"NOT {loaded_by_second}"),
        (
            replace(_settings_after_new_year(1), freshness=relaxed_thresholds),
            incoming_models,
            "false",
        ),
        (WEEK_LATER_SETTINGS, incoming_models, "true"),
    ]
    rows = []
    for run_no, (settings, models, load_filter) in enumerate(runs, start=1):
        loads = {
            source: raw_df.filter(load_filter)
            for source, raw_df in models.raw_by_source.items()
        }
        result = run_incrementally(loads, f"{workspace}/state", store, outbox, settings)
        statuses = {
            f"{source.source}_freshness": source.status for source in result.sources
        }
        summary = _summarize_storage(store, outbox) | _summarize_run(result)
        rows.append(summary | statuses | {"run_no": run_no})
    return create_summary_df(
        spark,
        rows,
        "run_no int, report_date date, shop_freshness string, ads_freshness string, "
        "outcome string, failed_checks bigint, failures bigint, action string, report_rows bigint, "
        f"meta_spend_eur {MONEY_TYPE}, revenue_eur {MONEY_TYPE}, new_customers bigint, outbox_rows bigint",
    ).withColumnsRenamed(
        {
            "report_rows": "stored_days",
            "meta_spend_eur": "stored_spend_eur",
            "revenue_eur": "stored_revenue_eur",
            "new_customers": "stored_new_customers",
        }
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash at each step of the daily job, restart it, and summarize the stored state.

    The interrupted runs are identical up to their first write, so they share one prepared run.
    Each restart is an independent full run that uses only the sources and its own storage.
    """
    prepared_run = prepare_run(spark, inputs(data_dir, "raw"), NEW_YEAR_SETTINGS)

    def crash_and_restart(stop_point: str) -> dict:
        def inject_crash(step: str) -> None:
            if step == stop_point:
                raise _SimulatedCrash

        sources = inputs(data_dir, "raw")
        workspace = new_workspace(spark, "drill")
        with suppress(_SimulatedCrash):
            publish_if_valid(
                prepared_run,
                *_open_storage(spark, workspace),
                NEW_YEAR_SETTINGS,
                on_step=inject_crash,
            )
        store, outbox = _open_storage(spark, workspace)
        outcome = run_daily(spark, sources, store, outbox, NEW_YEAR_SETTINGS).outcome
        return _summarize_storage(store, outbox) | {
            "stop_point": stop_point,
            "outcome": outcome,
        }

    return create_summary_df(
        spark,
        run_in_parallel(spark, *(partial(crash_and_restart, step) for step in STEPS)),
        f"stop_point string, outcome string, report_rows bigint, revenue_eur {MONEY_TYPE}, "
        "outbox_rows bigint, action string, text string",
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's status for two builds, the second including the invalid incoming ad insights."""
    store, _ = _create_storage(spark)
    history_sources = inputs(data_dir, "raw")
    updated_sources = replace(
        history_sources, insights=inputs(data_dir, "raw", "incoming").insights
    )
    columns = ("model", "layer", "materialized", "status", "row_count")
    rows = [
        {"build_no": build_no} | {name: getattr(result, name) for name in columns}
        for build_no, sources in enumerate((history_sources, updated_sources), start=1)
        for result in build.build_models(
            Models(spark, sources, NEW_YEAR_SETTINGS), store
        )
    ]
    return create_summary_df(
        spark,
        rows,
        "build_no int, model string, layer string, materialized string, status string, "
        "row_count bigint",
    )


def publish_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models and summarize them from a new session, before and after a week of loads."""
    workspace = new_workspace(spark, "catalog")
    target = f"marketing_{uuid4().hex}"
    sources = InputLocations(f"{workspace}/orders", f"{workspace}/insights")

    def append_raw_loads(models: Models) -> None:
        for source, raw_df in models.raw_by_source.items():
            AppendTable(spark, *sources.locations(source), source.schema).append(raw_df)

    def summarize_in_new_session(phase: str) -> list[dict]:
        session = spark.newSession()
        summary_df = union_all(
            _summarize_model(session, target, model) for model in build.MODEL_LAYERS
        )
        return [row.asDict() | {"phase": phase} for row in summary_df.collect()]

    append_raw_loads(load_history_models(spark, data_dir))
    publish_models(Models(spark, sources, NEW_YEAR_SETTINGS), target, workspace)
    initial_summaries = summarize_in_new_session("built")
    append_raw_loads(incoming(spark, data_dir))
    return create_summary_df(
        spark,
        initial_summaries + summarize_in_new_session("loaded"),
        "phase string, model string, layer string, materialized string, row_count bigint, "
        f"amount_eur {MONEY_TYPE}",
    )


def daily_roas_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standalone alert job and return yesterday's stored report row, action and message."""
    store, outbox = _create_storage(spark)
    store.replace(load_history_models(spark, data_dir).daily_performance)
    return run_alert(
        spark,
        outbox,
        NEW_YEAR_SETTINGS,
        environment={REPORT_TABLE_ENV_VAR: store.location},
    )


def alert_outbox_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox after two backfills, the second using metrics restated by the incoming loads."""
    _, outbox = _create_storage(spark)
    snapshots = (
        load_history_models(spark, data_dir),
        load_models_with_incoming(spark, data_dir),
    )
    for backfill_no, models in enumerate(snapshots, start=1):
        backfill_alerts(
            models.daily_performance,
            outbox,
            models.settings,
            raised_by=str(backfill_no),
        )
    return outbox.read().selectExpr(
        "report_date", "action", "int(raised_by) AS backfill_no", "text", "payload"
    )


def _settings_after_new_year(days: int) -> Settings:
    return replace(
        NEW_YEAR_SETTINGS, clock=NEW_YEAR_SETTINGS.clock + timedelta(days=days)
    )


def _create_storage(spark: SparkSession) -> tuple[ReportStore, Outbox]:
    return _open_storage(spark, new_workspace(spark, "job"))


def _open_storage(spark: SparkSession, workspace: str) -> tuple[ReportStore, Outbox]:
    return ReportStore(spark, f"{workspace}/report"), Outbox(
        spark, f"{workspace}/outbox"
    )


def _summarize_model(session: SparkSession, target: str, model: str) -> DataFrame:
    """Return a published model's catalog metadata, row count and total amount in the given session."""
    table_metadata = session.catalog.getTable(get_qualified_name(target, model))
    return session.table(get_qualified_name(target, model)).agg(
        *named_columns(
            model=literal(model),
            layer=literal(table_metadata.database.removeprefix(f"{target}_")),
            materialized=literal(
                "view" if table_metadata.tableType == "VIEW" else "table"
            ),
            row_count="count(*)",
            amount_eur=_MODEL_AMOUNTS[model],
        )
    )


def _summarize_run(result: RunResult) -> dict:
    return {
        "report_date": result.report_date,
        "freshness": result.freshness,
        "outcome": result.outcome,
        "failed_checks": result.count_checks(ERROR),
        "warned_checks": result.count_checks(WARN),
        "failures": (
            sum(check.failures for check in result.checks) if result.checks else None
        ),
        "action": result.action,
        "text": result.text,
    }


def _summarize_storage(store: ReportStore, outbox: Outbox) -> dict:
    """Return the stored report totals, the outbox row count and the latest alert."""
    summary_df = union_all([store.read(), outbox.read()]).agg(
        *named_columns(
            report_rows="count_if(action IS NULL)",
            meta_spend_eur=money_sum("meta_spend_eur"),
            revenue_eur=money_sum("revenue_eur"),
            new_customers="ifnull(sum(new_customers), 0)",
            outbox_rows="count(action)",
            action="max_by(action, report_date) FILTER (WHERE action IS NOT NULL)",
            text="max_by(text, report_date) FILTER (WHERE action IS NOT NULL)",
        )
    )
    return summary_df.first().asDict()
