"""Queries that incrementally update tables with a week of new loads and track change history."""

from pyspark.sql import DataFrame, SparkSession

from roaslake.frames import run_in_parallel, union_all
from roaslake.functions.loads import LOAD_ID
from roaslake.functions.money import round_money, money_sum
from roaslake.functions.sql import literal, named_columns
from roaslake.operators import staging
from roaslake.operators.loads import get_completed_loads, count_rows_per_load
from roaslake.operators.reconcile import mark_restated_days
from roaslake.plans import ingest, maintenance
from roaslake.plans.current import CurrentRecords
from roaslake.plans.models import Models
from roaslake.plans.refresh import FirstOrderTable, IncrementalReport
from roaslake.queries.dataset import load_history_models, incoming, table
from roaslake.sources.folders import new_workspace
from roaslake.sources.raw import ADS, SHOP, Source
from roaslake.sources.report_store import ReportStore
from roaslake.sources.tables import AppendTable, RevisableTable, SnapshotTable


def quarantine_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid landing file lines, with their location and rejection reason."""
    location = new_workspace(spark, "quarantine")
    quarantine = AppendTable(spark, location, ingest.REJECTED_LINES_SCHEMA)
    lines_by_source = {
        SHOP: table(spark, data_dir, "order_file_lines"),
        ADS: table(spark, data_dir, "insight_file_lines"),
    }
    ingest.quarantine_lines(lines_by_source, quarantine)
    return quarantine.read()


def append_new_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the incoming loads twice into copies of the raw tables and count the stored rows."""
    history_models = load_history_models(spark, data_dir)
    incoming_models = incoming(spark, data_dir)

    def ingest_twice(source: Source) -> DataFrame:
        raw_table = AppendTable(spark, new_workspace(spark, source.name), source.schema)
        raw_table.append(history_models.raw(source))
        first_ingest_result = ingest.append_new_loads(
            raw_table, incoming_models.raw(source)
        )
        ingest.append_new_loads(raw_table, incoming_models.raw(source))
        stored_counts = count_rows_per_load(raw_table.read()).withColumnRenamed(
            "row_count", "stored_rows"
        )
        return first_ingest_result.join(stored_counts, LOAD_ID, "left").selectExpr(
            f"{literal(source.name)} AS source",
            f"{LOAD_ID} AS load_id",
            "row_count AS offered_rows",
            "outcome",
            "stored_rows",
        )

    return union_all(
        run_in_parallel(spark, lambda: ingest_twice(SHOP), lambda: ingest_twice(ADS))
    )


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming orders and return the current records with their change type."""
    return _merge_incoming(spark, data_dir, SHOP)


def merge_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a reloaded insights window and return the current records with their change type."""
    return _merge_incoming(spark, data_dir, ADS)


def refresh_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored first order dates from the incoming orders and return the changed customers."""
    first_orders = FirstOrderTable(spark, new_workspace(spark, "first-orders"))
    first_orders.update(load_history_models(spark, data_dir).raw_orders)
    return first_orders.update(incoming(spark, data_dir).raw_orders)


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the report from the incoming loads only and return it with each day's change type."""
    workspace = new_workspace(spark, "refresh")
    store = ReportStore(spark, f"{workspace}/report")
    report = IncrementalReport(f"{workspace}/state", store)
    history_models = load_history_models(spark, data_dir)
    incoming_models = incoming(spark, data_dir)
    report.refresh(
        history_models.raw_orders, history_models.raw_insights, history_models.period
    )
    previous_report = store.read()
    report.refresh(
        incoming_models.raw_orders, incoming_models.raw_insights, incoming_models.period
    )
    return mark_restated_days(store.read(), previous_report)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the order change history (SCD Type 2), with each version's valid load range."""
    versions = staging.build_order_version_history(
        load_history_models(spark, data_dir).raw_orders
    )
    history_table = SnapshotTable(
        spark, new_workspace(spark, "order-history"), versions.schema.toDDL()
    )
    history_table.replace(versions)
    return history_table.read()


def rollback_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back every load not logged as completed and return the reverted records."""
    workspace = new_workspace(spark, "rollback")
    models = load_history_models(spark, data_dir)
    report = IncrementalReport(
        f"{workspace}/state", ReportStore(spark, f"{workspace}/report")
    )

    def find_incomplete_load_ids(source: Source) -> list[str]:
        completed_loads = get_completed_loads(
            table(spark, data_dir, "load_log"), source
        ).select("load_id")
        ingested_loads = models.raw(source).select(LOAD_ID).distinct()
        return [
            load_id for (load_id,) in ingested_loads.subtract(completed_loads).collect()
        ]

    raw_tables, load_ids, _ = run_in_parallel(
        spark,
        lambda: {source: _copy_raw_table(models, source) for source in (SHOP, ADS)},
        lambda: {source: find_incomplete_load_ids(source) for source in (SHOP, ADS)},
        lambda: report.refresh(models.raw_orders, models.raw_insights, models.period),
    )
    return maintenance.roll_back_loads(raw_tables, report, load_ids, models.period)


def compact_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive versions superseded before the lookback window and count retained rows per load."""
    models = load_history_models(spark, data_dir)

    def compact(source: Source) -> DataFrame:
        raw_table = _copy_raw_table(models, source)
        maintenance.compact_history(raw_table, source, models.settings.clock)
        retained_rows = raw_table.read().select(
            LOAD_ID,
            *named_columns(is_kept="true", euros=round_money(source.amount_column)),
        )
        return (
            union_all([retained_rows, raw_table.shelved(maintenance.ARCHIVE)])
            .groupBy(*named_columns(source=literal(source.name), load_id=LOAD_ID))
            .agg(
                *named_columns(
                    rows_before="count(*)",
                    kept_rows="count(is_kept)",
                    archived_rows="count_if(is_kept IS NULL)",
                    kept_amount_eur=money_sum("euros"),
                )
            )
        )

    return union_all(
        run_in_parallel(spark, lambda: compact(SHOP), lambda: compact(ADS))
    )


def _copy_raw_table(models: Models, source: Source) -> RevisableTable:
    raw_table = RevisableTable(
        models.spark, new_workspace(models.spark, source.name), source.schema
    )
    raw_table.append(models.raw(source))
    return raw_table


def _merge_incoming(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    records = CurrentRecords(
        spark, source, new_workspace(spark, f"current-{source.name}")
    )
    records.merge(load_history_models(spark, data_dir).raw(source))
    previous_version = records.version()
    records.merge(incoming(spark, data_dir).raw(source))
    return records.read_with_change(since=previous_version)
