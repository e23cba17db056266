"""Test compaction, rollback and catalog publishing, including crash recovery and reruns."""

from datetime import UTC, datetime, timedelta
from uuid import uuid4

import pytest

from roaslake.operators.loads import filter_loaded_as_of
from roaslake.operators.report import build_report_from_raw
from roaslake.operators.staging import stage_orders
from roaslake.plans.build import MODEL_LAYERS, VIEWS
from roaslake.plans.catalog import get_qualified_name, publish_models
from roaslake.plans.maintenance import (
    ARCHIVE,
    QUARANTINE,
    compact_history,
    roll_back_loads,
)
from roaslake.plans.models import InputLocations, Models
from roaslake.plans.refresh import IncrementalReport
from roaslake.queries.dataset import WEEK_LATER_SETTINGS
from roaslake.sources.raw import ADS, SHOP, read_source
from roaslake.sources.report_store import ReportStore
from roaslake.sources.tables import AppendTable, RevisableTable
from tests.awkward_tables import EdgeCaseRowGenerator
from tests.support import assert_same_rows, crash_at_publish, make_df, order, raw_orders

ROWS = {
    SHOP: EdgeCaseRowGenerator(seed=7).orders(400),
    ADS: EdgeCaseRowGenerator(seed=7).insights(400),
}


@pytest.fixture
def raw_tables(spark, tmp_path):
    tables = {}
    for source, rows in ROWS.items():
        tables[source] = RevisableTable(
            spark, f"{tmp_path}/{source.name}", source.schema
        )
        tables[source].append(make_df(spark, rows, source.schema))
    return tables


def test_compaction_preserves_rows_and_staging_results_after_cutoff(
    spark, tmp_path, raw_tables
):
    table = raw_tables[SHOP]
    now = datetime(2025, 11, 15, tzinfo=UTC)
    before_df = table.read()
    with crash_at_publish("shop"):
        compact_history(table, SHOP, now)
    assert table.read().count() == len(ROWS[SHOP]) and table.shelved(ARCHIVE).isEmpty()

    compact_history(table, SHOP, now)
    compacted_location = table.rows_location
    compact_history(table, SHOP, now)

    after_df = read_source(spark, SHOP, f"{tmp_path}/shop")
    assert table.rows_location == compacted_location and after_df.count() < len(
        ROWS[SHOP]
    )
    assert_same_rows(
        *(df.fillna(-1.0) for df in (after_df.union(table.shelved(ARCHIVE)), before_df))
    )
    for as_of in (now - timedelta(days=28), WEEK_LATER_SETTINGS.clock):
        assert_same_rows(
            *(
                stage_orders(filter_loaded_as_of(raw_df, as_of))
                for raw_df in (after_df, before_df)
            )
        )


def test_compaction_handles_empty_table(spark, tmp_path):
    table = RevisableTable(spark, str(tmp_path), SHOP.schema)
    for _ in range(2):
        compact_history(table, SHOP, WEEK_LATER_SETTINGS.clock)
        table.append(raw_orders(spark))
    assert table.read().isEmpty()


def test_rollback_matches_full_rebuild_without_bad_loads(spark, tmp_path, raw_tables):
    store = ReportStore(spark, f"{tmp_path}/report")
    period = WEEK_LATER_SETTINGS.period
    report = IncrementalReport(f"{tmp_path}/state", store)
    report.refresh(raw_tables[SHOP].read(), raw_tables[ADS].read(), period)
    original_report_df = store.read()
    bad_load_ids = {
        source: sorted({row[-1] for row in rows})[::3] for source, rows in ROWS.items()
    }

    def make_source_df(source, bad_loads):
        rows = [
            row
            for row in ROWS[source]
            if (row[-1] in bad_load_ids[source]) == bad_loads
        ]
        return make_df(spark, rows, source.schema)

    for table_name in ("orders", "daily_orders"):
        with crash_at_publish(table_name):
            roll_back_loads(raw_tables, report, bad_load_ids, period)
    changes_df = roll_back_loads(raw_tables, report, bad_load_ids, period)

    valid_dfs = [make_source_df(source, bad_loads=False) for source in (SHOP, ADS)]
    assert_same_rows(
        store.read(), build_report_from_raw(*valid_dfs, WEEK_LATER_SETTINGS)
    )
    assert_same_rows(
        report.totals[SHOP].records.read(),
        stage_orders(valid_dfs[0], with_load_id=True),
    )
    assert {row.change for row in changes_df.collect()} == {"removed", "restored"}
    for source, table in raw_tables.items():
        assert table.read().count() == make_source_df(source, bad_loads=False).count()
        assert (
            table.shelved(QUARANTINE).count()
            == make_source_df(source, bad_loads=True).count()
        )

    report.refresh(
        *(table.shelved(QUARANTINE) for table in raw_tables.values()), period
    )
    assert_same_rows(store.read(), original_report_df)


def test_published_views_reflect_new_loads_in_other_sessions(
    spark, tmp_path, raw_tables
):
    def make_models(session):
        return Models(
            session,
            InputLocations(f"{tmp_path}/shop", f"{tmp_path}/ads"),
            WEEK_LATER_SETTINGS,
        )

    target = f"target_{uuid4().hex}"
    initial_models = make_models(spark)
    publish_models(initial_models, target)
    raw_tables[SHOP].append(raw_orders(spark, order(1000, customer=1000)))

    other_session = spark.newSession()
    for model in MODEL_LAYERS:
        expected_df = getattr(
            make_models(other_session) if model in VIEWS else initial_models, model
        )
        assert_same_rows(
            other_session.table(get_qualified_name(target, model)), expected_df
        )
        table_type = other_session.catalog.getTable(
            get_qualified_name(target, model)
        ).tableType
        assert (table_type == "VIEW") == (model in VIEWS)

    publish_models(make_models(spark), target)
    republished_df = spark.newSession().table(f"{target}_marts.daily_performance")
    assert_same_rows(republished_df, make_models(spark).daily_performance)


def test_views_can_be_published_before_first_load(spark, tmp_path):
    target = f"target_{uuid4().hex}"
    inputs = InputLocations(f"{tmp_path}/shop", f"{tmp_path}/ads")
    for name in ("shop", "ads"):
        (tmp_path / name).mkdir()
    publish_models(Models(spark, inputs, WEEK_LATER_SETTINGS), target)
    AppendTable(spark, inputs.orders, SHOP.schema).append(raw_orders(spark, order(1)))
    assert (
        spark.newSession().table(get_qualified_name(target, "daily_orders")).count()
        == 1
    )
