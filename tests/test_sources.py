from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from roaslake.operators.staging import stage_orders
from roaslake.plans.models import InputLocations, Models
from roaslake.queries.dataset import NEW_YEAR_SETTINGS
from roaslake.sources.folders import new_workspace, get_shared_root
from roaslake.sources.raw import SHOP, SchemaError, conform_to_schema, read_source
from roaslake.sources.report_store import (
    REPORT_COLUMNS,
    ReportStore,
    export_csv,
    read_csv_export,
    read_report,
)
from roaslake.sources.tables import AppendTable, SnapshotTable
from tests.support import (
    assert_same_rows,
    make_df,
    order,
    raw_orders,
    make_report,
    collect_sorted_rows,
)


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    return spark.range(0, 8, numPartitions=4).selectExpr(
        "if(id < 7, id, raise_error('boom')) id"
    )


def test_read_source_unions_paths_and_catalog_tables(spark, tmp_path):
    raw_orders(spark, order(1)).selectExpr("'extra' AS note", "*").write.parquet(
        f"{tmp_path}/a"
    )
    string_id_schema = SHOP.schema.replace("order_id bigint", "order_id string")
    make_df(spark, [order("web-2")], string_id_schema).createOrReplaceTempView(
        "more_orders"
    )

    df = read_source(spark, SHOP, f"{tmp_path}/a", "more_orders")

    assert df.columns == list(SHOP.columns)
    assert collect_sorted_rows(df, "order_id") == [("1",), ("web-2",)]


def test_empty_input_yields_zero_report_and_missing_path_raises(spark, tmp_path):
    report_df = Models(
        spark, InputLocations(str(tmp_path), str(tmp_path)), NEW_YEAR_SETTINGS
    ).daily_performance
    assert collect_sorted_rows(report_df, "meta_spend_eur", "orders") == [(0, 0)] * 365
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_source(spark, SHOP, f"{tmp_path}/typo")


def test_integer_ids_are_normalized_across_column_types(spark, tmp_path):
    orders_df = raw_orders(spark, order(0, customer=70), order(7, customer=70))
    cast_templates = [
        "{}",
        "CAST({} AS decimal(38,9))",
        "decimal({})",
        "string({}) || '.000000000'",
    ]
    paths = [f"{tmp_path}/{index}" for index in range(len(cast_templates))]
    for path, template in zip(paths, cast_templates):
        id_exprs = (
            f"{template.format(name)} AS {name}" for name in orders_df.columns[:2]
        )
        orders_df.selectExpr(*id_exprs, *orders_df.columns[2:]).write.parquet(path)
    for input_paths in (paths, paths[1:2]):
        staged_df = stage_orders(read_source(spark, SHOP, *input_paths))
        assert collect_sorted_rows(staged_df, "order_id", "customer_id") == [
            ("0", "70"),
            ("7", "70"),
        ]


def test_read_report_returns_empty_for_missing_path_or_table(spark, tmp_path):
    for location in (f"{tmp_path}/report", "never_built", "no_schema.never_built"):
        assert read_report(spark, location).isEmpty()


def test_conform_to_schema_rejects_missing_required_columns(spark):
    with pytest.raises(SchemaError, match="customer_id, total_price"):
        conform_to_schema(raw_orders(spark).drop("total_price", "customer_id"), SHOP)


def test_conform_to_schema_rejects_non_timestamp_created_at(spark):
    with pytest.raises(SchemaError, match="created_at"):
        conform_to_schema(
            make_df(spark, [], SHOP.schema.replace("timestamp_ntz", "string")), SHOP
        )


def test_timezone_aware_timestamps_are_read_as_utc(spark):
    created_at = datetime(2025, 1, 1, 23, 30, tzinfo=UTC)
    tz_aware_df = make_df(
        spark, [(1, 1, created_at, 1.0, None, "1")], SHOP.schema.replace("_ntz", "")
    )
    assert conform_to_schema(
        tz_aware_df, SHOP
    ).first().created_at == created_at.replace(tzinfo=None)


def test_snapshot_replace_overwrites_all_rows_and_keeps_previous_version_readable(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), "id long")
    assert table.read().isEmpty()
    table.replace(spark.range(3))
    previous_df = table.read()
    table.replace(spark.range(10, 11))

    assert collect_sorted_rows(table.read()) == [(10,)]
    assert previous_df.count() == 3


def test_failed_write_leaves_tables_unchanged(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/snapshots", "id long")
    append_table = AppendTable(spark, f"{tmp_path}/batches", "id long")
    for table, write in (
        (snapshot_table, snapshot_table.replace),
        (append_table, append_table.append),
    ):
        write(spark.range(100, 101))
        with pytest.raises(Exception, match="boom"):
            write(make_failing_df(spark))
        assert collect_sorted_rows(table.read()) == [(100,)]


def test_snapshot_replace_rejects_existing_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id long")
    table.replace(spark.range(1), version=1)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(5), version=1)
    assert table.read().count() == 1


def test_append_rejects_incompatible_schema(spark, tmp_path):
    with pytest.raises(AnalysisException):
        AppendTable(spark, str(tmp_path), "id long").append(
            spark.sql("SELECT 'x' AS id")
        )


def test_appends_are_idempotent_by_label_or_key(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    table.append(spark.range(2), label="first")
    table.append(spark.range(2), label="first")
    table.append_missing(spark.range(3), ["id"])
    table.append_missing(spark.range(3), ["id"])

    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert len(list(tmp_path.iterdir())) == 2


def test_parquet_reader_ignores_uncommitted_files(spark, tmp_path):
    AppendTable(spark, str(tmp_path), "id long").append(spark.range(1))
    spark.range(5).write.parquet(f"{tmp_path}/_draft-abandoned")
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_read_report_accepts_path_or_catalog_table(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path), catalog_table="published_report")
    assert read_report(spark, str(tmp_path)).isEmpty()
    for days in (1, 2):
        store.replace(make_report(spark, *[(1, 2, 3, 4)] * days))
        for location in (str(tmp_path), store.path(days), "published_report"):
            assert read_report(spark, location).count() == days


def test_export_csv_writes_single_sorted_file_with_full_precision(spark, tmp_path):
    csv_path = tmp_path / "report.csv"
    report_df = make_report(spark, (30_000_000, 0.01, 1, 0), (0, 0, 0, 2))
    export_csv(make_report(spark, *[(1, 1, 1, 1)] * 5), str(csv_path))
    export_csv(report_df.orderBy("report_date", ascending=False), str(csv_path))

    assert csv_path.read_text().splitlines() == [
        ",".join(REPORT_COLUMNS),
        "2025-01-01,30000000.00,0.01,1,0,0.000000000,,0.000000000,,0,0,0,0",
        "2025-01-02,0.00,0.00,0,2,,0.000000000,0.000000000,15000000.000000000,0,0,0,0",
    ]
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["report.csv"]
    exported_df = read_csv_export(spark, str(csv_path))
    assert collect_sorted_rows(exported_df, "row_no", "day(report_date)") == [
        (1, 1),
        (2, 2),
    ]
    assert_same_rows(exported_df.drop("row_no"), report_df)


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_new_workspace_returns_unique_path_under_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_workspace(session, "report")
    second = new_workspace(session, "report")
    assert first.startswith("hdfs:///shared/report-") and first != second


def test_get_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session("yarn", {}))
