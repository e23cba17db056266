"""Test that incremental state matches a full rebuild across batches, replays and crashes."""

import pytest

from roaslake.operators.customers import first_orders
from roaslake.operators.report import build_report_from_raw
from roaslake.operators.staging import stage_orders
from roaslake.plans.current import CurrentRecords
from roaslake.plans.refresh import FirstOrderTable, IncrementalReport, SpendTotals
from roaslake.queries.dataset import WEEK_LATER_SETTINGS
from roaslake.sources import changelog
from roaslake.sources.raw import SHOP, SchemaError
from roaslake.sources.report_store import ReportStore
from tests.awkward_tables import EdgeCaseRowGenerator
from tests.support import (
    assert_same_rows,
    crash_at_publish,
    make_df,
    make_insight,
    jan,
    load,
    order,
    raw_insights,
    raw_orders,
    collect_sorted_rows,
)


def test_merge_writes_only_changed_rows(spark, tmp_path):
    records = CurrentRecords(spark, SHOP, str(tmp_path), buckets=2)
    assert records.read().isEmpty()
    records.merge(
        raw_orders(spark, *(order(n, price=10.002) for n in (None, 1, 2, 3, 4)))
    )
    records.merge(
        raw_orders(
            spark,
            order(None, price=11.0),
            order(1, price=99.0, load_id=load(1)),
            order(2, price=10.001, code="LOSES THE TIE"),
            order(3, load_id=load(3)),
            order(5),
        )
    )

    assert collect_sorted_rows(
        records.read_with_change(since=1), "order_id", "load_id", "change"
    ) == [
        (None, load(2), "updated"),
        ("1", load(2), "unchanged"),
        ("2", load(2), "unchanged"),
        ("3", load(3), "unchanged"),
        ("4", load(2), "unchanged"),
        ("5", load(2), "inserted"),
    ]
    written_df = spark.read.parquet(f"{tmp_path}/part=change-2")
    assert collect_sorted_rows(written_df, "order_id") == [(None,), (3,), (5,)]


def test_noop_batch_writes_no_records_but_refreshes_stale_totals(spark, tmp_path):
    totals = SpendTotals(spark, str(tmp_path))
    batch_df = raw_insights(spark, make_insight(1))
    totals.update(raw_insights(spark))
    assert not any(path.is_file() for path in tmp_path.rglob("*"))

    with crash_at_publish("daily_spend"):
        totals.update(batch_df)
    totals.update(raw_insights(spark))
    assert collect_sorted_rows(totals.read(), "spend_eur") == [(10,)]

    paths_before = sorted(tmp_path.rglob("*"))
    totals.update(batch_df)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_bucket_count_scales_with_data_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "BUCKET_BYTES", 20_000)
    log = changelog.ChangeLog(spark, f"{tmp_path}/log", ["id"], condense=lambda df: df)

    def append_batch(version, start, stop):
        batch_df = spark.range(start, stop, numPartitions=1).selectExpr(
            "id", "xxhash64(id) AS noise"
        )
        batch_df.write.parquet(f"{tmp_path}/batch-{version}")
        log.append(spark.read.parquet(f"{tmp_path}/batch-{version}"), version)
        return log.buckets()

    first = append_batch(1, 0, 3000)
    second = append_batch(2, 3000, 3010)
    third = append_batch(3, 3010, 20_000)
    assert 1 < first == second and third > 2 * first
    counts_df = log.read(since=1).groupBy("is_recent").count()
    assert collect_sorted_rows(counts_df) == [(False, 3000), (True, 17_000)]
    assert collect_sorted_rows(log.lookup(spark.range(0, 30_000, 9000)), "id") == [
        (0,),
        (9000,),
        (18_000,),
    ]


def test_merge_does_not_rebucket_state_within_size_limit(spark, tmp_path, monkeypatch):
    raw_orders(spark, order(None), order(1)).coalesce(1).write.parquet(
        f"{tmp_path}/first"
    )
    raw_orders(spark, order(None), order(2)).coalesce(1).write.parquet(
        f"{tmp_path}/second"
    )
    records = CurrentRecords(spark, SHOP, f"{tmp_path}/state", buckets=1)
    records.merge(spark.read.parquet(f"{tmp_path}/first"))
    stored_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("state/*/*.parquet")
    )

    monkeypatch.setattr(changelog, "BUCKET_BYTES", stored_bytes)
    records.merge(spark.read.parquet(f"{tmp_path}/second"))

    assert not list(tmp_path.glob("state/part=base-*"))
    assert collect_sorted_rows(records.read(), "order_id") == [(None,), ("1",), ("2",)]


def test_empty_batch_leaves_large_state_unchanged(spark, tmp_path, monkeypatch):
    store = ReportStore(spark, f"{tmp_path}/report")
    report = IncrementalReport(f"{tmp_path}/state", store, buckets=2)
    orders_df = raw_orders(spark, order(1))
    insights_df = raw_insights(spark, make_insight(1))
    report.refresh(orders_df, insights_df, WEEK_LATER_SETTINGS.period)
    before_df = store.read()

    monkeypatch.setattr(changelog, "BUCKET_BYTES", 2000)
    report.refresh(
        orders_df.filter("false"),
        insights_df.filter("false"),
        WEEK_LATER_SETTINGS.period,
    )

    assert [totals.records.version() for totals in report.totals.values()] == [1, 1]
    assert_same_rows(store.read(), before_df)


def test_merge_rejects_mismatched_column_types(spark, tmp_path):
    records = CurrentRecords(spark, SHOP, str(tmp_path), buckets=2)
    records.merge(raw_orders(spark, order(1)))
    with pytest.raises(SchemaError):
        records.merge(
            make_df(spark, [order("a", "b")], SHOP.schema.replace("bigint", "string"))
        )


def test_reopening_state_with_different_time_zone_raises(spark, tmp_path):
    FirstOrderTable(spark, str(tmp_path), time_zone="Europe/Berlin")
    with pytest.raises(ValueError, match="Europe/Berlin"):
        FirstOrderTable(spark, str(tmp_path), time_zone="UTC")


def test_state_restored_without_catalog_entry_preserves_bucketing(spark, tmp_path):
    CurrentRecords(spark, SHOP, f"{tmp_path}/old", buckets=3).merge(
        raw_orders(spark, *map(order, range(20)))
    )
    (tmp_path / "old").rename(tmp_path / "restored")

    restored = CurrentRecords(spark, SHOP, f"{tmp_path}/restored", buckets=5)
    restored.merge(raw_orders(spark, *(order(n, price=11.0) for n in range(20))))

    assert (
        collect_sorted_rows(restored.read_with_change(since=1), "change")
        == [("updated",)] * 20
    )


def test_first_order_update_handles_date_changes_and_removed_customers(spark, tmp_path):
    table = FirstOrderTable(spark, str(tmp_path), buckets=2)
    assert table.read().isEmpty()
    initial_rows = [
        order(1, 1, at=5),
        order(2, 2, at=5),
        order(3, 2, at=8),
        order(4, 3),
        order(5, 4),
    ]
    new_rows = [
        order(6, customer=1, at=2),
        order(2, customer=None, at=5, load_id=load(9)),
        order(4, customer=5, at=None, load_id=load(9)),
        order(7, customer=4, at=7),
    ]
    table.update(raw_orders(spark, *initial_rows))

    assert collect_sorted_rows(table.update(raw_orders(spark, *new_rows))) == [
        ("1", "moved", jan(5), jan(2)),
        ("2", "moved", jan(5), jan(8)),
        ("3", "removed", jan(1), None),
        ("5", "added", None, None),
    ]
    assert_same_rows(
        table.read(),
        first_orders(stage_orders(raw_orders(spark, *initial_rows, *new_rows))),
    )


def test_sum_reverts_to_null_when_all_values_are_retracted(spark, tmp_path):
    totals = SpendTotals(spark, str(tmp_path), buckets=2)
    totals.update(raw_insights(spark, make_insight(1, spend=5.0)))
    totals.update(
        raw_insights(spark, make_insight(1, spend=None, clicks=0, load_id=load(3)))
    )
    assert collect_sorted_rows(totals.read()) == [(jan(1), None, 100, 0, 1)]


def test_report_matches_full_rebuild_after_crashes_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    generator = EdgeCaseRowGenerator(seed=5)
    orders = generator.orders(600)
    insights = generator.insights(600)
    store = ReportStore(spark, f"{tmp_path}/report")
    monkeypatch.setattr(changelog, "MAX_LIVE_PARTS", 2)

    def refresh(batch_index):
        IncrementalReport(f"{tmp_path}/state", store, buckets=2).refresh(
            raw_orders(spark, *orders[batch_index::4]),
            raw_insights(spark, *insights[batch_index::4]),
            WEEK_LATER_SETTINGS.period,
        )

    refresh(0)
    for batch_index, table_name in ((1, "customer_days"), (2, "daily_orders")):
        with crash_at_publish(table_name):
            refresh(batch_index)
    assert store.version() == 1
    refresh(2)
    refresh(3)

    raw_dfs = raw_orders(spark, *orders), raw_insights(spark, *insights)
    assert_same_rows(store.read(), build_report_from_raw(*raw_dfs, WEEK_LATER_SETTINGS))
    compacted_tables = {
        base_dir.parent.name for base_dir in tmp_path.glob("state/*/part=base-*")
    }
    assert compacted_tables == {"orders", "customer_days", "insights"}
