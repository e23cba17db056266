"""Test the physical plan properties that let the jobs scale to large, skewed data."""

import re

import pytest

from roaslake.frames import broadcast_if_small, materialize, union_all
from roaslake.operators.checks import ORDER_CHECKS
from roaslake.operators.customers import with_first_order
from roaslake.operators.daily import daily_orders
from roaslake.operators.staging import stage_orders
from roaslake.plans.build import build_models, check_models
from roaslake.plans.current import CurrentRecords
from roaslake.plans.refresh import OrderHistory
from roaslake.queries import alerts, analysis, estimates, quality, report, steps
from roaslake.queries.dataset import load_history_models
from roaslake.session import session_options
from roaslake.sources.changelog import ChangeLog
from roaslake.sources.raw import SHOP
from roaslake.sources.report_store import ReportStore
from tests.support import (
    assert_same_rows,
    jan,
    load,
    order,
    raw_orders,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, options):
        yield


@pytest.fixture
def executed_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return strip_initial_plans(capsys.readouterr().out)

    return run_and_explain


def strip_initial_plans(explain_output):
    """Remove the initial AQE plans of the query and its subqueries, keeping the executed plans."""
    plan_lines, initial_plan_depth = [], None
    for line in explain_output.splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if initial_plan_depth is not None and depth > initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        plan_lines.append(line)
    return "\n".join(plan_lines)


def count_shuffles(plan):
    return len(re.findall(r"[+:]- Exchange hashpartitioning", plan))


@pytest.mark.parametrize(
    ("query", "scans", "most_shuffles"),
    [
        (report.stage_orders, 1, 1),
        (report.daily_orders, 1, 3),
        (report.orders_with_first_order, 1, 3),
        (steps.ordered_report, 2, 5),
        (quality.checkout_gaps, 1, 2),
        (analysis.late_orders, 1, 2),
        (analysis.campaign_trailing_spend, 1, 2),
        (analysis.campaign_efficiency, 1, 3),
        (analysis.period_performance, 2, 6),
        (analysis.roas_without_discounts, 2, 6),
        (analysis.discount_code_performance, 1, 6),
        (analysis.customer_lifetime, 2, 7),
        (estimates.approx_frequent_keys, 1, 2),
        (alerts.alert_replay, 5, 8),
    ],
)
def test_queries_limit_scans_and_shuffles_and_avoid_python_udfs(
    spark, small_tables, executed_plan, query, scans, most_shuffles
):
    plan = executed_plan(query(spark, small_tables))
    assert plan.count("FileScan") == scans
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_checks_quarantine_and_totals_share_one_staging_shuffle(
    spark, small_tables, executed_plan
):
    orders_df = report.stage_orders(spark, small_tables)
    valid_df, invalid_df = ORDER_CHECKS.split(orders_df)
    plan = executed_plan(
        union_all([ORDER_CHECKS.run(orders_df), invalid_df, daily_orders(valid_df)])
    )
    assert plan.count("FileScan") == 1


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, small_tables, executed_plan
):
    plan = executed_plan(report.stage_orders(spark, small_tables))
    assert plan.index("Exchange") < plan.index("partial_max")


def test_source_freshness_reads_only_load_id_column(spark, small_tables, executed_plan):
    plan = executed_plan(quality.source_freshness(spark, small_tables))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<_dlt_load_id:string>"] * 2


def test_report_period_filter_is_pushed_down_to_insights_scan(
    spark, small_tables, executed_plan
):
    plan = executed_plan(steps.ordered_report(spark, small_tables))
    assert "GreaterThanOrEqual(date,2025-01-01)" in plan


def test_hot_and_null_customer_keys_do_not_skew_partitions(spark):
    raw_df = spark.range(30_000).selectExpr(
        "id AS order_id",
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS customer_id",
        "TIMESTAMP_NTZ '2025-01-01 12:00:00' AS created_at",
        "1d AS total_price",
        "'' AS discount_code",
        "'1' AS _dlt_load_id",
    )
    enriched_df = with_first_order(stage_orders(raw_df))
    tasks_pdf = enriched_df.selectExpr(
        "spark_partition_id() AS task", "first_order_date"
    ).toPandas()
    assert tasks_pdf.task.value_counts().max() < 1.1 * 30_000 / 8


@pytest.mark.parametrize("buckets", [3, 16])
def test_stored_state_is_never_shuffled(spark, tmp_path, executed_plan, buckets):
    log = ChangeLog(
        spark, str(tmp_path), ["id"], condense=lambda df: df, buckets=buckets
    )
    log.append(spark.range(100), version=1)
    log.append(spark.range(50, 150), version=2)

    assert count_shuffles(executed_plan(log.read().groupBy("id").count())) == 0
    matched_df = log.lookup(spark.range(45, 55))
    join_to_scan_match = re.search(
        r"SortMergeJoin.*?FileScan", executed_plan(matched_df), re.DOTALL
    )
    assert "Exchange" not in join_to_scan_match.group()
    assert matched_df.count() == 15


def test_lookup_pushes_down_key_ranges_to_single_scan(
    spark, tmp_path, executed_plan, monkeypatch
):
    log = ChangeLog(spark, str(tmp_path), ["id"], condense=lambda df: df, buckets=2)
    log.append(spark.range(1000).selectExpr("nullif(id, 0) AS id"), version=1)
    monkeypatch.setattr("roaslake.sources.changelog.BUCKET_BYTES", 100)

    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(log.lookup(spark.range(5, 8).union(spark.range(900, 902))))
    assert plan.count("FileScan") == 1
    for low, high in ((5, 7), (900, 901)):
        assert f"And(GreaterThanOrEqual(id,{low}),LessThanOrEqual(id,{high}))" in plan


def test_sparse_key_lookup_caps_range_filters_and_skips_largest_gaps(
    spark, tmp_path, executed_plan, monkeypatch
):
    log = ChangeLog(spark, str(tmp_path), ["id"], condense=lambda df: df, buckets=2)
    log.append(spark.range(20_000).selectExpr("nullif(id, 0) AS id"), version=1)
    monkeypatch.setattr("roaslake.sources.changelog.BUCKET_BYTES", 100)
    ids_df = spark.range(0, 8001, 100).union(spark.range(12_000, 20_000, 100))
    lookup_keys_df = ids_df.selectExpr("nullif(id, 0) AS id")

    with session_options(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        matched_df = log.lookup(lookup_keys_df)
        plan = executed_plan(matched_df)
    assert plan.count("GreaterThanOrEqual(id,") == 8
    assert "LessThanOrEqual(id,8000)" in plan and "GreaterThanOrEqual(id,12000)" in plan
    assert_same_rows(matched_df.select("id"), lookup_keys_df)


def test_large_batch_is_scanned_once_and_merged_without_shuffling_state(
    spark, tmp_path, executed_plan, monkeypatch
):
    raw_orders(spark, *map(order, range(2000))).write.parquet(f"{tmp_path}/batch")
    batch_df = spark.read.parquet(f"{tmp_path}/batch")
    records = CurrentRecords(spark, SHOP, f"{tmp_path}/state", buckets=2)
    records.merge(batch_df.where("order_id % 2 = 0"))

    appended_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(type(batch_df), "collect", None)
        patch.setattr(
            ChangeLog, "append", lambda _, df, *args, **kwargs: appended_dfs.append(df)
        )
        records.merge(batch_df)

    plan = executed_plan(*appended_dfs)
    assert plan.count("FileScan") == 3
    above_join, below_join = plan.split("SortMergeJoin")
    assert (
        count_shuffles(above_join)
        == count_shuffles(below_join.split("FileScan")[-2])
        == 0
    )
    assert collect_sorted_rows(*appended_dfs, "order_id") == [
        (order_id,) for order_id in range(1, 2000, 2)
    ]


def test_first_order_changes_scan_state_once_for_large_batch(
    spark, tmp_path, executed_plan
):
    history = OrderHistory(spark, str(tmp_path), buckets=2)
    initial_rows = [
        order(1, 1, at=5),
        order(2, 2, at=5),
        order(3, 3),
        order(None, 4),
        order(4, 5),
    ]
    new_rows = [
        *[order(5, customer=1, at=2)] * 2,
        order(2, customer=None, at=5, load_id=load(9)),
        order(None, customer=6, at=None, load_id=load(9)),
        order(6, customer=5, at=7),
    ]
    for batch in (initial_rows, new_rows):
        history.orders.merge(raw_orders(spark, *batch))
        history.catch_up()

    changes_df = history.first_order_changes(since=1)
    assert collect_sorted_rows(changes_df) == [
        ("1", "moved", jan(5), jan(2)),
        ("2", "removed", jan(5), None),
        ("4", "removed", jan(1), None),
        ("6", "added", None, None),
    ]
    plan = executed_plan(changes_df)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 0)


@pytest.mark.parametrize(("n_changed", "scans"), [(3, 3), (20_000, 1)])
def test_lookup_uses_range_filters_only_when_few_keys_changed(
    spark, tmp_path, executed_plan, n_changed, scans
):
    log = ChangeLog(spark, str(tmp_path), ["id"], condense=lambda df: df, buckets=2)
    changed_df = spark.range(n_changed).selectExpr("nullif(id, 0) AS id")
    log.append(spark.range(30_000).selectExpr("nullif(id, 0) AS id"), version=1)
    log.append(changed_df, version=2)

    matched_df = log.lookup(since=1)
    assert executed_plan(matched_df).count("FileScan") == scans
    assert_same_rows(matched_df.select("id"), changed_df.union(changed_df))


def test_build_scans_each_source_once_without_caching(
    spark, small_tables, tmp_path, executed_plan, monkeypatch
):
    plans = []

    def explain_and_materialize(df):
        plans.append(executed_plan(df))
        return materialize(df)

    monkeypatch.setattr("roaslake.frames.materialize", explain_and_materialize)
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    build_models(
        load_history_models(spark, small_tables), ReportStore(spark, str(tmp_path))
    )
    assert [plan.count("FileScan") for plan in plans] == [2]


def test_check_models_shuffles_records_once_and_preaggregates_first_order_dates(
    spark, small_tables, executed_plan, monkeypatch
):
    plans = []

    def explain_and_materialize(df):
        plans.append(executed_plan(df))
        return materialize(df)

    monkeypatch.setattr("roaslake.frames.materialize", explain_and_materialize)
    check_models(load_history_models(spark, small_tables))

    (plan,) = (re.sub(r"#\d+L?", "", plan) for plan in plans)
    shuffle_keys = re.findall(r"[+:]- Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert sorted(shuffle_keys) == [
        "customer_id",
        "date, campaign_id",
        "order_date",
        "order_id",
        "spend_date",
    ]
    assert (
        "HashAggregate(keys=[customer_id], functions=[partial_min(order_date)])" in plan
    )


@pytest.mark.parametrize(
    ("rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_count_threshold(
    spark, executed_plan, rows, join
):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(rows), max_rows=10), "id"
    )
    assert join in executed_plan(joined_df)
