"""Test that streaming jobs match batch results after restarts and micro-batch replays."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from roaslake.operators.customers import first_orders
from roaslake.operators.daily import daily_spend
from roaslake.operators.loads import count_load_defects
from roaslake.operators.report import build_report_from_raw
from roaslake.operators.staging import stage_insights, stage_orders
from roaslake.plans.current import CurrentRecords
from roaslake.plans.ingest import FileLoader
from roaslake.plans.refresh import IncrementalReport, OrderTotals, SpendTotals
from roaslake.queries.dataset import WEEK_LATER_SETTINGS
from roaslake.sources.landing import scan_lines
from roaslake.sources.outbox import Outbox
from roaslake.sources.raw import ADS, SHOP
from roaslake.sources.report_store import ReportStore
from roaslake.sources.tables import AppendTable, SnapshotTable
from roaslake.streaming import jobs
from roaslake.streaming.runner import StreamRunner, read_parquet_stream
from tests.awkward_tables import EdgeCaseRowGenerator
from tests.support import (
    assert_same_rows,
    make_df,
    jan,
    make_morning_settings,
    make_report,
    collect_sorted_rows,
)


class StreamInputFolder:
    """An append-only Parquet directory readable as a stream or as a batch DataFrame."""

    def __init__(self, spark, path, schema):
        path.mkdir()
        self._table = AppendTable(spark, str(path), schema)
        self.stream = read_parquet_stream(spark, str(path), schema)

    def add(self, rows):
        self._table.append(
            make_df(self._table.spark, rows, self._table.schema).coalesce(1)
        )

    def so_far(self):
        return self._table.read()


class CrashingRunner(StreamRunner):
    """A runner that fails between processing and committing a micro-batch, forcing a replay."""

    def start(self, stream, handle_batch, output_mode="append"):
        def handle_and_crash(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return super().start(stream, handle_and_crash, output_mode)


@pytest.fixture
def run(tmp_path):
    def run_job(job, *args, crash=False):
        checkpoint = f"{tmp_path}/checkpoint"
        if crash:
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(*args, CrashingRunner(checkpoint)).awaitTermination()
        else:
            job(*args, StreamRunner(checkpoint)).awaitTermination()

    return run_job


@pytest.fixture
def orders(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "orders", SHOP.schema)


@pytest.fixture
def insights(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "insights", ADS.schema)


@pytest.fixture
def draw():
    return EdgeCaseRowGenerator(seed=6)


def test_current_orders_match_batch(spark, tmp_path, run, orders, draw):
    records = CurrentRecords(spark, SHOP, f"{tmp_path}/state", buckets=2)
    for crash in (True, False):
        orders.add(draw.orders(200))
        run(jobs.keep_records_current, orders.stream, records, crash=crash)
    assert_same_rows(records.read(), stage_orders(orders.so_far(), with_load_id=True))


def test_daily_spend_matches_batch(spark, tmp_path, run, insights, draw):
    totals = SpendTotals(spark, f"{tmp_path}/state", buckets=2)
    for crash in (True, False):
        insights.add(draw.insights(200))
        run(jobs.keep_totals_current, insights.stream, totals, crash=crash)
    expected_df = daily_spend(stage_insights(insights.so_far()))
    assert_same_rows(totals.read().drop("campaigns"), expected_df)


def test_new_customers_match_batch(spark, tmp_path, run, orders, draw):
    totals = OrderTotals(spark, f"{tmp_path}/state", buckets=2)
    for crash in (True, False):
        orders.add(draw.orders(200))
        run(jobs.keep_totals_current, orders.stream, totals, crash=crash)
    first_orders_df = first_orders(stage_orders(orders.so_far())).dropna()
    assert collect_sorted_rows(totals.new_customers()) == collect_sorted_rows(
        first_orders_df.groupBy("first_order_date").count()
    )


def test_incremental_report_matches_batch_after_each_stream_update(
    spark, tmp_path, run, orders, insights, draw
):
    store = ReportStore(spark, f"{tmp_path}/report")
    report = IncrementalReport(f"{tmp_path}/state", store, buckets=2)
    for stream_input, rows in (
        (insights, draw.insights(200)),
        (orders, draw.orders(200)),
    ):
        stream_input.add(rows)
        streams = orders.stream, insights.stream
        run(
            jobs.keep_report_current,
            *streams,
            report,
            lambda: WEEK_LATER_SETTINGS.period,
        )
        expected_df = build_report_from_raw(
            orders.so_far(), insights.so_far(), WEEK_LATER_SETTINGS
        )
        assert_same_rows(store.read(), expected_df)


def test_load_monitor_counts_rows_exactly_once(
    spark, tmp_path, run, orders, insights, draw
):
    counts_table = SnapshotTable(spark, f"{tmp_path}/counts", jobs.LOAD_DEFECTS_SCHEMA)
    for crash in (True, False):
        orders.add(draw.orders(100))
        insights.add(draw.insights(100))
        run(
            jobs.monitor_loads,
            {SHOP: orders.stream, ADS: insights.stream},
            counts_table,
            crash=crash,
        )
    assert_same_rows(
        counts_table.read(),
        count_load_defects({SHOP: orders.so_far(), ADS: insights.so_far()}),
    )


def test_landing_lines_are_loaded_exactly_once(spark, tmp_path, run):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    loader = FileLoader(spark, SHOP, f"{tmp_path}/tables")
    for file_name, crash in (("a", True), ("b", False)):
        # Two identical orders and one intentionally malformed line.
        (landing_dir / file_name).write_text(
            '{"order_id": 1, "_dlt_load_id": "1"}\n' * 2 + "oops\n"
        )
        run(
            jobs.load_files,
            scan_lines(spark.readStream, str(landing_dir)),
            loader,
            crash=crash,
        )

    assert loader.raw.read().count() == 4
    rejected = collect_sorted_rows(
        loader.quarantine.read(), "right(file_name, 1)", "line_no"
    )
    assert rejected == [("a", 3), ("b", 3)]
    assert (
        collect_sorted_rows(loader.totals_per_file(), "lines", "accepted", "rejected")
        == [(3, 2, 1)] * 2
    )


def test_same_day_runs_queue_one_alert(spark, tmp_path, run):
    store = ReportStore(spark, f"{tmp_path}/report")
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    store.replace(make_report(spark, (10, 12, 1, 1), (10, 18, 1, 1)))
    runs = StreamInputFolder(spark, tmp_path / "runs", jobs.RUNS_SCHEMA)
    batches = {
        True: [(2, None), (2, 3.0), (3, None)],
        False: [(2, None), (3, 2.0), (4, None)],
    }
    for crash, triggers in batches.items():
        runs.add(
            [(day, datetime(2025, 1, day, 6), threshold) for day, threshold in triggers]
        )
        run(
            jobs.answer_runs,
            runs.stream,
            store,
            outbox,
            make_morning_settings(9),
            crash=crash,
        )

    assert collect_sorted_rows(outbox.read(), "report_date", "action") == [
        (jan(1), "roas_alert"),
        (jan(2), "roas_alert"),
        (jan(3), "missing_data"),
    ]
