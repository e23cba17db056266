from uuid import uuid4

import pytest

from roaslake.operators.freshness import source_freshness
from roaslake.plans.build import build_models, check_models
from roaslake.plans.daily_run import STEPS, run_daily, run_incrementally
from roaslake.plans.models import InputLocations, Models
from roaslake.queries.dataset import table_path
from roaslake.queries.jobs import daily_run_restart
from roaslake.sources.outbox import Outbox
from roaslake.sources.raw import ADS, SHOP
from roaslake.sources.report_store import ReportStore
from tests.support import (
    assert_same_rows,
    crash_at_publish,
    make_insight,
    jan,
    load,
    make_morning_settings,
    order,
    raw_insights,
    raw_orders,
    collect_sorted_rows,
)

ORDERS = [order(1, at=1, price=12.0)]
INSIGHTS = [make_insight(1, spend=10.0), make_insight(2, spend=10.0)]


class Deployment:
    """Test harness with a report store and an outbox shared across runs."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.state = f"{base_dir}/state"
        self.store = ReportStore(spark, f"{base_dir}/report")
        self.outbox = Outbox(spark, f"{base_dir}/outbox")

    def inputs(self, orders, insights):
        inputs = InputLocations(f"orders_{uuid4().hex}", f"insights_{uuid4().hex}")
        raw_orders(self.spark, *orders).createTempView(inputs.orders)
        raw_insights(self.spark, *insights).createTempView(inputs.insights)
        return inputs

    def run(self, day, orders=ORDERS, insights=INSIGHTS, **options):
        inputs = self.inputs(orders, insights)
        return run_daily(
            self.spark,
            inputs,
            self.store,
            self.outbox,
            make_morning_settings(day),
            **options,
        )

    def run_on_new_loads(self, day, orders=(), insights=()):
        new_loads = {
            SHOP: raw_orders(self.spark, *orders),
            ADS: raw_insights(self.spark, *insights),
        }
        return run_incrementally(
            new_loads, self.state, self.store, self.outbox, make_morning_settings(day)
        )

    def build(self, day, orders=ORDERS, insights=INSIGHTS):
        models = Models(
            self.spark, self.inputs(orders, insights), make_morning_settings(day)
        )
        return {
            r.model: (r.status, r.row_count) for r in build_models(models, self.store)
        }

    def stored(self):
        return self.store.read().count(), collect_sorted_rows(
            self.outbox.read(), "report_date", "action"
        )


@pytest.fixture
def deployment(spark, tmp_path):
    return Deployment(spark, tmp_path)


def test_run_publishes_on_warnings_and_keeps_last_good_report_on_errors(deployment):
    fresh_run = deployment.run(2)
    assert (fresh_run.outcome, fresh_run.freshness, fresh_run.action) == (
        "published",
        "pass",
        "roas_alert",
    )
    assert deployment.stored() == (1, [(jan(1), "roas_alert")])

    warning_run = deployment.run(3)
    assert (warning_run.outcome, warning_run.action, warning_run.stop_reasons) == (
        "published",
        "data_warning",
        [],
    )
    assert warning_run.warnings == [
        "check spend_without_orders of daily_performance has failures: 1"
    ]
    last_good = deployment.stored()
    assert last_good == (2, [(jan(1), "roas_alert"), (jan(2), "data_warning")])

    stale_run = deployment.run(4, orders=[order(1, load_id=load(4))])
    assert (stale_run.outcome, stale_run.count_checks("error")) == (
        "stale_source",
        None,
    )
    assert stale_run.stop_reasons == [
        "source ads is old, newest load: 2025-01-02 04:00:00"
    ]

    failed_run = deployment.run(3, orders=[order(None, price=-1.0)])
    assert (failed_run.outcome, failed_run.action) == ("failed_checks", None)
    assert failed_run.count_checks("error") == 2
    assert deployment.stored() == last_good


@pytest.mark.parametrize(
    ("stop_point", "days", "alerts"), list(zip(STEPS, (0, 1, 1), (0, 0, 1)))
)
def test_restart_after_crash_is_idempotent(
    spark, tmp_path, deployment, stop_point, days, alerts
):
    def simulate_crash(step):
        if step == stop_point:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        deployment.run(2, on_step=simulate_crash)
    assert deployment.stored() == (days, [(jan(1), "roas_alert")] * alerts)

    restarted = Deployment(spark, tmp_path)
    assert restarted.run(2).outcome == "published"
    assert restarted.stored() == (1, [(jan(1), "roas_alert")])


@pytest.mark.parametrize(
    ("order_ids", "left_behind", "builds"),
    [
        ((1, 1), ("published", 365, 10, 1, "roas_alert"), 1 + len(STEPS)),
        ((1, None), ("failed_checks", 0, 0, 0, None), 1 + len(STEPS)),
        ((), ("stale_source", 0, 0, 0, None), 0),
    ],
)
def test_restart_simulation_builds_once_for_interrupted_runs_and_once_per_restart(
    spark, tmp_path, monkeypatch, order_ids, left_behind, builds
):
    orders = [
        order(order_id, customer=None, at=365, load_id=load(366))
        for order_id in order_ids
    ]
    insights = [make_insight(365, load_id=load(366))]
    raw_orders(spark, *orders).write.parquet(table_path(str(tmp_path), "raw_orders"))
    raw_insights(spark, *insights).write.parquet(
        table_path(str(tmp_path), "raw_insights")
    )
    check_calls = []

    def spy_check_models(models):
        check_calls.append(models)
        return check_models(models)

    monkeypatch.setattr("roaslake.plans.daily_run.check_models", spy_check_models)
    restart_results = daily_run_restart(spark, str(tmp_path))

    assert collect_sorted_rows(restart_results.drop("text")) == [
        (step, *left_behind) for step in sorted(STEPS)
    ]
    assert len(check_calls) == builds


@pytest.mark.parametrize("load_id", ["1" * 16, "1" * 21])
def test_non_timestamp_load_id_is_reported_as_stop_reason(deployment, load_id):
    for run in (deployment.run, deployment.run_on_new_loads):
        result = run(2, [*ORDERS, order(2, load_id=load_id)], INSIGHTS)
        assert result.stop_reasons == [
            f"source shop has a load whose id is no time: {load_id}"
        ]
    assert deployment.stored() == (0, [])


def test_incremental_runs_match_full_refresh(spark, tmp_path, deployment):
    loads_by_day = {
        2: (ORDERS, INSIGHTS),
        3: ([order(2, customer=2, at=2, price=-1.0, load_id=load(3))], []),
        5: ([order(3, customer=2, at=4, load_id=load(5))], []),
        6: (
            [order(2, customer=None, at=2, load_id=load(6))],
            [make_insight(5, load_id=load(6))],
        ),
    }
    incremental = Deployment(spark, tmp_path / "new")
    orders = []
    insights = []
    outcomes = []
    with crash_at_publish("shop_checks"):
        incremental.run_on_new_loads(2, ORDERS, INSIGHTS)
    for day, (new_orders, new_insights) in loads_by_day.items():
        orders = orders + new_orders
        insights = insights + new_insights
        expected = deployment.run(day, orders, insights)
        actual = incremental.run_on_new_loads(day, new_orders, new_insights)

        assert (actual.outcome, actual.text) == (expected.outcome, expected.text)
        assert {*actual.sources, *actual.checks} == {
            *expected.sources,
            *expected.checks,
        }
        assert incremental.stored() == deployment.stored()
        assert_same_rows(incremental.store.read(), deployment.store.read())
        outcomes.append(actual.outcome)
    assert outcomes == ["published", "failed_checks", "stale_source", "published"]


def test_freshness_does_not_rescan_merged_loads(
    spark, tmp_path, deployment, monkeypatch
):
    raw_orders(spark, *ORDERS).write.parquet(f"{tmp_path}/loads/shop")
    raw_insights(spark, *INSIGHTS).write.parquet(f"{tmp_path}/loads/ads")
    new_loads = {
        source: spark.read.parquet(f"{tmp_path}/loads/{source.name}")
        for source in (SHOP, ADS)
    }
    input_files = []

    def spy_source_freshness(ids_by_source, settings):
        input_files.extend(
            file for ids in ids_by_source.values() for file in ids.inputFiles()
        )
        return source_freshness(ids_by_source, settings)

    monkeypatch.setattr(
        "roaslake.plans.daily_run.source_freshness", spy_source_freshness
    )
    run = run_incrementally(
        new_loads,
        deployment.state,
        deployment.store,
        deployment.outbox,
        make_morning_settings(2),
    )

    assert (run.outcome, run.freshness) == ("published", "pass")
    assert input_files and all(deployment.state in file for file in input_files)


def test_freshness_covers_all_incoming_loads_regardless_of_merge_result(
    spark, deployment
):
    # The non-numeric load IDs are synthetic and intentionally malformed.
    duplicated_orders = [
        order(None, customer=None, load_id=load(3)),
        order(2, load_id="it's late"),
    ] * 2
    batches = [
        (ORDERS, None),
        (
            [*duplicated_orders, order(3, load_id="early"), order(4, load_id=None)],
            "it's late",
        ),
        (duplicated_orders, "it's late"),
        ([order(5, load_id="alone")], "alone"),
        ([], None),
    ]
    latest_load_dates = []
    for orders, malformed_load_id in batches:
        sources = deployment.run_on_new_loads(3, orders).sources
        (shop,) = (source for source in sources if source.source == SHOP.name)
        assert shop.unreadable_load == malformed_load_id
        latest_load_dates.append(shop.max_loaded_at.date())
    assert latest_load_dates == [jan(2), *[jan(3)] * 4]


def test_build_skips_models_downstream_of_failed_model(spark, deployment):
    assert deployment.build(3) == {
        "stage_orders": ("pass", 1),
        "stage_insights": ("pass", 2),
        "first_orders": ("pass", 1),
        "daily_orders": ("pass", 1),
        "daily_spend": ("pass", 2),
        "daily_performance": ("warn", 2),
    }
    assert collect_sorted_rows(spark.sql("SELECT * FROM first_orders")) == [
        ("1", jan(1))
    ]

    assert deployment.build(9, orders=[order(1, price=None)]) == {
        "stage_orders": ("error", 1),
        "stage_insights": ("pass", 2),
        "first_orders": ("skipped", None),
        "daily_orders": ("skipped", None),
        "daily_spend": ("pass", 2),
        "daily_performance": ("skipped", None),
    }
    assert deployment.stored() == (2, [])
