from decimal import Decimal

from roaslake.operators.customers import first_orders, with_first_order
from roaslake.operators.staging import (
    build_order_version_history,
    stage_insights,
    stage_orders,
)
from roaslake.sources.raw import SHOP, conform_to_schema
from tests.awkward_tables import EdgeCaseRowGenerator
from tests.support import (
    assert_same_rows,
    make_insight,
    jan,
    load,
    order,
    raw_insights,
    raw_orders,
    collect_sorted_rows,
)


def test_load_ids_compare_numerically_with_full_precision(spark):
    raw_df = raw_orders(
        spark,
        order(1, price=9.0, load_id="999999999.1"),
        order(1, price=1.0, load_id="1000000000.1"),
        order(2, price=9.0, load_id="1735797600.000000001"),
        order(2, price=2.0, load_id="1735797600.000000002"),
    )
    assert collect_sorted_rows(stage_orders(raw_df), "order_id", "order_value_eur") == [
        ("1", 1),
        ("2", 2),
    ]


def test_deduplication_keeps_latest_row_including_nulls(spark):
    raw_df = raw_orders(
        spark, order(1, code="A"), order(1, None, None, None, load_id=load(3))
    )
    assert collect_sorted_rows(stage_orders(raw_df)) == [
        ("1", None, None, None, None, None)
    ]


def test_deduplication_breaks_ties_by_greatest_raw_values(spark):
    raw_df = raw_orders(
        spark,
        *(order(1, customer=customer) for customer in (9, 10, None)),
        *(order(2, price=price) for price in (5.0, float("nan"), None)),
        order(3, price=1.002, code="A"),
        order(3, price=1.001, code="B"),
    )
    assert collect_sorted_rows(
        stage_orders(raw_df),
        "order_id",
        "customer_id",
        "order_value_eur",
        "discount_code",
    ) == [("1", "10", 10, None), ("2", "1", None, None), ("3", "1", 1, "A")]


def test_null_order_ids_deduplicate_to_one_row(spark):
    raw_df = raw_orders(spark, order(None, price=1.0), order(None, price=2.0))
    assert collect_sorted_rows(stage_orders(raw_df), "order_id", "order_value_eur") == [
        (None, 2)
    ]


def test_staging_is_unaffected_by_row_order_and_replays(spark):
    rows = EdgeCaseRowGenerator(seed=2).orders(300)
    replayed_df = raw_orders(spark, *reversed(rows), *rows[::3]).repartition(5)
    assert_same_rows(stage_orders(replayed_df), stage_orders(raw_orders(spark, *rows)))


def test_string_ids_and_amounts_yield_same_staged_orders(spark):
    raw_df = raw_orders(spark, *EdgeCaseRowGenerator(seed=3).orders(300))
    numeric_columns = ("order_id", "customer_id", "total_price")
    string_df = raw_df.withColumns(
        {name: raw_df[name].cast("string") for name in numeric_columns}
    )
    assert_same_rows(
        stage_orders(conform_to_schema(string_df, SHOP)), stage_orders(raw_df)
    )


def test_restatement_overwrites_metrics_and_preserves_omitted_campaigns(spark):
    large_id = 310700000000000001
    raw_df = raw_insights(
        spark,
        make_insight(1, campaign=1, spend=40.0),
        make_insight(1, campaign=large_id, spend=7.005),
        make_insight(1, campaign=1, spend=35.0, clicks=None, load_id=load(3)),
    )
    assert collect_sorted_rows(stage_insights(raw_df)) == [
        (jan(1), "1", 35, 100, None),
        (jan(1), str(large_id), Decimal("7.01"), 100, 5),
    ]


def test_version_history_skips_unchanged_reloads_and_records_reverted_values(spark):
    prices_by_day = {2: 10.0, 3: 10.001, 4: 20.0, 5: 10.0}
    raw_df = raw_orders(
        spark,
        *(order(1, price=p, load_id=load(day)) for day, p in prices_by_day.items()),
    )
    columns = ("version_no", "order_value_eur", "valid_from_load", "valid_to_load")
    assert collect_sorted_rows(build_order_version_history(raw_df), *columns) == [
        (1, 10, load(2), load(4)),
        (2, 20, load(4), load(5)),
        (3, 10, load(5), None),
    ]


def test_with_first_order_matches_left_join_for_skewed_and_regular_keys(spark):
    orders_df = stage_orders(
        raw_orders(spark, *EdgeCaseRowGenerator(seed=4).orders(500))
    )
    expected_df = orders_df.join(first_orders(orders_df), "customer_id", "left")
    assert_same_rows(
        with_first_order(orders_df, busy_from=3),
        expected_df.select(*orders_df.columns, "first_order_date"),
    )
