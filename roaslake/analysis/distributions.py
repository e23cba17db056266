"""Distinct buyer counts, order value percentiles and heavy hitters from mergeable aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roaslake.functions.sql import literal, named_columns
from roaslake.operators.calendar import join_calendar
from roaslake.operators.customers import filter_identified_orders
from roaslake.settings import Period

# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def active_customers(
    orders: DataFrame, period: Period, window_lengths: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct buyers per report date and trailing window.

    Builds one HyperLogLog sketch per day and unions the sketches over each window, so customer IDs
    are never shuffled or replicated across windows.
    """
    sketches = (
        filter_identified_orders(orders)
        .groupBy("order_date")
        .agg(*named_columns(buyers=f"hll_sketch_agg(customer_id, {SKETCH_BITS})"))
    )
    window_structs = ", ".join(
        f"struct({days} AS window_days, "
        f"hll_union_agg(buyers) OVER (ORDER BY report_date ROWS {days - 1} PRECEDING) AS buyers)"
        for days in window_lengths
    )
    return (
        join_calendar(period, order_date=sketches)
        .select("report_date", *named_columns(windows=f"array({window_structs})"))
        .selectExpr("report_date", "inline(windows)")
        .select(
            "report_date",
            "window_days",
            *named_columns(active_customers="coalesce(hll_sketch_estimate(buyers), 0)"),
        )
    )


def estimate_order_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate order value percentiles and the exact order count per month."""
    quantiles = ", ".join(literal(percentile / 100) for percentile in percentiles)
    estimates = (
        f"percentile_approx(order_value_eur, array({quantiles}), {PERCENTILE_ACCURACY})"
    )
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(literal, percentiles))}), estimates)"
    )
    return (
        orders.filter("order_date IS NOT NULL AND order_value_eur IS NOT NULL")
        .groupBy(*named_columns(month_start="trunc(order_date, 'month')"))
        .agg(*named_columns(orders="count(*)", estimates=estimates))
        .selectExpr("*", f"explode({percentile_map}) AS (percentile, value_eur)")
        .selectExpr("month_start", "percentile", "orders", "value_eur")
    )


def find_frequent_keys(orders: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find customer IDs and discount codes that account for at least ``min_share`` of all orders.

    The counts are exact. A heavy-hitter sketch would need a second pass over the orders to confirm
    its candidates, which costs more than shuffling each task's partial counts.
    """
    key_counts = (
        orders.selectExpr(
            "stack(2, 'customer', customer_id, 'discount_code', discount_code) AS (kind, value)"
        )
        .groupBy("kind", "value")
        .agg(*named_columns(estimated_orders="count(*)"))
    )
    total_orders = key_counts.agg(expr("sum(estimated_orders) DIV 2")).scalar()
    # A separate null filter would be pushed below the shuffle and prevent its reuse for the total.
    return key_counts.withColumn("total_orders", total_orders).filter(
        f"if(value IS NULL, NULL, estimated_orders) >= {literal(min_share)} * total_orders"
    )
