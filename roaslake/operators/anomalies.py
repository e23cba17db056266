"""Anomaly detection for data that passes the quality checks but is still likely to be wrong."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from roaslake.functions.dates import seconds_between, unix_time
from roaslake.functions.loads import load_day, load_version, loaded_at
from roaslake.functions.money import money_sum
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.customers import filter_dated_customer_orders
from roaslake.operators.loads import audit_loads
from roaslake.settings import DEFAULT_TIME_ZONE
from roaslake.sources.raw import Source

RETRY_WINDOW = timedelta(minutes=10)

# An individual customer is not expected to order daily for this many days.
COLLECTIVE_DAYS = 30


def detect_undersized_loads(
    raw_by_source: Mapping[Source, DataFrame],
    load_log: DataFrame,
    min_ratio: float = 0.5,
    baseline_days: int = 14,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Return loads that were logged but empty, or fell below ``min_ratio`` of the baseline volume.

    A partial load passes freshness checks but understates yesterday's metrics. The largest load of
    each day is its main load, and the baseline is the median size of the preceding days' main loads.
    Other loads are flagged with ``adds_to_main_load``, since they are often legitimately small.
    Duplicate records are counted once.
    """
    size_rank = f"""row_number() OVER (
        PARTITION BY source, day ORDER BY key_count DESC, {load_version("load_id")})"""
    median_key_count = f"""percentile(if(adds_to_main_load, NULL, key_count), 0.5) OVER (
        PARTITION BY source ORDER BY day RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"""
    return (
        audit_loads(raw_by_source, load_log, time_zone)
        .select(
            "*",
            *named_columns(
                loaded_at=loaded_at("load_id"), day=load_day(time_zone, "load_id")
            ),
        )
        .select("*", *named_columns(adds_to_main_load=f"{size_rank} > 1"))
        .select("*", *named_columns(usual_keys=median_key_count))
        .filter(f"key_count = 0 OR key_count < {literal(min_ratio)} * usual_keys")
        .select(
            "source",
            "load_id",
            "loaded_at",
            "key_count",
            "usual_keys",
            "adds_to_main_load",
        )
    )


def detect_duplicate_checkouts(
    orders: DataFrame, retry_window: timedelta = RETRY_WINDOW
) -> DataFrame:
    """Return daily totals of orders that closely follow one with the same customer and amount.

    These are likely double submissions, which have distinct ids and inflate revenue. Shared
    accounts, such as a marketplace's, can match by coincidence, so they are reported separately in
    the ``collective_*`` columns. An account is considered shared if its order count exceeds both
    ``COLLECTIVE_DAYS`` and the number of days from its first order to its last.

    Orders are pre-aggregated into time buckets of length ``retry_window``, where all but the first
    are duplicates. Only adjacent buckets are compared, which keeps window partitions small even for
    high-volume accounts.
    """
    bucket_seconds = int(retry_window.total_seconds())
    time_bucket = named_columns(
        slot=f"floor({unix_time('created_at_utc')} / {bucket_seconds})"
    )
    prev_order_time = (
        "lag(latest) OVER (PARTITION BY customer_id, order_value_eur ORDER BY earliest)"
    )
    in_retry_window = (
        f"{seconds_between(prev_order_time, 'earliest')} < {bucket_seconds}"
    )
    customer_window = "OVER (PARTITION BY customer_id)"
    active_days = f"datediff(max(order_date) {customer_window}, min(order_date) {customer_window}) + 1"
    is_shared_account = (
        f"sum(size) {customer_window} > greatest({active_days}, {COLLECTIVE_DAYS})"
    )
    return (
        filter_dated_customer_orders(orders)
        .filter("order_value_eur > 0")
        .groupBy("customer_id", "order_value_eur", "order_date", *time_bucket)
        .agg(
            *named_columns(
                size="count(*)",
                earliest="min(created_at_utc)",
                latest="max(created_at_utc)",
            )
        )
        .select("*", *named_columns(repeats=f"if({in_retry_window}, size, size - 1)"))
        .groupBy("customer_id", "order_date")
        .agg(
            *named_columns(
                size="sum(size)",
                repeats="sum(repeats)",
                euros="sum(repeats * order_value_eur)",
            )
        )
        .select("*", *named_columns(is_collective=is_shared_account))
        .filter("repeats > 0")
        .groupBy("order_date")
        .agg(
            *named_columns(
                repeated_orders="sum(if(is_collective, 0, repeats))",
                repeated_revenue_eur=money_sum("if(is_collective, 0, euros)"),
                collective_matches="sum(if(is_collective, repeats, 0))",
                collective_revenue_eur=money_sum("if(is_collective, euros, 0)"),
            )
        )
    )
