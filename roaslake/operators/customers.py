"""First order dates and new versus returning customer classification.

These operators need the full order history; with truncated history, returning customers are
misclassified as new. Guests have no customer id and are never counted as new.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from roaslake.frames import MAX_BROADCAST_ROWS
from roaslake.functions.sql import named_columns

CUSTOMER_TYPE = """
    CASE
        WHEN customer_id IS NULL THEN 'guest'
        WHEN order_date IS NULL THEN 'undated'
        WHEN order_date = first_order_date THEN 'new'
        ELSE 'returning'
    END"""

HOT_KEY_MIN_ORDERS = 1_000


def filter_identified_orders(orders: DataFrame) -> DataFrame:
    """Return staged orders that have a customer id."""
    return orders.filter("customer_id IS NOT NULL")


def filter_dated_customer_orders(orders: DataFrame) -> DataFrame:
    """Return staged orders that have both a customer id and an order date."""
    return filter_identified_orders(orders).filter("order_date IS NOT NULL")


def first_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's earliest order date, or null if none of their orders has a date."""
    return (
        filter_identified_orders(orders)
        .groupBy("customer_id")
        .agg(*named_columns(first_order_date="min(order_date)"))
    )


def first_orders_sql(orders: str) -> str:
    """Return the SQL equivalent of ``first_orders`` for a named relation."""
    return f"""
        SELECT customer_id, min(order_date) AS first_order_date
        FROM {orders} WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def with_first_order(
    orders: DataFrame, busy_from: int = HOT_KEY_MIN_ORDERS
) -> DataFrame:
    """Add the customer's ``first_order_date`` to each staged order; null for guests.

    A plain join or window would be skewed, sending all guest orders, or all orders of a marketplace
    account, to one task. Instead, the dates for hot keys (at least ``busy_from`` orders) are
    broadcast, and hot key and guest orders are salted in the window used for all other customers.
    If hot keys exceed the broadcast limit, the smaller ones use the window, with the same result.
    """
    hot_keys = (
        filter_identified_orders(orders)
        .groupBy("customer_id")
        .agg(*named_columns(busy_since="min(order_date)", busy_orders="count(*)"))
        .filter(f"busy_orders >= {busy_from}")
        .orderBy(desc("busy_orders"))
        .limit(MAX_BROADCAST_ROWS)
    )
    is_guest_or_hot_key = "customer_id IS NULL OR busy_orders IS NOT NULL"
    salt = f"if({is_guest_or_hot_key}, xxhash64(order_id), 0)"
    min_order_date = f"min(order_date) OVER (PARTITION BY customer_id, {salt})"
    return orders.join(broadcast(hot_keys), "customer_id", "left").selectExpr(
        *orders.columns,
        f"if({is_guest_or_hot_key}, busy_since, {min_order_date}) AS first_order_date",
    )


def classify_orders_by_customer_type(orders: DataFrame) -> DataFrame:
    """Add ``first_order_date`` and classify each order as new, returning, guest or undated."""
    df = orders.select("order_id", "customer_id", "order_date", "order_value_eur")
    return with_first_order(df).select("*", *named_columns(customer_type=CUSTOMER_TYPE))


def customer_days(orders: DataFrame, /, **measures: str) -> DataFrame:
    """Aggregate the given measures by customer and order date, and add ``first_order_date``.

    Guests are grouped into one row per day. Pre-aggregating reduces even the largest account to one
    row per day, which prevents skew in the customer window and any downstream windows.
    """
    first_order_date = (
        "if(customer_id IS NULL, NULL, min(order_date) OVER (PARTITION BY customer_id))"
    )
    return (
        orders.groupBy("customer_id", "order_date")
        .agg(*named_columns(**measures))
        .select("*", *named_columns(first_order_date=first_order_date))
    )
