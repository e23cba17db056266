"""Daily aggregates of ad spend and orders. Outputs have one row per day at any input volume."""

from pyspark.sql import DataFrame

from roaslake.functions.money import cast_money
from roaslake.functions.sql import named_columns, select_list
from roaslake.operators.customers import first_orders, first_orders_sql

_SPEND_TOTALS = {
    "spend_eur": cast_money("sum(spend_eur)"),
    "impressions": "sum(impressions)",
    "clicks": "sum(clicks)",
}
_ORDER_FACTS = {
    "order_date": "order_date",
    "has_id": "order_id IS NOT NULL",
    "order_value_eur": "order_value_eur",
    "is_new_customer": "false",
    "is_guest": "customer_id IS NULL",
    "has_discount": "discount_code IS NOT NULL",
}
_CUSTOMER_FACTS = dict.fromkeys(_ORDER_FACTS, "NULL") | {
    "order_date": "first_order_date",
    "is_new_customer": "first_order_date IS NOT NULL",
}
_ORDER_TOTALS = {
    "orders": "count_if(has_id)",
    "revenue_eur": cast_money("sum(order_value_eur)"),
    "new_customers": "count_if(is_new_customer)",
    "orders_without_customer": "count_if(is_guest)",
    "orders_with_discount": "count_if(has_discount)",
}


def daily_spend(insights: DataFrame) -> DataFrame:
    """Sum daily spend, impressions and clicks across campaigns; all-null values sum to null."""
    return insights.groupBy("spend_date").agg(*named_columns(**_SPEND_TOTALS))


def daily_spend_sql(insights: str) -> str:
    """Return the SQL equivalent of ``daily_spend`` for a named relation."""
    return f"SELECT spend_date, {select_list(**_SPEND_TOTALS)} FROM {insights} GROUP BY spend_date"


def daily_orders(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, new customers, guest orders and discounted orders by local date.

    A union avoids joining orders to customers: each order counts on its own date, and each customer
    once on their first order date. Only an id and a date are shuffled per customer. Both groupings
    use map-side partial aggregation, so high-volume days and accounts do not cause skew.
    """
    customers = first_orders(orders).select(*named_columns(**_CUSTOMER_FACTS))
    facts = orders.select(*named_columns(**_ORDER_FACTS)).unionByName(customers)
    return facts.groupBy("order_date").agg(*named_columns(**_ORDER_TOTALS))


def daily_orders_sql(orders: str) -> str:
    """Return the SQL equivalent of ``daily_orders`` for a named relation."""
    return f"""
        SELECT order_date, {select_list(**_ORDER_TOTALS)}
        FROM (
            SELECT {select_list(**_ORDER_FACTS)} FROM {orders}
            UNION ALL
            SELECT {select_list(**_CUSTOMER_FACTS)} FROM ({first_orders_sql(orders)})
        )
        GROUP BY order_date"""
