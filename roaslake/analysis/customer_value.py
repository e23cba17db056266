"""Customer value metrics for comparison with acquisition cost."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roaslake.functions.money import cast_money, money_sum, ratio
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.customers import (
    CUSTOMER_TYPE,
    customer_days,
    filter_dated_customer_orders,
    first_orders,
)
from roaslake.operators.report import join_daily_totals
from roaslake.settings import Period

_DATED_CUSTOMER_TYPES = ("new", "returning", "guest")


def compute_revenue_by_customer_type(
    orders: DataFrame, spend_by_day: DataFrame, period: Period
) -> DataFrame:
    """Compute daily orders and revenue for new customers, returning customers and guests.

    Each segment's revenue is divided by the day's total spend, so the three sum to blended ROAS.
    """
    agg_exprs = {}
    for segment in _DATED_CUSTOMER_TYPES:
        in_segment = f"customer_type = {literal(segment)}"
        agg_exprs[f"{segment}_orders"] = f"sum(if({in_segment}, orders, 0))"
        agg_exprs[f"{segment}_revenue"] = money_sum(f"if({in_segment}, revenue, NULL)")
    daily_totals = (
        customer_days(orders, orders="count(order_id)", revenue="sum(order_value_eur)")
        .select("*", *named_columns(customer_type=CUSTOMER_TYPE))
        .groupBy("order_date")
        .agg(*named_columns(**agg_exprs))
    )
    segment_structs = ", ".join(
        f"struct({literal(segment)} AS customer_type, {segment}_orders AS orders, "
        f"{segment}_revenue AS revenue_eur, {ratio(f'{segment}_revenue', 'meta_spend_eur')} AS roas)"
        for segment in _DATED_CUSTOMER_TYPES
    )
    return join_daily_totals(period, spend_by_day, order_date=daily_totals).selectExpr(
        "report_date", f"inline(array({segment_structs}))"
    )


def compute_discount_code_performance(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and customers per discount code, matching codes exactly.

    A customer counts as new for a code if they used it on their first order date. Orders are
    pre-aggregated by code and customer, then joined on a composite key of customer and date. This
    avoids skew from leaked codes, large accounts and guest orders.
    """
    code_usage = (
        orders.filter("discount_code IS NOT NULL")
        .groupBy("discount_code", "customer_id")
        .agg(
            *named_columns(
                orders="count(order_id)",
                revenue="sum(order_value_eur)",
                first_used="min(order_date)",
                last_used="max(order_date)",
            )
        )
    )
    first_order_dates = first_orders(orders).select(
        "*", *named_columns(first_used="first_order_date")
    )
    return (
        code_usage.join(first_order_dates, ["customer_id", "first_used"], "left")
        .groupBy("discount_code")
        .agg(
            *named_columns(
                orders="sum(orders)",
                revenue_eur=money_sum("revenue"),
                customers="count(customer_id)",
                new_customers="count(first_order_date)",
                first_used="min(first_used)",
                last_used="max(last_used)",
            )
        )
    )


def compute_customer_lifetime_value(orders: DataFrame, report: DataFrame) -> DataFrame:
    """Compute each customer's orders and revenue to date, and days to first repeat purchase.

    ``acquisition_cost_eur`` is the report's blended CAC on the customer's first order date. The
    report is broadcast because it has only one row per day.
    """
    age_days = "datediff(order_date, first_order_date)"
    daily_totals = customer_days(
        filter_dated_customer_orders(orders),
        orders="count(*)",
        revenue="sum(order_value_eur)",
    )
    customers = daily_totals.groupBy("customer_id", "first_order_date").agg(
        *named_columns(
            last_order_date="max(order_date)",
            orders="sum(orders)",
            revenue_eur=money_sum("revenue"),
            revenue_90d_eur=money_sum(f"if({age_days} < 90, revenue, NULL)"),
            days_to_repeat=f"min({age_days}) FILTER (WHERE {age_days} > 0)",
        )
    )
    daily_cac = report.select(
        *named_columns(
            first_order_date="report_date", acquisition_cost_eur="blended_cac_eur"
        )
    )
    return customers.join(broadcast(daily_cac), "first_order_date", "left").selectExpr(
        *customers.columns, "acquisition_cost_eur"
    )


def compute_cohort_payback(
    orders: DataFrame, spend_by_day: DataFrame, period: Period
) -> DataFrame:
    """Compute monthly retention and payback per acquisition cohort through the end of the period.

    ``retention`` is the share of the cohort that ordered in a month. ``payback`` reaches 1 when the
    cohort's cumulative revenue covers the ad spend of its acquisition month.
    """
    cohort_activity = (
        filter_dated_customer_orders(orders)
        .filter(f"order_date <= {literal(period.last)}")
        .groupBy("customer_id", *named_columns(month="trunc(order_date, 'month')"))
        .agg(*named_columns(revenue="sum(order_value_eur)", earliest="min(order_date)"))
        .select(
            "*",
            *named_columns(
                first_order_date="min(earliest) OVER (PARTITION BY customer_id)"
            ),
        )
        .filter(period.contains("first_order_date"))
        .groupBy(
            *named_columns(cohort_month="trunc(first_order_date, 'month')"), "month"
        )
        .agg(
            *named_columns(
                active_customers="count(*)", revenue_eur=money_sum("revenue")
            )
        )
    )
    month_sequence = f"sequence(cohort_month, {literal(period.last)}, INTERVAL 1 MONTH)"
    cohort_spine = (
        join_daily_totals(period, spend_by_day)
        .groupBy(*named_columns(cohort_month="trunc(report_date, 'month')"))
        .agg(*named_columns(spend_eur=money_sum("meta_spend_eur")))
        .selectExpr("*", f"posexplode({month_sequence}) AS (month_offset, month)")
    )
    cumulative_window = "OVER (PARTITION BY cohort_month ORDER BY month_offset)"
    # Safe to broadcast: at most one row per (cohort_month, month) pair within the period.
    return (
        cohort_spine.join(broadcast(cohort_activity), ["cohort_month", "month"], "left")
        .fillna(0)
        .selectExpr(
            "cohort_month",
            "month_offset",
            f"first(active_customers) {cumulative_window} AS cohort_size",
            "spend_eur",
            "active_customers",
            "revenue_eur",
            f"{cast_money(f'sum(revenue_eur) {cumulative_window}')} AS cumulative_revenue_eur",
        )
        .select(
            "*",
            *named_columns(
                retention=ratio("active_customers", "cohort_size"),
                payback=ratio("cumulative_revenue_eur", "spend_eur"),
            ),
        )
    )
