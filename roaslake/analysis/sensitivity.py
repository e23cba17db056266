"""Sensitivity analysis of report metrics under alternative business rules."""

from pyspark.sql import DataFrame

from roaslake.functions.money import money_sum, ratio
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.customers import filter_identified_orders
from roaslake.operators.report import weekly_ratio_sql, join_daily_totals
from roaslake.settings import Period


def compute_timezone_impact(
    orders: DataFrame, spend_by_day: DataFrame, period: Period, threshold: float
) -> DataFrame:
    """Compare daily revenue and ROAS using local versus UTC order dates.

    ``crosses_threshold`` flags days where using UTC would wrongly trigger or suppress an alert.
    """
    daily_revenue = (
        orders.groupBy("order_date", *named_columns(utc_date="date(created_at_utc)"))
        .agg(*named_columns(revenue="sum(order_value_eur)", order_rows="count(*)"))
        .selectExpr(
            "*", "stack(2, true, order_date, false, utc_date) AS (is_local, day)"
        )
        .groupBy("day")
        .agg(
            *named_columns(
                revenue_eur=money_sum("if(is_local, revenue, NULL)"),
                utc_revenue_eur=money_sum("if(is_local, NULL, revenue)"),
                shifted_orders="sum(order_rows) FILTER (WHERE is_local AND utc_date != order_date)",
            )
        )
    )
    threshold_sql = literal(float(threshold))
    crosses_threshold = (
        f"((blended_roas < {threshold_sql}) != (utc_roas < {threshold_sql})) IS TRUE"
    )
    return (
        join_daily_totals(period, spend_by_day, day=daily_revenue)
        .selectExpr(
            "report_date",
            "meta_spend_eur",
            "revenue_eur",
            f"{ratio('revenue_eur', 'meta_spend_eur')} AS blended_roas",
            "utc_revenue_eur",
            f"{ratio('utc_revenue_eur', 'meta_spend_eur')} AS utc_roas",
            "shifted_orders",
        )
        .select("*", *named_columns(crosses_threshold=crosses_threshold))
    )


def compute_short_history_impact(
    orders: DataFrame, spend_by_day: DataFrame, period: Period
) -> DataFrame:
    """Compute CAC and count customers misclassified as new if pre-period orders are excluded."""
    start_date = literal(period.first)
    daily_new_customers = (
        filter_identified_orders(orders)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                apparent_first_date=f"min(order_date) FILTER (WHERE order_date >= {start_date})",
                is_really_new=f"min(order_date) >= {start_date}",
            )
        )
        .groupBy("apparent_first_date")
        .agg(
            *named_columns(
                new_customers="count_if(is_really_new)", short_new_customers="count(*)"
            )
        )
    )
    return join_daily_totals(
        period, spend_by_day, apparent_first_date=daily_new_customers
    ).selectExpr(
        "report_date",
        "new_customers",
        f"{ratio('meta_spend_eur', 'new_customers')} AS blended_cac_eur",
        "short_new_customers",
        "short_new_customers - new_customers AS false_new_customers",
        f"{ratio('meta_spend_eur', 'short_new_customers')} AS short_cac_eur",
    )


def compute_roas_without_discounts(
    orders: DataFrame, spend_by_day: DataFrame, period: Period
) -> DataFrame:
    """Compute conservative ROAS and CAC by excluding discounted orders.

    A discount code suggests the order came from an influencer or email campaign. A new customer
    counts only if none of the orders on their first order date used a code.
    """
    revenue = (
        orders.filter("discount_code IS NULL")
        .groupBy("order_date")
        .agg(*named_columns(plain_revenue_eur=money_sum("order_value_eur")))
    )
    new_customers = (
        filter_identified_orders(orders)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                first_order_date="min(order_date)",
                first_code_date="min(order_date) FILTER (WHERE discount_code IS NOT NULL)",
            )
        )
        .filter("first_code_date IS DISTINCT FROM first_order_date")
        .groupBy("first_order_date")
        .agg(*named_columns(plain_new_customers="count(*)"))
    )
    return join_daily_totals(
        period, spend_by_day, order_date=revenue, first_order_date=new_customers
    ).select(
        "report_date",
        "meta_spend_eur",
        "plain_revenue_eur",
        "plain_new_customers",
        *named_columns(
            plain_roas=ratio("plain_revenue_eur", "meta_spend_eur"),
            plain_cac_eur=ratio("meta_spend_eur", "plain_new_customers"),
            plain_roas_7d=weekly_ratio_sql("plain_revenue_eur", "meta_spend_eur"),
            plain_cac_7d_eur=weekly_ratio_sql("meta_spend_eur", "plain_new_customers"),
        ),
    )
