"""Multi-day report metrics: trailing windows, calendar rollups and lagged correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roaslake.functions.money import cast_money, money_sum, ratio
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.calendar import trailing_sum
from roaslake.operators.customers import customer_days
from roaslake.operators.report import join_daily_totals
from roaslake.settings import Period

GRAINS = ("week", "month", "quarter", "year")

_RATIOS = {
    "roas": ratio("revenue_eur", "spend_eur"),
    "cac_eur": ratio("spend_eur", "new_customers"),
}


def compute_trailing_metrics(
    report: DataFrame, window_lengths: Sequence[int] = (7, 14, 28)
) -> DataFrame:
    """Compute trailing sums per report date and window length, and derive ROAS and CAC from them."""
    window_structs = ", ".join(
        f"""struct(
            {days} AS window_days,
            int({trailing_sum("1", days)}) AS days_covered,
            {cast_money(trailing_sum("meta_spend_eur", days))} AS spend_eur,
            {cast_money(trailing_sum("revenue_eur", days))} AS revenue_eur,
            {trailing_sum("new_customers", days)} AS new_customers)"""
        for days in window_lengths
    )
    return (
        report.select("report_date", *named_columns(windows=f"array({window_structs})"))
        .selectExpr("report_date", "inline(windows)")
        .select("*", *named_columns(**_RATIOS))
    )


def compute_period_performance(
    orders: DataFrame,
    spend_by_day: DataFrame,
    period: Period,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Roll up daily metrics to calendar periods, with exact distinct buyer counts.

    A buyer is counted only on their first order date within each calendar period. This makes the
    distinct counts additive across days and avoids shuffling customers once per grain.
    """

    def period_start_sql(grain: str, date_col: str) -> str:
        return f"trunc({date_col}, {literal(grain)})"

    def first_seen_buyers_sql(grain: str) -> str:
        start_date = f"greatest({period_start_sql(grain, 'order_date')}, {literal(period.first)})"
        return f"count(customer_id) FILTER (WHERE (previous_date >= {start_date}) IS NOT TRUE)"

    previous_date = (
        "lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)"
    )
    daily_totals = (
        customer_days(orders, orders="count(order_id)", revenue="sum(order_value_eur)")
        .select("*", *named_columns(previous_date=previous_date))
        .groupBy("order_date")
        .agg(
            *named_columns(
                orders="sum(orders)",
                revenue_eur=money_sum("revenue"),
                new_customers="count_if(order_date = first_order_date)",
                **{f"{grain}_buyers": first_seen_buyers_sql(grain) for grain in grains},
            )
        )
    )
    stack_args = ", ".join(
        f"{literal(grain)}, {period_start_sql(grain, 'report_date')}, {grain}_buyers"
        for grain in grains
    )
    return (
        join_daily_totals(period, spend_by_day, order_date=daily_totals)
        .selectExpr(
            "*", f"stack({len(grains)}, {stack_args}) AS (grain, period_start, buyers)"
        )
        .groupBy("grain", "period_start")
        .agg(
            *named_columns(
                report_days="int(count(*))",
                spend_eur=money_sum("meta_spend_eur"),
                revenue_eur=money_sum("revenue_eur"),
                orders="sum(orders)",
                new_customers="sum(new_customers)",
                active_customers="sum(buyers)",
            )
        )
        .select("*", *named_columns(**_RATIOS))
    )


def compute_lag_correlation(report: DataFrame, max_lag: int = 14) -> DataFrame:
    """Correlate daily spend with revenue and new customers 0 to ``max_lag`` days later.

    The series are not adjusted for trend or weekly seasonality. A correlation is null if either
    series is constant.
    """
    lead_exprs = ", ".join(
        f"lead(struct(revenue_eur, new_customers), {lag}) OVER (ORDER BY report_date)"
        for lag in range(max_lag + 1)
    )
    return (
        report.select(
            "meta_spend_eur", *named_columns(later_days=f"array({lead_exprs})")
        )
        .selectExpr("meta_spend_eur", "posexplode(later_days) AS (lag_days, later)")
        .groupBy("lag_days")
        .agg(
            *named_columns(
                pairs="count(later)",
                revenue_correlation=_correlation("meta_spend_eur", "later.revenue_eur"),
                new_customer_correlation=_correlation(
                    "meta_spend_eur", "later.new_customers"
                ),
            )
        )
    )


def _correlation(x: str, y: str) -> str:
    """Return SQL for Pearson's r. The built-in ``corr`` raises on constant series in ANSI mode."""
    return (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
