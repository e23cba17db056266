"""Budget pacing: track month-to-date spend against budget to catch overruns early."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roaslake.frames import union_all
from roaslake.functions.money import cast_money, round_money, money_sum, ratio
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.calendar import build_date_spine
from roaslake.operators.report import ROLLING_WINDOW_DAYS
from roaslake.operators.versions import version_struct_sql
from roaslake.settings import Period
from roaslake.sources.raw import BUDGETS

OVERRUN_TOLERANCE = Decimal("0.1")


def compute_budget_pacing(
    insights: DataFrame, raw_budgets: DataFrame, period: Period
) -> DataFrame:
    """Compare each day's month-to-date spend with the prorated budget and project month-end spend.

    Rows with scope ``campaign`` cover every campaign with a budget or an insight in that month;
    each day also has one row with scope ``total``. Budget dates are truncated to the month, and the
    latest load takes precedence. Budget-derived columns are null when there is no budget.
    """
    campaign_days = _build_campaign_days(insights, raw_budgets, period)
    daily_totals = (
        union_all([campaign_days, build_date_spine(insights.sparkSession, period)])
        .groupBy("report_date")
        .agg(
            *named_columns(
                scope="'total'",
                budget_eur=cast_money("sum(budget_eur)"),
                spend_to_date_eur=money_sum("spend_to_date_eur"),
            )
        )
    )
    days_elapsed = "day(report_date)"
    days_in_month = "day(last_day(report_date))"
    planned_spend = cast_money(f"budget_eur * {days_elapsed} / {days_in_month}")
    projected_spend = cast_money(
        f"spend_to_date_eur * {days_in_month} / {days_elapsed}"
    )
    return union_all([campaign_days, daily_totals]).select(
        "*",
        *named_columns(
            planned_to_date_eur=planned_spend,
            pace=ratio("spend_to_date_eur", "planned_to_date_eur"),
            projected_spend_eur=projected_spend,
            projected_overrun_eur=cast_money("projected_spend_eur - budget_eur"),
        ),
    )


def evaluate_overrun_warnings(
    pacing: DataFrame, tolerance: Decimal = OVERRUN_TOLERANCE
) -> DataFrame:
    """Backtest overrun warnings against actual campaign spend for completed months.

    An overrun exceeds a positive budget by more than the relative ``tolerance``. Warnings can fire
    from day 7, once every day of the week has been observed, through the month's second-to-last
    day. The ``outcome`` is ``foreseen``, ``missed`` or ``false_alarm``; months with neither a
    warning nor an overrun are omitted. Both projections and actuals use the latest budgets and
    spend rather than point-in-time values.
    """
    is_overrun = f"projected_overrun_eur > {literal(tolerance)} * budget_eur"
    is_month_end = "report_date = last_day(report_date)"
    is_warning = f"{is_overrun} AND day(report_date) >= {ROLLING_WINDOW_DAYS} AND NOT {is_month_end}"
    outcome = (
        "if(NOT overran, 'false_alarm', if(warned_on IS NULL, 'missed', 'foreseen'))"
    )
    return (
        pacing.filter("scope = 'campaign' AND budget_eur > 0")
        .groupBy(
            *named_columns(month="trunc(report_date, 'MM')"),
            "campaign_id",
            "budget_eur",
        )
        .agg(
            *named_columns(
                spend_eur=f"max(spend_to_date_eur) FILTER (WHERE {is_month_end})",
                warned_on=f"min(report_date) FILTER (WHERE {is_warning})",
                overran=f"any({is_overrun} AND {is_month_end})",
            )
        )
        .filter("spend_eur IS NOT NULL AND (overran OR warned_on IS NOT NULL)")
        .select("*", *named_columns(outcome=outcome))
        .drop("overran")
    )


def _build_campaign_days(
    insights: DataFrame, raw_budgets: DataFrame, period: Period
) -> DataFrame:
    """Build one row per campaign and day with its budget and month-to-date spend.

    A single shuffle groups each campaign's monthly budget with at most 31 daily spend records.
    """
    spend = insights.select(
        "campaign_id",
        *named_columns(
            month="trunc(spend_date, 'MM')", figure="struct(spend_date, spend_eur)"
        ),
    )
    budgets = raw_budgets.select(
        *named_columns(
            campaign_id="string(campaign_id)",
            month="trunc(month, 'MM')",
            plan=version_struct_sql(raw_budgets, BUDGETS),
        )
    )
    spend_to_date = f"""aggregate(
        filter(figures, day -> day.spend_date <= report_date AND day.spend_eur IS NOT NULL),
        {cast_money("0")},
        (total, day) -> {cast_money("total + day.spend_eur")}
    )"""
    return (
        union_all([spend, budgets])
        .filter(Period(period.first.replace(day=1), period.last).contains("month"))
        .groupBy("month", "campaign_id")
        .agg(
            *named_columns(
                budget_eur=round_money("max(plan).budget"),
                figures="collect_list(figure)",
            )
        )
        .withColumn("report_date", expr("explode(sequence(month, last_day(month)))"))
        .filter(period.contains("report_date"))
        .select(
            "report_date",
            *named_columns(scope="'campaign'"),
            "campaign_id",
            "budget_eur",
            *named_columns(spend_to_date_eur=spend_to_date),
        )
    )
