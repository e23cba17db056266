"""Alert analysis: duration, root causes and threshold tuning."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roaslake.functions.money import (
    MONEY_TYPE,
    cast_money,
    round_money,
    money_sum,
    rate,
    ratio,
)
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.alerts import (
    DATA_WARNING,
    NO_ACTION,
    ROAS_ALERT,
    action,
    classify_report,
)
from roaslake.operators.report import ROLLING_WINDOW_DAYS
from roaslake.operators.versions import version_struct_sql
from roaslake.sources.raw import ADS

CANDIDATE_THRESHOLDS = tuple(Decimal(quarters) / 4 for quarters in range(4, 13))

# (numerator, denominator) columns for each funnel stage from ad spend to revenue.
_FUNNEL_RATIOS = {
    "reach": ("impressions", "meta_spend_eur"),
    "click_rate": ("clicks", "impressions"),
    "conversion": ("orders", "clicks"),
    "basket": ("revenue_eur", "orders"),
}


def find_alert_streaks(report: DataFrame, threshold: float) -> DataFrame:
    """Return one row of totals per streak of consecutive days with the same alert or warning."""
    # Gaps and islands: date minus row number is constant within a streak, so it is the group key.
    streak_key = "date_sub(report_date, row_number() OVER (PARTITION BY action ORDER BY report_date))"
    return (
        classify_report(report, threshold)
        .filter(f"action != {literal(NO_ACTION)}")
        .select("*", *named_columns(streak=streak_key))
        .groupBy("action", "streak")
        .agg(
            *named_columns(
                start_date="min(report_date)",
                end_date="max(report_date)",
                days="int(count(*))",
                spend_eur=money_sum("meta_spend_eur"),
                revenue_eur=money_sum("revenue_eur"),
                lowest_roas="min(blended_roas)",
            )
        )
        .selectExpr(
            "start_date",
            "end_date",
            "action",
            "days",
            "spend_eur",
            "revenue_eur",
            "lowest_roas",
        )
    )


def count_alerts_by_threshold(
    report: DataFrame, thresholds: Sequence[Decimal] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the days on which each threshold would trigger an alert, for daily and 7-day ROAS."""
    threshold_array = (
        f"CAST(array({', '.join(map(literal, thresholds))}) AS array<{MONEY_TYPE}>)"
    )
    day_counts = {
        f"{action_name}_days": f"count_if(action = {literal(action_name)})"
        for action_name in (ROAS_ALERT, DATA_WARNING, NO_ACTION)
    }
    alerted_spend = money_sum(
        f"if(action = {literal(ROAS_ALERT)}, meta_spend_eur, NULL)"
    )
    return (
        report.selectExpr(
            "*",
            "stack(2, 'daily', blended_roas, '7d', blended_roas_7d) AS (basis, roas)",
        )
        .selectExpr("*", f"explode({threshold_array}) AS threshold")
        .select("*", *named_columns(action=action(has_row="true", roas="roas")))
        .groupBy("basis", "threshold")
        .agg(*named_columns(**day_counts, alerted_spend_eur=alerted_spend))
    )


def find_top_spend_increases(
    report: DataFrame, raw_insights: DataFrame, threshold: float, top_n: int = 5
) -> DataFrame:
    """Find the campaigns with the largest week-over-week spend increase on each ROAS alert date.

    Ties go to the numerically smaller campaign ID. The comparison dates (at most two per report
    date) are broadcast, so only matching raw rows are shuffled. That single shuffle both selects
    the latest versions and pairs them across the two dates.
    """
    comparison_dates = (
        classify_report(report, threshold)
        .filter(f"action = {literal(ROAS_ALERT)}")
        .selectExpr(
            "report_date",
            f"explode(array(report_date, report_date - {ROLLING_WINDOW_DAYS})) AS date",
        )
    )
    latest_version = f"max({version_struct_sql(raw_insights, ADS)})"
    sort_order = "increase_eur DESC, try_cast(campaign_id AS bigint), campaign_id"
    return (
        raw_insights.filter("campaign_id IS NOT NULL")
        .join(broadcast(comparison_dates), "date")
        .groupBy("report_date", "campaign_id")
        .agg(
            *named_columns(
                alert_day=f"{latest_version} FILTER (WHERE date = report_date)",
                week_before=f"{latest_version} FILTER (WHERE date < report_date)",
            )
        )
        .select(
            "*",
            *named_columns(
                spend_eur=round_money("alert_day.spend"),
                previous_spend_eur=f"coalesce({round_money('week_before.spend')}, 0)",
            ),
        )
        .select(
            "*",
            *named_columns(increase_eur=cast_money("spend_eur - previous_spend_eur")),
        )
        .filter("increase_eur > 0")
        .selectExpr(
            "report_date",
            f"row_number() OVER (PARTITION BY report_date ORDER BY {sort_order}) AS place",
            "string(campaign_id) AS campaign_id",
            "spend_eur",
            "previous_spend_eur",
            "increase_eur",
        )
        .filter(f"place <= {top_n}")
    )


def decompose_roas_drops(report: DataFrame, threshold: float) -> DataFrame:
    """Compare each funnel stage on a ROAS alert date with the preceding seven days.

    ROAS = impressions per euro * clicks per impression * orders per click * revenue per order.
    Each factor is the day's ratio divided by the prior week's, so their product is the relative
    change in ROAS. The smallest factor is the ``main_cause`` if it is below 1; if no stage
    declined, ROAS was already low. A factor is null if any of its denominators is 0.
    """
    factors = {
        f"{stage}_factor": rate(
            rate(num, denom), rate(_prior_week_sum(num), _prior_week_sum(denom))
        )
        for stage, (num, denom) in _FUNNEL_RATIOS.items()
    }
    min_factor = f"least({', '.join(factors)})"
    when_clauses = " ".join(
        f"WHEN {stage}_factor THEN {literal(stage)}" for stage in _FUNNEL_RATIOS
    )
    prior_week_roas = ratio(
        _prior_week_sum("revenue_eur"), _prior_week_sum("meta_spend_eur")
    )
    return (
        classify_report(report, threshold)
        .select("*", *named_columns(earlier_roas=prior_week_roas, **factors))
        .filter(f"action = {literal(ROAS_ALERT)}")
        .selectExpr(
            "report_date",
            "blended_roas",
            "earlier_roas",
            *factors,
            f"if({min_factor} < 1, CASE {min_factor} {when_clauses} END, NULL) AS main_cause",
        )
    )


def _prior_week_sum(measure: str) -> str:
    window_frame = f"ROWS BETWEEN {ROLLING_WINDOW_DAYS} PRECEDING AND 1 PRECEDING"
    return f"sum({measure}) OVER (ORDER BY report_date {window_frame})"
