"""Campaign performance based on ad metrics only, without revenue attribution.

Staged insights have at most one row per campaign and day, so campaign window partitions stay small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roaslake.functions.money import RATIO_TYPE, cast_money, money_sum, rate, ratio
from roaslake.functions.sql import named_columns
from roaslake.operators.report import ROLLING_WINDOW_DAYS

_DATE_AND_CAMPAIGN_NOT_NULL = "spend_date IS NOT NULL AND campaign_id IS NOT NULL"


def compute_campaign_efficiency(insights: DataFrame) -> DataFrame:
    """Compute click-through rate, CPC, CPM and share of spend per month and campaign."""
    dated_insights = insights.filter("spend_date IS NOT NULL")
    daily_insights = dated_insights.select(
        "*", *named_columns(month_start="trunc(spend_date, 'month')")
    )
    campaign_totals = daily_insights.groupBy("month_start", "campaign_id").agg(
        *named_columns(
            spend_eur=money_sum("spend_eur"),
            impressions="coalesce(sum(impressions), 0)",
            clicks="coalesce(sum(clicks), 0)",
            active_days="count_if(spend_eur > 0)",
        )
    )
    # Broadcast the totals (one row per month); a window would send each month to a single task.
    monthly_totals = daily_insights.groupBy("month_start").agg(
        *named_columns(month_spend="sum(spend_eur)")
    )
    return campaign_totals.join(broadcast(monthly_totals), "month_start").select(
        *campaign_totals.columns,
        *named_columns(
            click_rate=rate("clicks", "impressions"),
            cost_per_click_eur=rate("spend_eur", "clicks"),
            cost_per_mille_eur=rate("1000 * spend_eur", "impressions"),
            spend_share=rate("spend_eur", "month_spend"),
        ),
    )


def compute_campaign_trailing_spend(insights: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per campaign with trailing 7-day spend, clicks and CPC.

    Each row is exploded to cover the missing dates before the campaign's next row, so gap filling
    needs no join and both windows share one shuffle.
    """
    campaign_window = "PARTITION BY campaign_id ORDER BY spend_date"
    trailing_window = (
        f"OVER ({campaign_window} ROWS {ROLLING_WINDOW_DAYS - 1} PRECEDING)"
    )
    fill_end_date = (
        f"coalesce(date_sub(lead(spend_date) OVER ({campaign_window}), 1), spend_date)"
    )
    return (
        insights.filter(_DATE_AND_CAMPAIGN_NOT_NULL)
        .select("*", *named_columns(until=fill_end_date))
        .selectExpr(
            "*", "explode(sequence(0, datediff(until, spend_date))) AS days_later"
        )
        .select(
            "campaign_id",
            *named_columns(
                spend_date="date_add(spend_date, days_later)",
                has_row="days_later = 0",
                spend_eur="if(days_later = 0, coalesce(spend_eur, 0), 0)",
                clicks="if(days_later = 0, coalesce(clicks, 0), 0)",
            ),
        )
        .select(
            "*",
            *named_columns(
                spend_7d_eur=cast_money(f"sum(spend_eur) {trailing_window}"),
                clicks_7d=f"sum(clicks) {trailing_window}",
            ),
        )
        .select(
            "*",
            *named_columns(cost_per_click_7d_eur=ratio("spend_7d_eur", "clicks_7d")),
        )
    )


def detect_campaign_spend_spikes(
    insights: DataFrame,
    factor: int = 3,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Return campaign days where spend exceeds ``factor`` times the campaign's baseline median.

    The median is exact and covers days with positive spend in the preceding ``lookback_days``.
    Prefiltering against the baseline minimum rules out most days without sorting their baseline.
    """
    baseline = f"""collect_list(spend_eur) OVER (
        PARTITION BY campaign_id ORDER BY unix_date(spend_date)
        RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"""
    median_low = "get(sort_array(baseline), int((size(baseline) - 1) / 2))"
    median_high = "get(sort_array(baseline), int(size(baseline) / 2))"
    return (
        insights.filter(f"{_DATE_AND_CAMPAIGN_NOT_NULL} AND spend_eur > 0")
        .select("*", *named_columns(baseline=baseline))
        .filter(f"size(baseline) >= {min_baseline_days}")
        .filter(f"spend_eur > {factor} * array_min(baseline)")
        .selectExpr(
            "campaign_id",
            "spend_date",
            "spend_eur",
            "bigint(size(baseline)) AS baseline_days",
            f"CAST(({median_low} + {median_high}) * 0.5 AS {RATIO_TYPE}) AS median_spend_eur",
        )
        .filter(f"spend_eur > {factor} * median_spend_eur")
    )
