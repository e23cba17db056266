"""Predict final daily spend per campaign, since alerts fire before restatements arrive."""

from datetime import date

from pyspark.sql import DataFrame

from roaslake.analysis.lateness import insight_age_days
from roaslake.frames import materialize
from roaslake.functions.money import round_money, rate
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.versions import version_struct_sql
from roaslake.settings import DEFAULT_TIME_ZONE
from roaslake.sources.raw import ADS

# Days of history at which a campaign's own estimate and the global prior have equal weight.
_PRIOR_DAYS = 5

# Rounding limits cardinality, which keeps the median over all campaigns cheap to compute.
_GROWTH_FACTOR = f"greatest(round({rate('final_spend_eur', 'early_spend_eur')}, 3), 0)"


def estimate_final_spend(
    raw_insights: DataFrame, first_scored_day: date, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Return early spend and ``predicted_spend`` per campaign and day from ``first_scored_day`` on.

    The prediction is the early (next-morning) spend times the campaign's median growth factor on
    earlier days, shrunk towards the global median when the campaign has little history. Medians
    minimise absolute error and are robust to occasional extreme restatements.
    """
    spend_pairs = _get_early_and_final_spend(raw_insights, time_zone)
    is_training = f"spend_date < {literal(first_scored_day)}"
    campaign_growth = materialize(
        spend_pairs.filter(is_training)
        .groupBy("campaign_id")
        .agg(*named_columns(own_growth=f"median({_GROWTH_FACTOR})", days="count(*)"))
    )
    (prior_growth,) = campaign_growth.selectExpr(
        "coalesce(percentile(own_growth, 0.5, days), 1)"
    ).first()
    campaign_weight = f"days / (days + {_PRIOR_DAYS})"
    growth = f"{literal(prior_growth)} + coalesce({campaign_weight} * (own_growth - {literal(prior_growth)}), 0)"
    return (
        spend_pairs.filter(f"NOT {is_training}")
        .join(campaign_growth, "campaign_id", "left")
        .selectExpr(
            *spend_pairs.columns, f"early_spend_eur * ({growth}) AS predicted_spend"
        )
    )


def _get_early_and_final_spend(raw_insights: DataFrame, time_zone: str) -> DataFrame:
    version = version_struct_sql(raw_insights, ADS)
    return (
        raw_insights.filter("date IS NOT NULL AND campaign_id IS NOT NULL")
        .groupBy(*ADS.keys)
        .agg(
            *named_columns(
                early=f"max({version}) FILTER (WHERE {insight_age_days(time_zone)} = 1)",
                final=f"max({version})",
            )
        )
        .select(
            *named_columns(
                spend_date="date",
                campaign_id="string(campaign_id)",
                early_spend_eur=round_money("early.spend"),
                final_spend_eur=round_money("final.spend"),
            )
        )
        .filter("early_spend_eur > 0 AND final_spend_eur IS NOT NULL")
    )
