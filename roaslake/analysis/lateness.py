"""Analysis of late-arriving orders, order corrections and ad spend restatements.

These metrics show how reliable the next-morning report is and how long the loader's lookback window
needs to be.
"""

from pyspark.sql import DataFrame

from roaslake.frames import union_all
from roaslake.functions.loads import load_day, load_version
from roaslake.functions.money import cast_money, round_money, money_sum, rate
from roaslake.functions.sql import named_columns
from roaslake.operators.staging import build_staging_exprs
from roaslake.operators.versions import version_struct_sql, deduplicate_within_loads
from roaslake.settings import DEFAULT_TIME_ZONE
from roaslake.sources.raw import ADS, SHOP

LOOKBACK_DAYS = 28


def insight_age_days(time_zone: str) -> str:
    """Return a SQL expression for the days between a raw insight's date and its local load date."""
    return f"datediff({load_day(time_zone)}, date)"


def late_orders(raw_orders: DataFrame, time_zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Summarize orders and revenue first loaded after the next-morning report, by order date."""
    orders = (
        raw_orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *named_columns(
                winner=f"max({version_struct_sql(raw_orders, SHOP)})",
                first_load=f"min({load_version()})",
            )
        )
        .select(
            *named_columns(**build_staging_exprs(SHOP, "winner", time_zone)),
            "first_load",
        )
    )
    delay_days = (
        f"greatest(datediff({load_day(time_zone, 'first_load')}, order_date), 0)"
    )
    return (
        orders.select("*", *named_columns(delay=delay_days))
        .groupBy("order_date")
        .agg(
            *named_columns(
                orders="count(*)",
                late_orders="count_if(delay > 1)",
                late_revenue_eur=money_sum("if(delay > 1, order_value_eur, NULL)"),
                max_delay_days="max(delay)",
            )
        )
        .filter("order_date IS NOT NULL")
    )


def summarize_order_corrections(version_history: DataFrame) -> DataFrame:
    """Summarize the revenue change between first and current order versions, by order date.

    ``corrected_orders`` counts an order on its original date. If a correction changes the date,
    revenue is subtracted from the original date and added to the new one.
    """
    is_first = "version_no = 1"
    is_current = "valid_to_load IS NULL"
    return (
        version_history.filter(f"({is_first}) != ({is_current})")
        .groupBy("order_date")
        .agg(
            *named_columns(
                corrected_orders=f"count_if({is_first})",
                withdrawn_eur=money_sum(f"if({is_first}, order_value_eur, NULL)"),
                replacement_eur=money_sum(f"if({is_current}, order_value_eur, NULL)"),
            )
        )
        .select(
            "*",
            *named_columns(change_eur=cast_money("replacement_eur - withdrawn_eur")),
        )
    )


def find_spend_restatements(
    raw_insights: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Find campaign days whose latest spend differs from the first load after the day closed."""
    age_days = insight_age_days(time_zone)
    versions = deduplicate_within_loads(raw_insights.filter(f"{age_days} > 0"), ADS)
    return (
        versions.select(
            "*",
            "winner.load_version",
            *named_columns(spend_eur=round_money("winner.spend"), age=age_days),
        )
        .groupBy(*ADS.keys)
        .agg(
            *named_columns(
                first_spend_eur="min_by(spend_eur, load_version)",
                latest_spend_eur="max_by(spend_eur, load_version)",
                n_loads="count(*)",
                latest_age_days="max(age)",
            )
        )
        .filter("first_spend_eur IS DISTINCT FROM latest_spend_eur")
        .selectExpr(
            "date AS spend_date",
            "string(campaign_id) AS campaign_id",
            "first_spend_eur",
            "latest_spend_eur",
            f"{cast_money('latest_spend_eur - first_spend_eur')} AS change_eur",
            "n_loads",
            "latest_age_days",
        )
    )


def compute_spend_maturity(
    raw_insights: DataFrame,
    max_age_days: int = LOOKBACK_DAYS,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Compare spend as of 0 to ``max_age_days`` days after the spend date with its final value.

    To avoid a cross join of campaign days and ages, each campaign day starts at zero known spend
    and every version contributes a delta at its age. A running sum by age accumulates the deltas.
    """
    age_days = f"least(greatest({insight_age_days(time_zone)}, 0), {max_age_days + 1})"
    versions = (
        raw_insights.filter("date IS NOT NULL")
        .groupBy(*ADS.keys, *named_columns(age_days=age_days))
        .agg(*named_columns(winner=f"max({version_struct_sql(raw_insights, ADS)})"))
        .select(
            *ADS.keys,
            "age_days",
            *named_columns(known=f"coalesce({round_money('winner.spend')}, 0)"),
        )
    )
    age_window = "PARTITION BY date, campaign_id ORDER BY age_days"
    version_comparisons = versions.select(
        "age_days",
        "known",
        *named_columns(
            earlier=f"lag(known) OVER ({age_window})",
            final=f"last(known) OVER ({age_window} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)",
        ),
    ).select(
        "*", *named_columns(before="coalesce(earlier, 0)", is_first="earlier IS NULL")
    )
    deltas = version_comparisons.groupBy("age_days").agg(
        *named_columns(
            final="sum(final) FILTER (WHERE is_first)",
            initial_gap="sum(abs(final)) FILTER (WHERE is_first)",
            initially_unsettled="count_if(is_first AND final != 0)",
            known_step="sum(known - before)",
            gap_step="sum(abs(known - final) - abs(before - final))",
            unsettled_step="count_if(known != final) - count_if(before != final)",
        )
    )

    def grand_total(measure: str) -> str:
        return f"coalesce(sum({measure}) OVER (), 0)"

    def running_total(measure: str) -> str:
        return f"coalesce(sum({measure}) OVER (ORDER BY age_days), 0)"

    age_spine = raw_insights.sparkSession.range(0, max_age_days + 1, numPartitions=1)
    metric_cols = named_columns(
        known_spend_eur=cast_money(running_total("known_step")),
        final_spend_eur=cast_money(grand_total("final")),
        absolute_gap_eur=cast_money(
            f"{grand_total('initial_gap')} + {running_total('gap_step')}"
        ),
        unsettled_pairs=f"{grand_total('initially_unsettled')} + {running_total('unsettled_step')}",
    )
    return (
        union_all(
            [age_spine.selectExpr("int(id) AS age_days", "true AS is_reported"), deltas]
        )
        .select("age_days", "is_reported", *metric_cols)
        .filter("is_reported")
        .drop("is_reported")
        .select(
            "*", *named_columns(known_share=rate("known_spend_eur", "final_spend_eur"))
        )
    )
