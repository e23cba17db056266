"""Estimate the carryover effect of ad spend (geometric adstock).

With a decay ``d``, a day's adstock (``carried_spend``) is ``1 - d`` times its spend plus ``d`` times
the previous day's adstock. On the first day it equals the spend.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from roaslake.functions.money import rate
from roaslake.functions.sql import named_columns

MAX_DECAY = 0.95

_STEPS_PER_UNIT = 2_000


def fit_carryover(report: DataFrame, max_decay: float = MAX_DECAY) -> DataFrame:
    """Compute daily ROAS on adstock, using the decay that maximises correlation with revenue.

    Adstock is a recurrence, so the report's days are collected into one array and aggregated once
    per decay in a fine grid search. If spend or revenue is constant, the decay is 0.
    """
    series = report.agg(
        *named_columns(
            days="sort_array(collect_list(struct(report_date, meta_spend_eur, revenue_eur)))",
            mean_spend="avg(double(meta_spend_eur))",
            mean_revenue="avg(double(revenue_eur))",
            revenue_deviation="stddev_pop(revenue_eur)",
            both_vary="stddev_pop(meta_spend_eur) > 0 AND stddev_pop(revenue_eur) > 0",
        )
    )
    centred_expr = """transform(days, day -> named_struct(
        'spend', day.meta_spend_eur - mean_spend, 'revenue', day.revenue_eur - mean_revenue))"""
    steps_expr = f"sequence(0, {round(max_decay * _STEPS_PER_UNIT)})"
    best_fit = (
        series.select("*", *named_columns(centred=centred_expr))
        .selectExpr(
            "*",
            f"explode(transform({steps_expr}, step -> step / {_STEPS_PER_UNIT})) AS decay",
        )
        .select(
            "days",
            "decay",
            *named_columns(correlation=f"if(both_vary, {_correlation()}, NULL)"),
        )
        .orderBy(desc_nulls_last("correlation"), "decay")
        .limit(1)
    )
    adstock_expr = f"""aggregate(
        slice(days, 2, position),
        double(days[0].meta_spend_eur),
        (carried, day) -> {_carryover_step("carried", "day.meta_spend_eur")})"""
    return (
        best_fit.selectExpr("*", "posexplode(days) AS (position, today)")
        .selectExpr(
            "today.*", "decay", "correlation", f"{adstock_expr} AS carried_spend"
        )
        .select("*", *named_columns(carried_roas=rate("revenue_eur", "carried_spend")))
    )


def _carryover_step(previous_adstock: str, spend: str) -> str:
    return f"((1 - decay) * {spend} + decay * {previous_adstock})"


def _correlation() -> str:
    """Return SQL for Pearson's r of adstock and revenue, summing ``centred`` values for precision."""
    adstock_expr = _carryover_step("sums.carried", "day.spend")
    return f"""aggregate(
        centred,
        named_struct('carried', centred[0].spend, 'total', 0d, 'squares', 0d, 'products', 0d),
        (sums, day) -> named_struct(
            'carried', {adstock_expr},
            'total', sums.total + {adstock_expr},
            'squares', sums.squares + pow({adstock_expr}, 2),
            'products', sums.products + {adstock_expr} * day.revenue),
        sums -> try_divide(
            sums.products,
            sqrt(size(centred) * sums.squares - pow(sums.total, 2)) * revenue_deviation))"""
