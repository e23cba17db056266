"""Confidence intervals for weekly ROAS, using a Poisson bootstrap of orders.

Drawing a weight for every order in every resample would multiply the data by thousands. However,
the weights of ``n`` similar orders sum to a single Poisson draw with mean ``n``, so Spark aggregates
each week into narrow bins of order value and only the bins are resampled. A rare, very large order
falls in its own bin, which preserves its effect on the distribution.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roaslake.functions.money import MONEY_TYPE, money_sum, rate
from roaslake.functions.sql import named_columns
from roaslake.operators.report import join_daily_totals
from roaslake.settings import Period

_BANDS_PER_DOUBLING = 8
_BOUNDS_SCHEMA = f"week_start date, revenue_eur {MONEY_TYPE}, low double, high double"


def compute_weekly_roas_intervals(
    orders: DataFrame,
    spend_by_day: DataFrame,
    period: Period,
    confidence_level: float = 0.9,
    num_resamples: int = 4_000,
    seed: int = 0,
) -> DataFrame:
    """Return weekly ROAS with bounds ``roas_low`` and ``roas_high``, treating spend as fixed."""

    def resample_week(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values(["sign", "band"])
        week_start = bins.week_start.iloc[0]
        exact_means = bins.total / bins.orders
        means = exact_means.to_numpy(float)
        variances = (bins.squares / bins.orders - exact_means**2).to_numpy(float)

        rng = np.random.default_rng([seed, week_start.toordinal()])
        sampled_counts = rng.poisson(
            bins.orders.to_numpy(), size=(num_resamples, len(bins))
        )
        revenues = rng.normal(
            sampled_counts @ means, np.sqrt(sampled_counts @ variances.clip(min=0))
        )
        quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
        low, high = np.quantile(revenues, quantiles, method="inverted_cdf")
        return pd.DataFrame([(week_start, bins.total.sum(), low, high)])

    revenue_bounds = (
        orders.where(f"{period.contains('order_date')} AND order_value_eur != 0")
        .groupBy(
            *named_columns(
                week_start="trunc(order_date, 'week')",
                sign="sign(order_value_eur)",
                band=f"floor(log2(abs(order_value_eur)) * {_BANDS_PER_DOUBLING})",
            )
        )
        .agg(
            *named_columns(
                orders="count(*)",
                total="sum(order_value_eur)",
                squares="sum(order_value_eur * order_value_eur)",
            )
        )
        .groupBy("week_start")
        .applyInPandas(resample_week, _BOUNDS_SCHEMA)
    )
    weekly_spend = (
        join_daily_totals(period, spend_by_day)
        .groupBy(*named_columns(week_start="trunc(report_date, 'week')"))
        .agg(*named_columns(spend_eur=money_sum("meta_spend_eur")))
    )
    # Negative spend, after a refund, swaps the bounds.
    bounds = f"{rate('low', 'spend_eur')}, {rate('high', 'spend_eur')}"
    return (
        weekly_spend.join(broadcast(revenue_bounds), "week_start", "left")
        .fillna(0)
        .select(
            "week_start",
            "spend_eur",
            "revenue_eur",
            *named_columns(
                roas=rate("revenue_eur", "spend_eur"),
                roas_low=f"least({bounds})",
                roas_high=f"greatest({bounds})",
            ),
        )
    )
