"""Ad spend response models for revenue and new customers: decomposition, forecasting and budgeting.

These are regressions on historical data, not experiments. Only weekday and trend are controlled
for, so the effect of any other confounder, such as a promotion, is attributed to the ads.
"""

import math
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from roaslake.estimates.regression import LinearModel, fit_least_squares
from roaslake.frames import materialize, create_summary_df
from roaslake.functions.money import MONEY_TYPE, rate
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.report import ROLLING_WINDOW_DAYS

# Weekday dummy variables, with Monday as the baseline, and a linear trend.
_CALENDAR_FEATURES = (
    *(f"weekday(report_date) = {day}" for day in range(1, ROLLING_WINDOW_DAYS)),
    "unix_date(report_date)",
)

_FORECAST_SPEND_DAYS = (3, 7, 14)
_OUTLIER_DEVIATIONS = 2.5
_CANDIDATES_SCHEMA = f"daily_budget_eur {MONEY_TYPE}, extrapolated boolean"


@dataclass(frozen=True)
class _ResponseCurve:
    """The expected daily response at budget b: ``base + slope * sqrt(b)``."""

    base: float
    slope: float

    def at(self, budget: str) -> str:
        return f"greatest({literal(self.base)} + {literal(self.slope)} * sqrt({budget}), 0)"

    def budgets_at_ratio(self, ratio: float) -> list[float]:
        """Return the budgets where response / budget equals ``ratio``, a quadratic in ``sqrt(b)``."""
        if ratio <= 0:
            raise ValueError(
                "the threshold must be positive, or every budget would meet it"
            )
        discriminant = self.slope**2 + 4 * ratio * self.base
        if discriminant < 0:
            return []
        roots = (
            (self.slope + sign * math.sqrt(discriminant)) / (2 * ratio)
            for sign in (-1, 1)
        )
        return [root**2 for root in roots if root > 0]


def decompose_revenue(report: DataFrame) -> DataFrame:
    """Decompose each day's fitted revenue into ad-attributed and baseline revenue.

    A single least-squares fit regresses revenue on weekday, trend and spend at lags of 0 to 6 days.
    The report's first six days lack that history and are dropped.
    """
    lags = {
        f"spend_{lag}_days_ago": f"lag(meta_spend_eur, {lag}) OVER (ORDER BY report_date)"
        for lag in range(ROLLING_WINDOW_DAYS)
    }
    daily_df = materialize(
        report.select("report_date", "revenue_eur", *named_columns(**lags)).dropna()
    )
    model = fit_least_squares(daily_df, "revenue_eur", [*_CALENDAR_FEATURES, *lags])
    return daily_df.select(
        "report_date",
        "revenue_eur",
        *named_columns(
            fitted_revenue=model.prediction, ad_revenue=model.contribution(lags)
        ),
    ).select("*", *named_columns(baseline_revenue="fitted_revenue - ad_revenue"))


def revenue_forecast(report: DataFrame, first_forecast_day: date) -> DataFrame:
    """Forecast revenue and ROAS from spend and calendar features, starting at ``first_forecast_day``.

    The model is trained on earlier days with positive revenue; the others are treated as outages.
    Recent spend is square-root transformed to model diminishing returns.
    """
    recent_spend = {
        f"spend_{window_days}d": _mean_spend(window_days)
        for window_days in _FORECAST_SPEND_DAYS
    }
    daily_df = materialize(
        report.select(
            "report_date",
            "meta_spend_eur",
            "revenue_eur",
            *named_columns(**recent_spend),
        )
    )
    is_training = f"report_date < {literal(first_forecast_day)}"
    features = [*_CALENDAR_FEATURES, *(f"sqrt({name})" for name in recent_spend)]
    model = _fit_without_outliers(
        daily_df.filter(f"{is_training} AND revenue_eur > 0"), "revenue_eur", features
    )
    forecast = f"greatest({model.prediction}, 0)"
    return daily_df.filter(f"NOT {is_training}").select(
        "report_date",
        "meta_spend_eur",
        "revenue_eur",
        *named_columns(
            forecast_revenue=forecast, forecast_roas=rate(forecast, "meta_spend_eur")
        ),
    )


def recommend_budget(
    report: DataFrame, threshold: float, num_steps: int = 50
) -> DataFrame:
    """Evaluate a range of constant daily budgets and flag the best one as ``recommended``.

    The best budget maximises new customers among those whose blended ROAS ``meets_threshold``; if
    none does, none is recommended. Expected values are for an average day of the report's last week.

    The candidates are a grid of ``num_steps`` steps around historical spend, plus the budgets at
    which expected ROAS crosses the threshold, even far outside the grid. The curves only hold for
    observed spend, so budgets outside the middle 90% of past weekly levels are marked ``extrapolated``.
    """
    daily_df = materialize(
        report.select(
            "report_date",
            "revenue_eur",
            "new_customers",
            *named_columns(
                budget=_mean_spend(ROLLING_WINDOW_DAYS),
                is_trading="meta_spend_eur > 0 AND revenue_eur > 0",
            ),
        )
    )
    features = [*_CALENDAR_FEATURES, "sqrt(budget)"]
    revenue_model = _fit_without_outliers(
        daily_df.filter("is_trading"), "revenue_eur", features
    )
    customer_model = _fit_without_outliers(
        daily_df.filter("is_trading"), "new_customers", features
    )

    revenue_curve, customer_curve = _build_last_week_curves(
        daily_df, revenue_model, customer_model
    )
    predictions = named_columns(
        expected_revenue=revenue_curve.at("daily_budget_eur"),
        expected_new_customers=customer_curve.at("daily_budget_eur"),
    )
    ratios = named_columns(
        expected_roas=rate("expected_revenue", "daily_budget_eur"),
        expected_cac=rate("daily_budget_eur", "expected_new_customers"),
    )
    sort_order = "meets_threshold DESC, expected_new_customers DESC, daily_budget_eur"
    is_best = f"meets_threshold AND row_number() OVER (ORDER BY {sort_order}) = 1"
    return (
        _generate_candidate_budgets(
            daily_df, num_steps, revenue_curve.budgets_at_ratio(threshold)
        )
        .select("*", *predictions)
        .select("*", *ratios)
        .select(
            "*",
            *named_columns(
                meets_threshold=f"expected_roas >= {literal(float(threshold))}"
            ),
        )
        .select("*", *named_columns(recommended=is_best))
        .orderBy("daily_budget_eur")
    )


def _build_last_week_curves(
    daily_df: DataFrame, *models: LinearModel
) -> list[_ResponseCurve]:
    last_week = daily_df.orderBy(desc("report_date")).limit(ROLLING_WINDOW_DAYS)
    calendar_exprs = (
        f"ifnull(avg({model.contribution(_CALENDAR_FEATURES)}), 0)" for model in models
    )
    return [
        _ResponseCurve(model.intercept + calendar_effect, model.weights["sqrt(budget)"])
        for model, calendar_effect in zip(
            models, last_week.selectExpr(*calendar_exprs).first()
        )
    ]


def _generate_candidate_budgets(
    daily_df: DataFrame, num_steps: int, crossings: list[float]
) -> DataFrame:
    """Return evenly spaced budgets around past spend, plus the cent on each side of a threshold crossing."""
    (spend_percentiles,) = (
        daily_df.filter("is_trading")
        .selectExpr("percentile(budget, array(0.05, 0.95))")
        .first()
    )
    low, high = spend_percentiles or (0, 0)
    candidate_cents = {
        round(100 * budget)
        for budget in np.linspace(0.75 * low, 1.25 * high, num_steps + 1)
    }
    for crossing in crossings:
        candidate_cents |= {
            math.ceil(100 * crossing - 0.1) - 1,
            math.floor(100 * crossing + 0.1) + 1,
        }
    candidates = (
        {
            "daily_budget_eur": Decimal(cents) / 100,
            "extrapolated": not low <= cents / 100 <= high,
        }
        for cents in candidate_cents
        if cents > 0
    )
    return create_summary_df(daily_df.sparkSession, candidates, _CANDIDATES_SCHEMA)


def _mean_spend(window_days: int) -> str:
    window = f"OVER (ORDER BY report_date ROWS {window_days - 1} PRECEDING)"
    return f"greatest(avg(double(meta_spend_eur)) {window}, 0)"


def _fit_without_outliers(
    daily_df: DataFrame, label: str, features: list[str]
) -> LinearModel:
    """Fit a model, then refit excluding days with large residuals, such as promotions and holidays."""
    initial_model = fit_least_squares(daily_df, label, features)
    tolerance = literal(_OUTLIER_DEVIATIONS * initial_model.residual_deviation)
    is_inlier = f"abs({label} - {initial_model.prediction}) <= {tolerance} + 1e-6 * abs({label})"
    return fit_least_squares(daily_df.filter(is_inlier), label, features)
