"""Build the models, run data quality checks, register SQL views and write the report."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from roaslake.frames import materialize_together, union_all
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.checks import (
    ERROR,
    PASS,
    REPORT_CHECKS,
    build_quality_report,
    worst_status,
)
from roaslake.operators.report import daily_performance
from roaslake.plans.models import Models
from roaslake.sources.report_store import ReportStore

SKIPPED = "skipped"

REPORT_MODEL = "daily_performance"
MODEL_LAYERS = {
    "stage_orders": "staging",
    "stage_insights": "staging",
    "first_orders": "intermediate",
    "daily_orders": "intermediate",
    "daily_spend": "intermediate",
    REPORT_MODEL: "marts",
}
UPSTREAM_STAGING_MODELS = {
    "first_orders": "stage_orders",
    "daily_orders": "stage_orders",
    "daily_spend": "stage_insights",
}
VIEWS = tuple(name for name in MODEL_LAYERS if name != REPORT_MODEL)


@dataclass(frozen=True)
class ModelResult:
    """A model's build result: its most severe check status, or ``skipped`` with no row count."""

    model: str
    status: str = SKIPPED
    row_count: int | None = None

    @property
    def layer(self) -> str:
        return MODEL_LAYERS[self.model]

    @property
    def materialized(self) -> str:
        return "view" if self.model in VIEWS else "table"


def register_views(models: Models, *names: str) -> None:
    """Register the named staging and intermediate models (all by default) as temporary views."""
    for name in names or VIEWS:
        getattr(models, name).createOrReplaceTempView(name)


def build_models(models: Models, store: ReportStore) -> list[ModelResult]:
    """Build and validate each model, skipping those downstream of a failed ``error`` check.

    The stored report is overwritten only if the new one builds without errors; otherwise the last
    valid report is kept. Checks, row counts and daily totals share one staging shuffle per source.
    """
    staging_checks_df = union_all(
        checks.run(df) for checks, df in models.staged_by_checks.items()
    )
    outcomes_df, daily_orders_df, daily_spend_df = materialize_together(
        union_all(
            [
                staging_checks_df,
                _build_row_count_outcome("first_orders", models.first_orders),
            ]
        ),
        models.daily_orders,
        models.daily_spend,
    )
    daily_outcome_dfs = [
        _build_row_count_outcome("daily_orders", daily_orders_df),
        _build_row_count_outcome("daily_spend", daily_spend_df),
    ]
    view_results = _collect_model_results(
        union_all([outcomes_df, *daily_outcome_dfs]).collect()
    )
    results = {
        name: result
        for name, result in view_results.items()
        if name not in UPSTREAM_STAGING_MODELS
        or view_results[UPSTREAM_STAGING_MODELS[name]].status != ERROR
    }
    register_views(models, *results)
    if results.keys() == set(VIEWS):
        report_df = daily_performance(daily_orders_df, daily_spend_df, models.period)
        results |= _collect_model_results(REPORT_CHECKS.run(report_df).collect())
        if results[REPORT_MODEL].status != ERROR:
            store.replace(report_df)
    return [results.get(name, ModelResult(name)) for name in MODEL_LAYERS]


def check_models(models: Models) -> tuple[DataFrame, DataFrame]:
    """Return the report and all check results, using one scan and staging shuffle per source.

    Unlike ``build_models``, this runs every check regardless of upstream failures.
    """
    staging_checks_df, daily_orders_df, daily_spend_df = materialize_together(
        build_quality_report(models.staged_by_checks),
        models.daily_orders,
        models.daily_spend,
    )
    report_df = daily_performance(daily_orders_df, daily_spend_df, models.period)
    return report_df, union_all(
        [staging_checks_df, build_quality_report({REPORT_CHECKS: report_df})]
    )


def count_view_rows(spark: SparkSession, names: Sequence[str] = VIEWS) -> DataFrame:
    """Return the ``row_count`` of each registered ``model`` view."""
    count_queries = (
        f"SELECT '{name}' AS model, count(*) AS row_count FROM {name}" for name in names
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def _build_row_count_outcome(model: str, df: DataFrame) -> DataFrame:
    """Return a passing outcome with the row count for a model that has no checks."""
    return df.agg(
        *named_columns(model=literal(model), status=literal(PASS), row_count="count(*)")
    )


def _collect_model_results(outcomes: Sequence[Row]) -> dict[str, ModelResult]:
    results = {}
    for model in {outcome.model for outcome in outcomes}:
        model_outcomes = [outcome for outcome in outcomes if outcome.model == model]
        status = worst_status(outcome.status for outcome in model_outcomes)
        results[model] = ModelResult(model, status, model_outcomes[0].row_count)
    return results
