"""Reconcile two reports by comparing their values for each date and column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roaslake.functions.money import RATIO_TYPE
from roaslake.functions.sql import literal
from roaslake.sources.report_store import REPORT_COLUMNS

RECONCILED_MEASURES = tuple(
    name
    for name in REPORT_COLUMNS
    if name not in ("report_date", "clicks", "impressions")
)
RECONCILE_DECIMAL_PLACES = 4


def reconcile(
    expected: DataFrame,
    actual: DataFrame,
    measures: Sequence[str] = RECONCILED_MEASURES,
) -> DataFrame:
    """Return one row per expected date and measure that differs after half-even rounding.

    The comparison is null-safe. A date missing from ``actual`` is a mismatch for every measure,
    even if the expected value is null. Dates present only in ``actual`` are ignored.
    """

    def round_half_even(expr: str) -> str:
        return f"CAST(bround({expr}, {RECONCILE_DECIMAL_PLACES}) AS {RATIO_TYPE})"

    comparison_structs = ", ".join(
        f"struct({literal(name)} AS column_name, {round_half_even(name)} AS expected, "
        f"{round_half_even(f'other.{name}')} AS actual)"
        for name in measures
    )
    return (
        _join_on_report_date(expected, actual)
        .selectExpr(
            "report_date",
            "other IS NULL AS is_absent",
            f"inline(array({comparison_structs}))",
        )
        .filter("is_absent OR expected IS DISTINCT FROM actual")
        .drop("is_absent")
    )


def mark_restated_days(report_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add a ``change`` column marking each day as ``added``, ``restated`` or ``unchanged``."""
    is_unchanged = " AND ".join(
        f"{name} <=> other.{name}" for name in report_df.columns
    )
    change_expr = (
        f"if(other IS NULL, 'added', if({is_unchanged}, 'unchanged', 'restated'))"
    )
    return _join_on_report_date(report_df, previous_df).selectExpr(
        *report_df.columns, f"{change_expr} AS change"
    )


def _join_on_report_date(report_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Left join on ``report_date``, nesting the matched row in the struct column ``other``."""
    return report_df.join(
        other_df.selectExpr("report_date", "struct(*) AS other"), "report_date", "left"
    )
