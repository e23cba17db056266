"""Data quality checks for the models.

Each check defines a failure condition and can list its violations. Failures for all of a model's
checks can be counted in one pass. A failed ``error`` check stops the run; a ``warn`` check does not.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roaslake.frames import union_all
from roaslake.functions.sql import literal, named_columns

PASS, WARN, ERROR = "pass", "warn", "error"


def worst_status(statuses: Iterable[str]) -> str:
    """Return the most severe status, or ``pass`` if there are none."""
    return max(statuses, key=(PASS, WARN, ERROR).index, default=PASS)


@dataclass(frozen=True)
class RowCheck:
    """Row-level check that fails for each row matching the SQL predicate ``fails_when``."""

    name: str
    fails_when: str
    severity: str = ERROR

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails_when)


def not_null(column: str) -> RowCheck:
    return RowCheck(f"{column}_not_null", f"{column} IS NULL")


def at_least(column: str, minimum: int) -> RowCheck:
    """Build a check for an inclusive lower bound. Null values pass."""
    return RowCheck(f"{column}_min_{minimum}", f"{column} < {minimum}")


@dataclass(frozen=True)
class UniqueCheck:
    """Uniqueness check that fails once for each duplicate key.

    Nulls in a single-column key are left to ``not_null``. In a composite key they compare as equal.
    """

    columns: tuple[str, ...]
    severity: str = ERROR

    @property
    def name(self) -> str:
        return f"{'_'.join(self.columns)}_unique"

    @property
    def fails_when(self) -> str:
        """The failure predicate for a grouped key whose row count is ``n_records``."""
        if len(self.columns) == 1:
            return f"n_records > 1 AND {self.columns[0]} IS NOT NULL"
        return "n_records > 1"

    def violations(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.columns)
            .agg(*named_columns(n_records="count(*)"))
            .filter(self.fails_when)
        )


@dataclass(frozen=True)
class ModelChecks:
    """Check suite for one model: a key uniqueness check and any number of row checks."""

    model: str
    key: UniqueCheck
    row_checks: tuple[RowCheck, ...]

    def run(self, df: DataFrame) -> DataFrame:
        """Return one row per check with ``failures``, ``status`` and the model's ``row_count``."""
        key_counts = df.groupBy(*self.key.columns).agg(
            *named_columns(
                n_records="count(*)",
                **{
                    check.name: f"count_if({check.fails_when})"
                    for check in self.row_checks
                },
            )
        )
        return self.from_counts(
            key_counts, repeated_keys=f"count_if({self.key.fails_when})"
        )

    def from_counts(self, counts: DataFrame, repeated_keys: str = "0L") -> DataFrame:
        """Build the output of ``run`` from pre-aggregated ``n_records`` and row check failures.

        The default assumes no duplicate keys, which holds for a table with one row per key.
        """
        failure_exprs = {
            self.key: repeated_keys,
            **{check: f"coalesce(sum(`{check.name}`), 0)" for check in self.row_checks},
        }
        structs = ", ".join(
            f"struct({literal(check.name)} AS check_name, {literal(check.severity)} AS severity, "
            f"{count_expr} AS failures)"
            for check, count_expr in failure_exprs.items()
        )
        return (
            counts.agg(
                *named_columns(
                    results=f"array({structs})", row_count="ifnull(sum(n_records), 0)"
                )
            )
            .selectExpr(
                f"{literal(self.model)} AS model", "row_count", "inline(results)"
            )
            .select(
                "*",
                *named_columns(status=f"if(failures = 0, {literal(PASS)}, severity)"),
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split on the ``error`` row checks into valid rows and invalid rows with ``failed_checks``."""
        error_checks = [check for check in self.row_checks if check.severity == ERROR]
        is_invalid = " OR ".join(f"({check.fails_when})" for check in error_checks)
        name_exprs = ", ".join(
            f"if({c.fails_when}, {literal(c.name)}, NULL)" for c in error_checks
        )
        failed_checks = named_columns(
            failed_checks=f"array_compact(array({name_exprs}))"
        )
        return df.filter(f"({is_invalid}) IS NOT TRUE"), df.filter(is_invalid).select(
            "*", *failed_checks
        )


ORDER_VALUE_NOT_NEGATIVE = at_least("order_value_eur", 0)
SPEND_NOT_NEGATIVE = at_least("spend_eur", 0)

# Indicates a failed shop load or a broken checkout. It only warns, so the run continues and the
# alert can distinguish it from a real drop in ROAS.
SPEND_WITHOUT_ORDERS = RowCheck(
    "spend_without_orders", "meta_spend_eur > 0 AND orders = 0", WARN
)

REQUIRED_ORDER_COLUMNS = ("order_id", "order_value_eur")

ORDER_CHECKS = ModelChecks(
    "stage_orders",
    UniqueCheck(("order_id",)),
    (*map(not_null, REQUIRED_ORDER_COLUMNS), ORDER_VALUE_NOT_NEGATIVE),
)
INSIGHT_CHECKS = ModelChecks(
    "stage_insights", UniqueCheck(("spend_date", "campaign_id")), (SPEND_NOT_NEGATIVE,)
)
REPORT_CHECKS = ModelChecks(
    "daily_performance",
    UniqueCheck(("report_date",)),
    (not_null("report_date"), SPEND_WITHOUT_ORDERS),
)


def build_quality_report(dfs_by_checks: Mapping[ModelChecks, DataFrame]) -> DataFrame:
    """Return each check's severity, failure count and status. All checks run even if some fail."""
    results = union_all(checks.run(df) for checks, df in dfs_by_checks.items())
    return results.drop("row_count")


def find_missing_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return each input row once per null required column, identified by ``column_name``."""
    name_exprs = ", ".join(
        f"if({not_null(name).fails_when}, {literal(name)}, NULL)" for name in columns
    )
    exploded_df = df.selectExpr(f"explode(array({name_exprs})) AS column_name", "*")
    return exploded_df.filter("column_name IS NOT NULL")


def negative_amounts(orders: DataFrame, insights: DataFrame) -> DataFrame:
    """Union the staged orders and insights with negative amounts. Both inputs need ``load_id``."""

    def to_common_schema(
        checks: ModelChecks, df: DataFrame, key: str, day: str, amount: str
    ) -> DataFrame:
        model = literal(checks.model)
        return df.select(
            *named_columns(
                model=model, record_id=key, record_date=day, amount_eur=amount
            ),
            "load_id",
        )

    invalid_orders = ORDER_VALUE_NOT_NEGATIVE.violations(orders)
    invalid_insights = SPEND_NOT_NEGATIVE.violations(insights)
    return union_all(
        [
            to_common_schema(
                ORDER_CHECKS,
                invalid_orders,
                "order_id",
                "order_date",
                "order_value_eur",
            ),
            to_common_schema(
                INSIGHT_CHECKS,
                invalid_insights,
                "campaign_id",
                "spend_date",
                "spend_eur",
            ),
        ]
    )
