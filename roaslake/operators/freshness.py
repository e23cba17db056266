"""Source freshness checks based on the age of each source's latest load.

A missing load looks like a day with no spend, on which no alert can fire, so only a freshness check
detects it. Freshness is measured by load time, not by the business dates in the data.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from roaslake.frames import create_summary_df, union_all
from roaslake.functions.dates import seconds_between
from roaslake.functions.loads import (
    LOAD_ID,
    is_valid_load_time,
    load_version,
    loaded_at,
)
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.checks import ERROR, PASS, WARN
from roaslake.operators.loads import get_completed_loads
from roaslake.settings import Settings
from roaslake.sources.raw import SOURCES, Source


def source_freshness(
    raw_by_source: Mapping[Source, DataFrame], settings: Settings
) -> DataFrame:
    """Return one row per source with the timestamp and age of its latest load, and a status.

    A load whose id is not a valid timestamp cannot be ordered. It is reported in
    ``unreadable_load`` and causes an error status until it is withdrawn.
    """
    load_ids = union_all(
        raw.select(*named_columns(source=literal(source.name)), LOAD_ID)
        for source, raw in raw_by_source.items()
    )
    all_sources = create_summary_df(
        load_ids.sparkSession,
        [{"source": source.name} for source in raw_by_source],
        "source string",
    )
    latest_loads = (
        union_all([load_ids.distinct(), all_sources])
        .groupBy("source")
        .agg(
            *named_columns(
                max_loaded_at=loaded_at(
                    f"max(if({is_valid_load_time()}, {load_version()}, NULL))"
                ),
                unreadable_load=f"max({LOAD_ID}) FILTER (WHERE NOT {is_valid_load_time()})",
            )
        )
    )
    age = seconds_between("max_loaded_at", literal(settings.clock))
    status = f"if(unreadable_load IS NULL, {_freshness_status(age, settings)}, {literal(ERROR)})"
    return latest_loads.select("*", *named_columns(age_seconds=age, status=status))


def compute_freshness_history(
    raw_by_source: Mapping[Source, DataFrame],
    load_log: DataFrame,
    runs: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute each source's freshness as of every run start, from load ids and from the load log.

    Loads, log entries and runs are unioned into one timeline per source, where a running maximum
    finds the latest load as of each run. The timeline has a few rows per day at any load size.
    """
    loads = [
        raw.select(LOAD_ID)
        .distinct()
        .select(*named_columns(source=literal(source.name), loaded_at=loaded_at()))
        for source, raw in raw_by_source.items()
    ]
    completions = get_completed_loads(load_log, *raw_by_source).select(
        "source", "inserted_at"
    )
    source_names = ", ".join(literal(source.name) for source in raw_by_source)
    run_starts = runs.selectExpr(
        "run_id", "started_at", f"explode(array({source_names})) AS source"
    )

    window = "OVER (PARTITION BY source ORDER BY coalesce(loaded_at, inserted_at, started_at))"
    running_max_cols = named_columns(
        max_loaded_at=f"max(loaded_at) {window}",
        max_completed_at=f"max(inserted_at) {window}",
    )
    age = seconds_between("max_loaded_at", "started_at")
    log_age = seconds_between("max_completed_at", "started_at")
    return (
        union_all([*loads, completions, run_starts])
        .select("run_id", "source", "started_at", *running_max_cols)
        .filter("started_at IS NOT NULL")
        .selectExpr(
            "run_id",
            "source",
            "max_loaded_at",
            f"{age} AS age_seconds",
            f"{_freshness_status(age, settings)} AS status",
            "max_completed_at",
            f"{_freshness_status(log_age, settings)} AS log_status",
        )
    )


def _freshness_status(age_seconds: str, settings: Settings) -> str:
    """Return the SQL status expression. Limits are inclusive; a null age (no load) is an error."""
    cases = [
        f"WHEN source = {literal(name)} AND {age_seconds} <= {limit.total_seconds()} "
        f"THEN {literal(status)}"
        for name, limits in zip(SOURCES, map(settings.limits_of, SOURCES))
        for status, limit in ((PASS, limits.warn_after), (WARN, limits.error_after))
    ]
    return f"CASE {' '.join(cases)} ELSE {literal(ERROR)} END"
