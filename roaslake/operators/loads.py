"""Load-level filtering, auditing and duplicate key detection."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from roaslake.frames import broadcast_if_small, union_all
from roaslake.functions.dates import local_date, unix_time
from roaslake.functions.loads import LOAD_ID, load_time
from roaslake.functions.money import round_money, money_sum
from roaslake.functions.sql import literal, named_columns
from roaslake.settings import DEFAULT_TIME_ZONE
from roaslake.sources.raw import Source

# The loader's status code for a completed load.
LOAD_STATUS_COMPLETED = 0


def get_completed_loads(load_log: DataFrame, *sources: Source) -> DataFrame:
    """Return log entries for completed loads of the given sources. A load may be logged twice."""
    source_names = ", ".join(literal(source.name) for source in sources)
    entries = load_log.filter(
        f"status = {LOAD_STATUS_COMPLETED} AND schema_name IN ({source_names})"
    )
    return entries.selectExpr("schema_name AS source", "load_id", "inserted_at")


def filter_to_completed_loads(
    raw: DataFrame, source: Source, load_log: DataFrame
) -> DataFrame:
    """Return raw rows from completed loads, excluding rows written by aborted loads."""
    load_ids = (
        get_completed_loads(load_log, source)
        .selectExpr(f"load_id AS {LOAD_ID}")
        .distinct()
    )
    return raw.join(broadcast_if_small(load_ids), LOAD_ID, "left_semi")


def is_loaded_as_of(as_of: datetime) -> str:
    """Return a SQL predicate matching raw rows loaded at or before ``as_of``."""
    return f"{load_time()} <= {unix_time(literal(as_of))}"


def filter_loaded_as_of(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return raw rows loaded at or before ``as_of``."""
    return raw.filter(is_loaded_as_of(as_of))


def count_rows_per_load(raw: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each load id."""
    return raw.groupBy(LOAD_ID).agg(*named_columns(row_count="count(*)"))


def audit_loads(
    raw_by_source: Mapping[Source, DataFrame],
    load_log: DataFrame,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Classify each load in the data or log as ``complete``, ``unlogged`` (aborted) or ``empty``."""
    load_stats = union_all(
        _summarize_loads(raw, source, time_zone)
        for source, raw in raw_by_source.items()
    )
    completed_loads = (
        get_completed_loads(load_log, *raw_by_source)
        .groupBy("source", "load_id")
        .agg(*named_columns(completed_at="min(inserted_at)"))
    )
    return load_stats.join(completed_loads, ["source", "load_id"], "full").selectExpr(
        "source",
        "load_id",
        """CASE
               WHEN completed_at IS NULL THEN 'unlogged'
               WHEN row_count IS NULL THEN 'empty'
               ELSE 'complete'
           END AS state""",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(key_count, 0) AS key_count",
        "first_date",
        "last_date",
        "completed_at",
    )


def _summarize_loads(raw: DataFrame, source: Source, time_zone: str) -> DataFrame:
    def to_local_date(expr: str) -> str:
        return (
            expr
            if source.columns[source.time_column] == "date"
            else local_date(expr, time_zone)
        )

    per_key = raw.groupBy(LOAD_ID, *source.keys).agg(
        *named_columns(
            copies="count(*)",
            earliest=f"min({source.time_column})",
            latest=f"max({source.time_column})",
        )
    )
    return per_key.groupBy(*named_columns(load_id=LOAD_ID)).agg(
        *named_columns(
            source=literal(source.name),
            row_count="sum(copies)",
            key_count="count(*)",
            first_date=to_local_date("min(earliest)"),
            last_date=to_local_date("max(latest)"),
        )
    )


def count_load_defects(raw_by_source: Mapping[Source, DataFrame]) -> DataFrame:
    """Count defects per source and load across all raw rows. Accepts batch or streaming input."""
    combined_df = union_all(
        raw.select(
            *named_columns(
                source=literal(source.name),
                load_id=LOAD_ID,
                lacks_id=f"{source.id_column} IS NULL",
                lacks_date=f"{source.time_column} IS NULL",
                amount=round_money(source.amount_column),
            )
        )
        for source, raw in raw_by_source.items()
    )
    return combined_df.groupBy("source", "load_id").agg(
        *named_columns(
            row_count="count(*)",
            null_ids="count_if(lacks_id)",
            null_dates="count_if(lacks_date)",
            null_amounts="count_if(amount IS NULL)",
            negative_amounts="count_if(amount < 0)",
            amount_eur=money_sum("amount"),
        )
    )


def find_duplicate_keys(raw: DataFrame, source: Source) -> DataFrame:
    """Return keys that occur in more than one raw row, with their row and load counts.

    ``conflicting_loads`` counts the loads containing differing rows for the key. Rows within a load
    are identical if and only if their min and max are equal, which avoids pairwise comparison.
    """
    payload = f"struct({', '.join(source.values)})"
    per_load = raw.groupBy(*source.keys, LOAD_ID).agg(
        *named_columns(copies="count(*)", conflicts=f"min({payload}) < max({payload})")
    )
    per_key = per_load.groupBy(*source.keys).agg(
        *named_columns(
            n_records="sum(copies)",
            n_loads="count(*)",
            conflicting_loads="count_if(conflicts)",
        )
    )
    return per_key.filter("n_records > 1")
