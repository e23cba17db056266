"""Raw table maintenance: archiving superseded versions and rolling back bad loads."""

from collections.abc import Collection, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from roaslake.frames import run_in_parallel, union_all
from roaslake.functions.loads import LOAD_ID
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.loads import is_loaded_as_of
from roaslake.operators.versions import version_struct_sql
from roaslake.plans.refresh import IncrementalReport
from roaslake.settings import Period
from roaslake.sources.raw import Source
from roaslake.sources.tables import RevisableTable

ARCHIVE = "archive"
QUARANTINE = "quarantine"

# The lookback window within which the loader resends data.
LOOKBACK_DAYS = 28


def compact_history(
    table: RevisableTable,
    source: Source,
    as_of: datetime,
    retention_days: int = LOOKBACK_DAYS,
) -> None:
    """Archive every version that was already superseded ``retention_days`` before ``as_of``.

    One copy of each record's latest version at the cutoff is retained, along with all newer rows,
    so staging as of any later time is unchanged. The join key is the row's file position rather
    than the record key, which avoids skew from records with many versions.
    """
    raw_df = table.read_with_places()
    is_loaded_by_cutoff = is_loaded_as_of(as_of - timedelta(days=retention_days))
    latest_positions = (
        raw_df.filter(is_loaded_by_cutoff)
        .groupBy(*source.keys)
        .agg(
            *named_columns(
                place=f"max(struct({version_struct_sql(raw_df, source)}, place)).place"
            )
        )
        .select("place", *named_columns(wins="true"))
    )
    flagged_df = raw_df.join(latest_positions, "place", "left")
    table.shelve(
        flagged_df.select(
            "*", *named_columns(leaves=f"{is_loaded_by_cutoff} AND wins IS NULL")
        ),
        ARCHIVE,
    )


def roll_back_loads(
    raw_tables: Mapping[Source, RevisableTable],
    report: IncrementalReport,
    load_ids: Mapping[Source, Collection[str]],
    period: Period,
) -> DataFrame:
    """Roll back the given loads from the raw tables, the current records and the report.

    Their rows are quarantined. Only the affected records are restaged, and totals are updated with
    the resulting deltas. Each step is atomic and idempotent. Returns the records reverted from
    these loads, including those reverted in earlier attempts.
    """

    def roll_back_source(source: Source) -> DataFrame:
        table = raw_tables[source]
        totals = report.totals[source]
        ids = load_ids.get(source, ())
        ids_sql = ", ".join(map(literal, ids)) or "NULL"
        flagged_df = table.read().select(
            "*", *named_columns(leaves=f"{LOAD_ID} IN ({ids_sql})")
        )
        if not flagged_df.filter("leaves").isEmpty():
            table.shelve(flagged_df, QUARANTINE)
        if ids:
            totals.records.withdraw(ids, table.read())
        totals.catch_up()
        return totals.records.withdrawals().filter(f"withdrawn_load_id IN ({ids_sql})")

    changes = run_in_parallel(
        report.store.spark,
        *(partial(roll_back_source, source) for source in raw_tables),
    )
    report.store.replace(report.draft(period))
    return union_all(changes)
