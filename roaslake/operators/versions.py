"""Deduplicate raw records by selecting their latest version.

Each raw row is packed into a struct that sorts by load version first. The latest version is then
a plain ``max``, which Spark partially aggregates before the shuffle. This avoids skew: a record
with a billion versions costs no more than a billion distinct records.
"""

from pyspark.sql import DataFrame

from roaslake.functions.loads import LOAD_ID, load_version
from roaslake.functions.sql import named_columns
from roaslake.sources.raw import Source


def version_struct_sql(
    raw_df: DataFrame, source: Source, keep_load_id: bool = False
) -> str:
    """Return SQL for a sortable struct of a row's values; the maximum is the current version.

    Ties within a load are broken by raw values, with null lowest and NaN highest, so the result
    is independent of row order. Numbers that arrive as strings are compared numerically.
    """
    dtypes = dict(raw_df.dtypes)
    columns_to_cast = [
        name
        for name in source.values
        if dtypes[name] == "string" != source.columns[name]
    ]
    sort_fields = [
        (
            f"try_cast({name} AS {source.columns[name]}) AS {name}_rank"
            if name in columns_to_cast
            else name
        )
        for name in source.values
    ]
    passthrough_fields = (
        [*columns_to_cast, LOAD_ID] if keep_load_id else columns_to_cast
    )
    return f"struct({load_version()} AS load_version, {', '.join(sort_fields + passthrough_fields)})"


def get_latest_versions(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return each record's full raw row from its latest load, including null values."""
    version_expr = version_struct_sql(raw_df, source, keep_load_id=True)
    latest_df = raw_df.groupBy(*source.keys).agg(
        *named_columns(winner=f"max({version_expr})")
    )
    return latest_df.selectExpr(*source.keys, "winner.*").selectExpr(*source.columns)


def deduplicate_within_loads(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return one row per record key and load ID, with the highest-ranked version as ``winner``.

    Each record then has at most one row per load, so it is safe to partition a window by its key.
    """
    version_expr = version_struct_sql(raw_df, source)
    return raw_df.groupBy(*source.keys, LOAD_ID).agg(
        *named_columns(winner=f"max({version_expr})")
    )
