"""Deduplicate, clean and cast versioned raw rows into one staged row per record."""

from pyspark.sql import DataFrame

from roaslake.functions.dates import local_date
from roaslake.functions.loads import LOAD_ID
from roaslake.functions.money import round_money
from roaslake.functions.sql import named_columns, select_list
from roaslake.functions.text import blank_to_null
from roaslake.operators.versions import version_struct_sql, deduplicate_within_loads
from roaslake.settings import DEFAULT_TIME_ZONE
from roaslake.sources.raw import ADS, SHOP, Source

_STRING_CAST_TEMPLATE = "string({})"


def build_staging_exprs(
    source: Source,
    version_expr: str,
    time_zone: str = DEFAULT_TIME_ZONE,
    id_format: str = _STRING_CAST_TEMPLATE,
) -> dict[str, str]:
    """Map each staged column to a SQL expression over the key columns and a version struct.

    Shop timestamps are in UTC, while ad metrics are per local day. Without converting to the local
    date, orders placed just after midnight would be joined to the wrong day's spend.
    """
    if source is SHOP:
        return {
            "order_id": id_format.format("order_id"),
            "customer_id": id_format.format(f"{version_expr}.customer_id"),
            "created_at_utc": f"{version_expr}.created_at",
            "order_date": local_date(f"{version_expr}.created_at", time_zone),
            "order_value_eur": round_money(f"{version_expr}.total_price"),
            "discount_code": blank_to_null(f"{version_expr}.discount_code"),
        }
    return {
        "spend_date": "date",
        "campaign_id": id_format.format("campaign_id"),
        "spend_eur": round_money(f"{version_expr}.spend"),
        "impressions": f"{version_expr}.impressions",
        "clicks": f"{version_expr}.clicks",
    }


def stage_orders(
    raw_orders_df: DataFrame,
    time_zone: str = DEFAULT_TIME_ZONE,
    with_load_id: bool = False,
) -> DataFrame:
    """Return one cleaned row per order, optionally with its source ``load_id``.

    Invalid rows are kept for the data quality checks to detect.
    """
    return _deduplicate_and_clean(raw_orders_df, SHOP, time_zone, with_load_id)


def stage_insights(raw_insights_df: DataFrame, with_load_id: bool = False) -> DataFrame:
    """Return one cleaned row per date and campaign; restatements supersede earlier metrics."""
    return _deduplicate_and_clean(raw_insights_df, ADS, DEFAULT_TIME_ZONE, with_load_id)


def stage_with_raw_ids(
    raw_df: DataFrame, source: Source, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Stage a source without casting IDs to strings, for queries that do not output IDs.

    Skipping the cast does not affect ID equality or nulls. Numeric IDs reduce shuffle size, and
    the rows stay partitioned by key, so grouping by that key again needs no extra shuffle.
    """
    return _deduplicate_and_clean(
        raw_df, source, time_zone, with_load_id=False, id_format="{}"
    )


def staging_sql(raw_df: DataFrame, raw_sql: str, source: Source, time_zone: str) -> str:
    """Return the staging query over ``raw_sql``, whose schema must match ``raw_df``."""
    staging_exprs = build_staging_exprs(
        source, f"max({version_struct_sql(raw_df, source)})", time_zone
    )
    group_keys = ", ".join(f"raw.{key}" for key in source.keys)
    return f"SELECT {select_list(**staging_exprs)} FROM ({raw_sql}) AS raw GROUP BY {group_keys}"


def build_order_version_history(
    raw_orders_df: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Build an SCD Type 2 order history, with validity intervals expressed as load IDs.

    An unchanged reload does not create a version, but reverting to earlier values does. Rows with
    a null ``valid_to_load`` are current and match the staged orders.
    """
    staging_exprs = build_staging_exprs(SHOP, "winner", time_zone)
    version_window = "OVER (PARTITION BY order_id ORDER BY load_version)"
    tracked_fields = (
        "struct(customer_id, created_at_utc, order_value_eur, discount_code)"
    )
    return (
        deduplicate_within_loads(raw_orders_df, SHOP)
        .select(*named_columns(**staging_exprs), LOAD_ID, "winner.load_version")
        .select(
            "*",
            *named_columns(
                unchanged=f"{tracked_fields} <=> lag({tracked_fields}) {version_window}"
            ),
        )
        .filter("NOT unchanged")
        .selectExpr(
            *staging_exprs,
            f"row_number() {version_window} AS version_no",
            f"{LOAD_ID} AS valid_from_load",
            f"lead({LOAD_ID}) {version_window} AS valid_to_load",
        )
    )


def _deduplicate_and_clean(
    raw_df: DataFrame,
    source: Source,
    time_zone: str,
    with_load_id: bool,
    id_format: str = _STRING_CAST_TEMPLATE,
) -> DataFrame:
    """Select and clean the latest version of each record in a single aggregation.

    If cleaning were a separate projection, Spark would inline its expressions into every
    downstream filter and convert each row's date or amount multiple times.
    """
    latest_expr = f"max({version_struct_sql(raw_df, source, with_load_id)})"
    staging_exprs = build_staging_exprs(source, latest_expr, time_zone, id_format)
    if with_load_id:
        staging_exprs["load_id"] = f"{latest_expr}.{LOAD_ID}"
    raw_keys = [raw_df[key] for key in source.keys]
    return (
        raw_df.groupBy(*raw_keys).agg(*named_columns(**staging_exprs)).drop(*raw_keys)
    )
