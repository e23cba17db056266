"""Schemas and readers for the two raw sources. Both are append-only, with many versions per key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import NAMESPACE_URL, uuid5

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roaslake.frames import union_all
from roaslake.functions.dates import zoned_to_timestamp_ntz
from roaslake.functions.loads import LOAD_ID
from roaslake.functions.sql import literal, named_columns, select_list
from roaslake.sources.folders import Folder, is_path
from roaslake.sources.tables import RevisableTable


class SchemaError(ValueError):
    """Raised when a table is incompatible with the schema of its source."""


@dataclass(frozen=True, eq=False)
class Source:
    """Schema and key definition of a raw source.

    Attributes:
        name: The source name used in the load log.
        columns: The declared data type of each required column.
        keys: The record key columns; nulls compare as equal.
        id_column: The order or campaign ID column.
        time_column: The event timestamp or date column, or None if the parent order supplies it.
        amount_column: The amount column, in euros.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...]
    id_column: str
    time_column: str | None
    amount_column: str

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def values(self) -> tuple[str, ...]:
        """The columns that may change between versions, in tie-breaking order."""
        return tuple(name for name in self.columns if name not in (*self.keys, LOAD_ID))


SHOP = Source(
    name="shop",
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "created_at": "timestamp_ntz",
        "total_price": "double",
        "discount_code": "string",
        LOAD_ID: "string",
    },
    keys=("order_id",),
    id_column="order_id",
    time_column="created_at",
    amount_column="total_price",
)

ADS = Source(
    name="ads",
    columns={
        "date": "date",
        "campaign_id": "bigint",
        "spend": "double",
        "impressions": "bigint",
        "clicks": "bigint",
        LOAD_ID: "string",
    },
    keys=("date", "campaign_id"),
    id_column="campaign_id",
    time_column="date",
    amount_column="spend",
)

SOURCES = {source.name: source for source in (SHOP, ADS)}

# Additional tables loaded alongside these two sources.
CHARGES = Source(
    name="charges",
    columns={
        "order_id": "bigint",
        "vat": "double",
        "shipping": "double",
        LOAD_ID: "string",
    },
    keys=("order_id",),
    id_column="order_id",
    time_column=None,
    amount_column="vat",
)

REFUNDS = Source(
    name="refunds",
    columns={
        "refund_id": "bigint",
        "order_id": "bigint",
        "amount": "double",
        "refunded_at": "timestamp_ntz",
        LOAD_ID: "string",
    },
    keys=("refund_id",),
    id_column="refund_id",
    time_column="refunded_at",
    amount_column="amount",
)

BUDGETS = Source(
    name="budgets",
    columns={
        "month": "date",
        "campaign_id": "bigint",
        "budget": "double",
        LOAD_ID: "string",
    },
    keys=("month", "campaign_id"),
    id_column="campaign_id",
    time_column="month",
    amount_column="budget",
)

# String or decimal IDs and amounts skip the declared cast, which could lose letters or precision.
_ID_COLUMNS = {"order_id", "customer_id", "campaign_id", "refund_id"}
_AMOUNT_COLUMNS = {"total_price", "spend", "vat", "shipping", "amount", "budget"}
_WHOLE_NUMBER_PATTERN = literal(r"^(-?[0-9]+)\.0*$")


def read_source(spark: SparkSession, source: Source, *locations: str) -> DataFrame:
    """Read all raw rows of a source from one or more Parquet folders or catalog tables.

    A folder without data files yields no rows; a missing folder raises an error.
    """
    tables = [
        _read_location(spark, source, _resolve_location(spark, source, location))
        for location in locations
    ]
    return union_all(map(_select_columns, tables, _align_column_types(tables, source)))


def build_source_sql(
    spark: SparkSession, source: Source, schema_name: str, *locations: str
) -> str:
    """Build a session-independent SQL equivalent of ``read_source`` that picks up later loads.

    Schema inference fails on an empty folder, so it is registered as a table in ``schema_name``.
    """
    resolved_locations = [
        _resolve_location(spark, source, location) for location in locations
    ]
    tables = [
        _read_location(spark, source, location) for location in resolved_locations
    ]
    selects = []
    for location, table, columns in zip(
        resolved_locations, tables, _align_column_types(tables, source)
    ):
        table_name = (
            f"parquet.`{Folder(spark, location).location}`"
            if is_path(location)
            else location
        )
        if is_path(location) and table.isEmpty():
            folder = Folder(spark, location).location
            table_name = (
                f"{schema_name}.raw_{source.name}_{uuid5(NAMESPACE_URL, folder).hex}"
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({table.schema.toDDL()}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {literal(folder)}"
            )
        selects.append(f"SELECT {select_list(**columns)} FROM {table_name}")
    return " UNION ALL ".join(selects)


def conform_to_schema(table: DataFrame, source: Source) -> DataFrame:
    """Select the source's columns and conform them to its schema, dropping extra columns.

    Raises:
        SchemaError: A required column is missing, or a timestamp column has a non-timestamp type.
    """
    return _select_columns(table, *_align_column_types([table], source))


def _resolve_location(spark: SparkSession, source: Source, location: str) -> str:
    """Return the current data location, which changes with each revision of a ``RevisableTable``."""
    table = (
        RevisableTable(spark, location, source.schema) if is_path(location) else None
    )
    return table.rows_location if table and table.exists() else location


def _read_location(spark: SparkSession, source: Source, location: str) -> DataFrame:
    if not is_path(location):
        return spark.table(location)
    try:
        return spark.read.parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(source.schema).parquet(
            location, recursiveFileLookup=True
        )


def _select_columns(table: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return (
        table
        if table.columns == list(columns.values())
        else table.select(*named_columns(**columns))
    )


def _align_column_types(
    tables: Sequence[DataFrame], source: Source
) -> list[dict[str, str]]:
    """Build each table's column expressions, casting to string where the types would conflict."""
    table_dtypes = [
        {name.lower(): dtype for name, dtype in table.dtypes} for table in tables
    ]
    missing = [
        name
        for name in source.columns
        if not all(name in dtypes for dtypes in table_dtypes)
    ]
    if missing:
        raise SchemaError(
            f"source '{source.name}' lacks the columns {', '.join(missing)}"
        )
    projections: list[dict[str, str]] = [{} for _ in tables]
    for name, declared_type in source.columns.items():
        exprs, result_types = zip(
            *(
                _conform_column(name, dtypes[name], declared_type)
                for dtypes in table_dtypes
            )
        )
        for projection, expr in zip(projections, exprs):
            projection[name] = (
                expr if len(set(result_types)) == 1 else f"string({expr})"
            )
    return projections


def _conform_column(name: str, actual_type: str, declared_type: str) -> tuple[str, str]:
    """Return a column's SQL expression and result type, stripping zero fractions from IDs."""
    if name in _ID_COLUMNS and actual_type == "string":
        return f"regexp_replace({name}, {_WHOLE_NUMBER_PATTERN}, '$1')", actual_type
    if (
        name in _ID_COLUMNS
        and actual_type.startswith("decimal")
        and not actual_type.endswith(",0)")
    ):
        return (
            f"if({name} = floor({name}), string(floor({name})), string({name}))",
            "string",
        )
    if (
        actual_type == declared_type
        or name in _ID_COLUMNS | _AMOUNT_COLUMNS
        and actual_type.startswith(("string", "decimal"))
    ):
        return name, actual_type
    if declared_type == "timestamp_ntz" and not actual_type.startswith("timestamp"):
        raise SchemaError(f"column {name} must be a timestamp, not {actual_type}")
    expr = zoned_to_timestamp_ntz(name) if actual_type == "timestamp" else name
    return f"CAST({expr} AS {declared_type})", declared_type
