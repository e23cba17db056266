"""Test data builders and result comparison helpers. All rows are synthetic."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roaslake.operators.report import daily_performance
from roaslake.settings import Period, Settings
from roaslake.sources.folders import Folder
from roaslake.sources.raw import ADS, SHOP

LOG_SCHEMA = (
    "load_id string, schema_name string, status long, inserted_at timestamp_ntz"
)


def jan(day: int) -> date:
    """Return the given day of January 2025; out-of-range days roll over into adjacent months."""
    return date(2025, 1, 1) + timedelta(days=day - 1)


def make_morning_settings(day: int, **overrides) -> Settings:
    return Settings(clock=datetime.fromisoformat(f"{jan(day)} 05:30"), **overrides)


def load(day: int) -> str:
    """Return the ID of a load run at 04:00 UTC on the given day of January 2025."""
    return f"{int(datetime.fromisoformat(f'{jan(day)} 04:00').replace(tzinfo=UTC).timestamp())}.1"


def order(order_id, customer=1, at=1, price=10.0, code=None, load_id=load(2)) -> tuple:
    """Build a raw order row; ``at`` is a day of January (at noon) or a UTC timestamp string."""
    placed_at = f"{jan(at)} 12:00" if isinstance(at, int) else at
    return (
        order_id,
        customer,
        placed_at and datetime.fromisoformat(placed_at),
        price,
        code,
        load_id,
    )


def make_insight(
    day, campaign=1, spend=10.0, impressions=100, clicks=5, load_id=load(2)
) -> tuple:
    return (
        None if day is None else jan(day),
        campaign,
        spend,
        impressions,
        clicks,
        load_id,
    )


def make_load_log_entries(source: str, *days: int) -> list[tuple]:
    """Build one load log entry per day, each completing ten minutes after the load starts."""
    return [
        (load(day), source, 0, datetime.fromisoformat(f"{jan(day)} 04:10"))
        for day in days
    ]


@contextmanager
def crash_at_publish(folder_name: str):
    """Inject an OSError just before publishing to the named folder and assert the block raises it."""
    original_publish = Folder.publish

    def publish_or_crash(folder, staged, name):
        if folder.location.endswith(f"/{folder_name}"):
            raise OSError("disk gone")
        original_publish(folder, staged, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk gone"
    ):
        patch.setattr(Folder, "publish", publish_or_crash)
        yield


def make_df(spark, rows, schema: str):
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(row_type)), row_type
    )


def raw_orders(spark, *rows):
    return make_df(spark, rows, SHOP.schema)


def raw_insights(spark, *rows):
    return make_df(spark, rows, ADS.schema)


def make_report(spark, *days):
    """Build a report starting on 1 January from daily (spend, revenue, orders, new customers) tuples."""

    def to_decimal(amount):
        return Decimal(f"{amount:.2f}")

    totals = make_df(
        spark,
        [
            (
                jan(day),
                to_decimal(spend),
                to_decimal(revenue),
                int(orders),
                int(customers),
            )
            for day, (spend, revenue, orders, customers) in enumerate(days, start=1)
        ],
        "day date, spend_eur decimal(18,2), revenue_eur decimal(18,2), orders long, "
        "new_customers long",
    )
    return daily_performance(
        totals.selectExpr(
            "day AS order_date",
            "revenue_eur",
            "orders",
            "new_customers",
            "0L AS orders_with_discount",
            "0L AS orders_without_customer",
        ),
        totals.selectExpr(
            "day AS spend_date", "spend_eur", "0L AS clicks", "0L AS impressions"
        ),
        Period(jan(1), jan(len(days))),
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first, optionally selecting only ``columns``."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    assert actual.dtypes == expected.dtypes
    assert Counter(actual.collect()) == Counter(expected.collect())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result, comparing floats approximately."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "two empty results would prove nothing"
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert _sorted_table_rows(actual) == [
        tuple(_approx(value) if isinstance(value, float) else value for value in row)
        for row in _sorted_table_rows(expected)
    ]


def _approx(value: float):
    return pytest.approx(value, rel=1e-9, nan_ok=True)


def _sorted_table_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    def rank(value):
        if value is None:
            return (0,)
        return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)

    return [rank(value) for value in row]
