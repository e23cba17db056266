"""Generates a small synthetic dataset with a high rate of edge cases.

Keys have low cardinality, so duplicate versions and ties are frequent. Orders cluster around
midnight, DST transitions and the report boundaries, and loads arrive both early and very late.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_DAYS = [
    start_date + timedelta(days=offset)
    for start_date, n_days in [
        (date(2024, 12, 27), 10),
        (date(2025, 3, 20), 16),
        (date(2025, 10, 12), 17),
        (date(2025, 12, 27), 12),
    ]
    for offset in range(n_days)
]
_TIMES = [
    "00:00",
    "01:30",
    "09:00",
    "12:00",
    "21:59:59.999999",
    "22:00",
    "22:59:59",
    "23:00",
]
_EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    1e17,
    0.0,
    -0.004,
    -0.005,
    -7.5,
    1.005,
    2.675,
    1e9,
]
_DISCOUNT_CODES = [
    "SAVE",
    " SAVE\t",
    "save",
    "",
    " 　",
    "​",
    "折扣",
    "\U0001f600",
    "x" * 5000,
]
_CAMPAIGN_IDS = [9, 10, 310700000000000001, 310700000000000002, -3, 11, 12, None]

_LOAD_ID_FIELD = {"_dlt_load_id": pa.string()}
_ORDER_SCHEMA = pa.schema(
    {
        "order_id": pa.int64(),
        "customer_id": pa.int64(),
        "created_at": pa.timestamp("us"),
        "total_price": pa.float64(),
        "discount_code": pa.string(),
        "_dlt_load_id": pa.string(),
    }
)
_INSIGHT_SCHEMA = pa.schema(
    {
        "date": pa.date32(),
        "campaign_id": pa.int64(),
        "spend": pa.float64(),
        "impressions": pa.int64(),
        "clicks": pa.int64(),
        "_dlt_load_id": pa.string(),
    }
)
_CHARGE_SCHEMA = pa.schema(
    {"order_id": pa.int64(), "vat": pa.float64(), "shipping": pa.float64()}
    | _LOAD_ID_FIELD
)
_REFUND_SCHEMA = pa.schema(
    {"refund_id": pa.int64(), "order_id": pa.int64(), "amount": pa.float64()}
    | {"refunded_at": pa.timestamp("us")}
    | _LOAD_ID_FIELD
)
_BUDGET_SCHEMA = pa.schema(
    {"month": pa.date32(), "campaign_id": pa.int64(), "budget": pa.float64()}
    | _LOAD_ID_FIELD
)
_LOG_SCHEMA = pa.schema(
    {
        "load_id": pa.string(),
        "schema_name": pa.string(),
        "status": pa.int64(),
        "inserted_at": pa.timestamp("us"),
    }
)
_RUN_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "started_at": pa.timestamp("us"),
        "roas_threshold": pa.float64(),
    }
)


class EdgeCaseRowGenerator:
    """Generates random raw rows, load log entries and scheduled runs."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def orders(self, count: int) -> list[tuple]:
        rows = []
        for _ in range(count):
            day = self._pick(_DAYS)
            customer_id = self._pick(
                [None, 7, 7, *(self._random.randrange(150) for _ in range(4))]
            )
            discount_code = self._pick([None, self._pick(_DISCOUNT_CODES)])
            order_id = self._rarely_null(self._random.randrange(300))
            created_at = self._rarely_null(self._instant(day))
            rows.append(
                (
                    order_id,
                    customer_id,
                    created_at,
                    self._amount(),
                    discount_code,
                    self._load_id(day),
                )
            )
        return self._with_near_copies(rows, changeable=(0, 1, 2, 3, 4, 5))

    def insights(self, count: int) -> list[tuple]:
        rows = []
        for _ in range(count):
            day = self._pick(_DAYS)
            metrics = [
                self._pick([None, 0, self._random.randrange(900)]) for _ in range(2)
            ]
            key = self._rarely_null(day), self._pick(_CAMPAIGN_IDS)
            rows.append((*key, self._amount(), *metrics, self._load_id(day)))
        return self._with_near_copies(rows, changeable=(2, 3, 4, 5))

    def charges(self, count: int) -> list[tuple]:
        rows = [
            (
                self._random.randrange(320),
                self._amount(),
                self._amount(),
                self._load_id(day),
            )
            for day in self._random.choices(_DAYS, k=count)
        ]
        return self._with_near_copies(rows, changeable=(1, 2, 3))

    def refunds(self, count: int) -> list[tuple]:
        rows = []
        for day in self._random.choices(_DAYS, k=count):
            order_id = self._rarely_null(self._random.randrange(320))
            refund_id = self._random.randrange(count)
            refunded_at = self._rarely_null(self._instant(day))
            rows.append(
                (refund_id, order_id, self._amount(), refunded_at, self._load_id(day))
            )
        return self._with_near_copies(rows, changeable=(1, 2, 3, 4))

    def budgets(self, count: int) -> list[tuple]:
        rows = [
            (
                day,
                self._pick([*_CAMPAIGN_IDS[:-2], 99]),
                self._amount(),
                self._load_id(day),
            )
            for day in self._random.choices([*_DAYS, date(2025, 2, 28)], k=count)
        ]
        return self._with_near_copies(rows, changeable=(0, 2, 3))

    def log_entries(self, count: int) -> list[tuple]:
        sources = ["shop", "ads", "shop", "ads", "Shop", None]
        return [
            (
                self._load_id(day),
                self._pick(sources),
                self._pick([0, 0, 0, 1]),
                self._instant(day),
            )
            for day in self._random.choices(_DAYS, k=count)
        ]

    def runs(self, count: int) -> list[tuple]:
        days = [
            self._pick(_DAYS) + timedelta(days=self._pick([0, 6])) for _ in range(count)
        ]
        return [
            (run_id, self._instant(day), self._pick([None, 0.5, 3.0]))
            for run_id, day in enumerate(days)
        ]

    def _pick(self, options):
        return self._random.choice(options)

    def _rarely_null(self, value):
        return None if self._random.random() < 0.04 else value

    def _instant(self, day: date) -> datetime:
        return datetime.fromisoformat(f"{day} {self._pick(_TIMES)}")

    def _amount(self) -> float | None:
        is_edge_case = self._random.random() < 0.2
        return (
            self._pick(_EDGE_CASE_AMOUNTS)
            if is_edge_case
            else round(self._random.lognormvariate(3, 1), 3)
        )

    def _load_id(self, day: date) -> str:
        if self._random.random() < 0.05:
            return "999999999.9"
        load_date = day + timedelta(days=self._pick([-1, 0, 0, 1, 1, 1, 2, 28, 29]))
        loaded_at = datetime.fromisoformat(
            f"{load_date} {self._pick(['09:00', '22:59:59'])}"
        )
        epoch_seconds = int(loaded_at.replace(tzinfo=UTC).timestamp())
        return f"{epoch_seconds}{self._pick(['', '.5', '.499999999', '.499999998'])}"

    def _with_near_copies(
        self, rows: list[tuple], changeable: tuple[int, ...]
    ) -> list[tuple]:
        """Add near-duplicate rows that differ in at most one column, then shuffle all rows."""
        near_duplicates = []
        for row in self._random.choices(rows, k=len(rows) // 2):
            column_index = self._pick(changeable)
            value = self._pick([row, self._pick(rows)])[column_index]
            near_duplicates.append(
                (*row[:column_index], value, *row[column_index + 1 :])
            )
        return self._random.sample(
            rows + near_duplicates, k=len(rows) + len(near_duplicates)
        )


def write_edge_case_tables(folder: Path, seed: int, size: int = 100) -> None:
    generator = EdgeCaseRowGenerator(seed)
    tables = {
        "raw_orders": (generator.orders(5 * size), _ORDER_SCHEMA),
        "incoming_orders": (generator.orders(size), _ORDER_SCHEMA),
        "raw_insights": (generator.insights(6 * size), _INSIGHT_SCHEMA),
        "incoming_insights": (generator.insights(size), _INSIGHT_SCHEMA),
        "load_log": (generator.log_entries(20 * size), _LOG_SCHEMA),
        "scheduled_runs": (generator.runs(size), _RUN_SCHEMA),
        "order_charges": (generator.charges(5 * size), _CHARGE_SCHEMA),
        "order_refunds": (generator.refunds(3 * size), _REFUND_SCHEMA),
        "ad_budgets": (generator.budgets(size), _BUDGET_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
