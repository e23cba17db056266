"""Incremental refresh of first orders, daily totals and the report.

Each table is derived from a ``CurrentRecords`` table and shares the number of the last upstream
version it processed. An update applies only the changes after that version, so a job interrupted
between two table writes catches up on its next run and never applies a change twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roaslake.frames import create_empty_df, run_in_parallel, union_all
from roaslake.functions.loads import LOAD_ID
from roaslake.functions.money import MONEY_TYPE
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.checks import ModelChecks
from roaslake.operators.customers import filter_identified_orders
from roaslake.operators.report import daily_performance
from roaslake.plans.current import CurrentRecords
from roaslake.settings import DEFAULT_TIME_ZONE, Period
from roaslake.sources.changelog import ChangeLog
from roaslake.sources.folders import Folder
from roaslake.sources.raw import ADS, SHOP
from roaslake.sources.report_store import ReportStore
from roaslake.sources.tables import SnapshotTable

_ORDER_TOTALS_SCHEMA = (
    f"order_date date, orders bigint, revenue_eur {MONEY_TYPE}, new_customers bigint, "
    "orders_without_customer bigint, orders_with_discount bigint"
)
_SPEND_TOTALS_SCHEMA = (
    f"spend_date date, spend_eur {MONEY_TYPE}, impressions bigint, clicks bigint, campaigns bigint, "
    "spend_eur_values bigint, impressions_values bigint, clicks_values bigint"
)
_FIRST_ORDER_CHANGES_SCHEMA = "customer_id string, change string, old_first_order_date date, new_first_order_date date"
_SPEND_MEASURES = ("spend_eur", "impressions", "clicks")
_TIME_ZONE_FILE = "_time_zone"


class OrderHistory:
    """The current orders, plus order counts per customer and day.

    The counts identify a customer's next-earliest order date when a correction removes the first
    order. They are bucketed by customer, and even the largest account has only one row per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        time_zone: str = DEFAULT_TIME_ZONE,
        buckets: int | None = None,
    ):
        _pin_time_zone(Folder(spark, location), time_zone)
        self.orders = CurrentRecords(
            spark, SHOP, f"{location}/orders", time_zone, buckets
        )
        self._days = ChangeLog(
            spark,
            f"{location}/customer_days",
            ["customer_id"],
            _net_orders_per_day,
            buckets,
        )

    def catch_up(self) -> int:
        """Update the counts to the current version of ``orders`` and return that version."""
        since = self._days.version()
        version = self.orders.version()
        if since < version:
            changes = filter_identified_orders(self.orders.signed_changes(since))
            counts = _net_orders_per_day(changes.withColumnRenamed("sign", "orders"))
            self._days.append(counts, version)
        return version

    def first_order_changes(self, since: int) -> DataFrame:
        """Return the customers whose first order changed after version ``since``.

        Each row is marked ``added``, ``removed`` or ``moved`` and has the old and new dates.
        """
        counts = self._days.lookup(since=since) if since else self._days.read(since)
        customer_days = counts.groupBy("customer_id", "order_date").agg(
            *named_columns(
                had_orders="sum(if(is_recent, 0, orders)) > 0",
                has_orders="sum(orders) > 0",
            )
        )
        customers = customer_days.groupBy("customer_id").agg(
            *named_columns(
                existed="any(had_orders)",
                remains="any(has_orders)",
                old_first_order_date="min(order_date) FILTER (WHERE had_orders)",
                new_first_order_date="min(order_date) FILTER (WHERE has_orders)",
            )
        )
        return customers.filter(
            "existed != remains OR old_first_order_date IS DISTINCT FROM new_first_order_date"
        ).selectExpr(
            "customer_id",
            "if(NOT existed, 'added', if(remains, 'moved', 'removed')) AS change",
            "old_first_order_date",
            "new_first_order_date",
        )


class FirstOrderTable:
    """A stored table of first order dates. An update writes only the customers that changed."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        time_zone: str = DEFAULT_TIME_ZONE,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._history = OrderHistory(spark, location, time_zone, buckets)
        self._log = ChangeLog(
            spark,
            f"{location}/first_orders",
            ["customer_id"],
            _get_latest_customer_upserts,
            buckets,
        )

    def update(self, raw_orders: DataFrame) -> DataFrame:
        """Merge new orders, then apply and return the resulting inserts, updates and deletes."""
        self._history.orders.merge(raw_orders)
        since = self._log.version()
        version = self._history.catch_up()
        if since == version:
            return create_empty_df(self._spark, _FIRST_ORDER_CHANGES_SCHEMA)
        changes = self._history.first_order_changes(since)
        self._log.append(
            changes.select("*", *named_columns(version=literal(version))), version
        )
        return self._log.read(since).filter("is_recent").selectExpr(*changes.columns)

    def read(self) -> DataFrame:
        """Return the ``first_orders`` rows for all orders merged so far."""
        if not self._log.version():
            return create_empty_df(
                self._spark, "customer_id string, first_order_date date"
            )
        customers = _get_latest_customer_upserts(self._log.read())
        return customers.selectExpr(
            "customer_id", "new_first_order_date AS first_order_date"
        )


class OrderTotals:
    """Stored daily order totals. Dates with no remaining orders are retained with zero totals."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        time_zone: str = DEFAULT_TIME_ZONE,
        buckets: int | None = None,
    ):
        self._history = OrderHistory(spark, location, time_zone, buckets)
        self._totals = SnapshotTable(
            spark, f"{location}/daily_orders", _ORDER_TOTALS_SCHEMA
        )
        self.records = self._history.orders

    def update(self, raw_orders: DataFrame) -> None:
        """Merge new rows and update the totals for every affected date, regardless of age."""
        self.records.merge(raw_orders)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply pending changes from ``records``."""
        _apply_deltas(self._totals, self._corrections, self._history.catch_up())

    def read(self) -> DataFrame:
        """Return the ``daily_orders`` rows, with null revenue replaced by 0."""
        return self._totals.read()

    def new_customers(self) -> DataFrame:
        """Return new customer counts by first order date, omitting dates with none."""
        daily_totals = self.read().filter("new_customers > 0")
        return daily_totals.selectExpr(
            "order_date AS first_order_date", "new_customers"
        )

    def _corrections(self, since: int) -> DataFrame:
        order_deltas = self.records.signed_changes(since).select(
            "order_date",
            *named_columns(
                orders="if(order_id IS NULL, 0, sign)",
                revenue_eur=_signed_measure_sql("order_value_eur"),
                orders_without_customer="if(customer_id IS NULL, sign, 0)",
                orders_with_discount="if(discount_code IS NULL, 0, sign)",
            ),
        )
        new_customer_deltas = self._history.first_order_changes(since).selectExpr(
            "stack(2, old_first_order_date, -1, new_first_order_date, 1) "
            "AS (order_date, new_customers)"
        )
        return union_all(
            [order_deltas, new_customer_deltas.filter("order_date IS NOT NULL")]
        )


class SpendTotals:
    """Stored daily ad totals. A restatement retracts the values that it replaces."""

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.records = CurrentRecords(
            spark, ADS, f"{location}/insights", buckets=buckets
        )
        self._totals = SnapshotTable(
            spark, f"{location}/daily_spend", _SPEND_TOTALS_SCHEMA
        )

    def update(self, raw_insights: DataFrame) -> None:
        """Merge new rows and update the totals for every affected date, regardless of age."""
        self.records.merge(raw_insights)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply pending changes from ``records``."""
        _apply_deltas(self._totals, self._corrections, self.records.version())

    def read(self) -> DataFrame:
        """Return the ``daily_spend`` rows with a ``campaigns`` count for each day.

        A non-null count is stored with each sum to distinguish a zero sum from all-null input.
        """
        measure_exprs = {
            name: f"if({name}_values > 0, {name}, NULL)" for name in _SPEND_MEASURES
        }
        daily_totals = self._totals.read().filter("campaigns > 0")
        return daily_totals.select(
            "spend_date", *named_columns(**measure_exprs), "campaigns"
        )

    def _corrections(self, since: int) -> DataFrame:
        return self.records.signed_changes(since).select(
            "spend_date",
            *named_columns(
                campaigns="sign",
                **{name: _signed_measure_sql(name) for name in _SPEND_MEASURES},
                **{
                    f"{name}_values": f"if({name} IS NULL, 0, sign)"
                    for name in _SPEND_MEASURES
                },
            ),
        )


class CheckTotals:
    """Stored per-load counts of current records and of their failures for each check."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        records: CurrentRecords,
        checks: ModelChecks,
    ):
        self._records, self._checks = records, checks
        failure_columns_ddl = "".join(
            f", {check.name} bigint" for check in checks.row_checks
        )
        schema = f"{LOAD_ID} string, n_records bigint{failure_columns_ddl}"
        self._totals = SnapshotTable(spark, location, schema)

    def catch_up(self) -> None:
        """Apply pending record changes. Corrected records no longer count as failures."""
        _apply_deltas(self._totals, self._corrections, self._records.version())

    def loads(self) -> DataFrame:
        """Return the IDs of loads with current records, which always include the latest load."""
        return self._totals.read().filter("n_records > 0").select(LOAD_ID)

    def results(self) -> DataFrame:
        """Return the results of these checks in the format of ``build_quality_report``."""
        return self._checks.from_counts(self._totals.read()).drop("row_count")

    def _corrections(self, since: int) -> DataFrame:
        failure_exprs = {
            c.name: f"if({c.fails_when}, sign, 0)" for c in self._checks.row_checks
        }
        delta_columns = named_columns(
            **{LOAD_ID: "load_id"}, n_records="sign", **failure_exprs
        )
        return self._records.signed_changes(since).select(*delta_columns)


class IncrementalReport:
    """Refreshes the report from new loads only, with the same result as a full rebuild."""

    def __init__(
        self,
        state_location: str,
        store: ReportStore,
        time_zone: str = DEFAULT_TIME_ZONE,
        buckets: int | None = None,
    ):
        self.store = store
        self.totals = {
            SHOP: OrderTotals(store.spark, state_location, time_zone, buckets),
            ADS: SpendTotals(store.spark, state_location, buckets),
        }

    def refresh(
        self, raw_orders: DataFrame, raw_insights: DataFrame, period: Period
    ) -> None:
        """Merge new rows from both sources, then atomically replace the stored report."""
        run_in_parallel(
            self.store.spark,
            lambda: self.totals[SHOP].update(raw_orders),
            lambda: self.totals[ADS].update(raw_insights),
        )
        self.store.replace(self.draft(period))

    def draft(self, period: Period) -> DataFrame:
        """Build the report from the current stored totals without publishing it."""
        return daily_performance(
            self.totals[SHOP].read(), self.totals[ADS].read(), period
        )


def _pin_time_zone(state_dir: Folder, time_zone: str) -> None:
    """Record the state's time zone on first use and reject a different one afterwards.

    Changing the time zone would retract values from different dates than they were added to.
    """
    if not state_dir.contains(_TIME_ZONE_FILE):
        state_dir.write_text(_TIME_ZONE_FILE, time_zone)
    elif (pinned_zone := state_dir.read_text(_TIME_ZONE_FILE)) != time_zone:
        raise ValueError(
            f"the state in {state_dir.location} counts days in {pinned_zone}, not {time_zone}"
        )


def _signed_measure_sql(measure: str) -> str:
    return f"if(sign > 0, {measure}, -{measure})"


def _net_orders_per_day(counts: DataFrame) -> DataFrame:
    net_counts = counts.groupBy("customer_id", "order_date").agg(
        *named_columns(orders="sum(orders)")
    )
    return net_counts.filter("orders != 0")


def _get_latest_customer_upserts(changes: DataFrame) -> DataFrame:
    """Return the latest change for each customer, unless that change is a delete."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY customer_id ORDER BY version DESC)"
    )
    return changes.select("*", *named_columns(place=row_number_expr)).filter(
        "place = 1 AND change != 'removed'"
    )


def _apply_deltas(
    totals: SnapshotTable, get_deltas_since: Callable[[int], DataFrame], version: int
) -> None:
    """Advance an aggregate table, keyed by its first column, to ``version`` by adding deltas."""
    if totals.version() == version:
        return
    current_df = totals.read()
    (key_column, _), *measures = current_df.dtypes
    sum_exprs = {
        name: f"CAST(coalesce(sum({name}), 0) AS {dtype})" for name, dtype in measures
    }
    combined_df = union_all([current_df, get_deltas_since(totals.version())])
    totals.replace(
        combined_df.groupBy(key_column).agg(*named_columns(**sum_exprs)), version
    )
