"""Storage, readers and CSV export for the daily report used by dashboards and the alert job."""

from pyspark.sql import DataFrame, SparkSession

from roaslake.frames import create_empty_df
from roaslake.functions.money import MONEY_TYPE, RATIO_TYPE
from roaslake.functions.sql import literal, named_columns
from roaslake.sources.folders import Folder, is_path
from roaslake.sources.tables import SnapshotTable

REPORT_COLUMNS = {
    "report_date": "date",
    "meta_spend_eur": MONEY_TYPE,
    "revenue_eur": MONEY_TYPE,
    "orders": "bigint",
    "new_customers": "bigint",
    "blended_roas": RATIO_TYPE,
    "blended_cac_eur": RATIO_TYPE,
    "blended_roas_7d": RATIO_TYPE,
    "blended_cac_7d_eur": RATIO_TYPE,
    "clicks": "bigint",
    "impressions": "bigint",
    "orders_with_discount": "bigint",
    "orders_without_customer": "bigint",
}
REPORT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_COLUMNS.items())


class ReportStore(SnapshotTable):
    """Snapshot table for the report, unpartitioned because it has only one row per day.

    If ``catalog_table`` is given, its location is updated to each new snapshot, so SQL users
    switch to the new report atomically.
    """

    def __init__(
        self, spark: SparkSession, location: str, catalog_table: str | None = None
    ):
        super().__init__(spark, location, REPORT_SCHEMA)
        self._catalog_table = catalog_table

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        super().replace(df, version)
        if self._catalog_table:
            table = f"IDENTIFIER({literal(self._catalog_table)})"
            location = literal(self.path(self.version()))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({REPORT_SCHEMA}) "
                f"USING parquet LOCATION {location}"
            )
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """Read a report from a catalog table, a plain Parquet folder or a ``ReportStore`` folder.

    Returns an empty DataFrame if the report was never built; alerting treats that as missing data.
    """
    if not is_path(location):
        exists = spark.catalog.tableExists(location)
        return (
            spark.table(location) if exists else create_empty_df(spark, REPORT_SCHEMA)
        )
    if any(name.endswith(".parquet") for name in Folder(spark, location).names()):
        return spark.read.parquet(location)
    return ReportStore(spark, location).read()


def export_csv(report: DataFrame, path: str) -> None:
    """Write the report to a single CSV file sorted by date, overwriting any previous export."""
    parent, _, file_name = path.rpartition("/")
    folder = Folder(report.sparkSession, f"{parent}/" if is_path(path) else ".")
    with folder.draft() as staging_path:
        # Spark's CSV writer would use scientific notation for small decimals, such as 0E-9.
        csv_exprs = {
            column: _format_csv_column(column, dtype)
            for column, dtype in REPORT_COLUMNS.items()
        }
        sorted_df = report.repartition(1).sortWithinPartitions("report_date")
        sorted_df.select(*named_columns(**csv_exprs)).write.csv(
            staging_path, header=True, compression="none"
        )
        (part_file,) = Folder(report.sparkSession, staging_path).names("part-")
        folder.publish_file(f"{staging_path}/{part_file}", file_name)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report, numbering its data rows in file order as ``row_no``."""
    csv_df = spark.read.csv(
        path, schema=REPORT_SCHEMA, header=True, mode="FAILFAST"
    ).select(
        "*",
        *named_columns(
            block="_metadata.file_block_start", position="monotonically_increasing_id()"
        ),
    )
    return csv_df.selectExpr(
        "bigint(row_number() OVER (ORDER BY block, position)) AS row_no",
        *REPORT_COLUMNS,
    )


def _format_csv_column(column: str, dtype: str) -> str:
    return f"format_number({column}, '0.000000000')" if dtype == RATIO_TYPE else column
