"""Parquet tables with atomic, crash-safe writes.

Published data is never modified or deleted here, so in-flight reads can finish. Expiring
superseded snapshots is left to the storage retention policy.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roaslake.frames import create_empty_df
from roaslake.functions.sql import literal
from roaslake.sources.folders import Folder


class SnapshotTable:
    """A table stored as full snapshots in ``version=N`` folders. The highest version is current."""

    _PREFIX = "version="

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, location)

    @property
    def location(self) -> str:
        return self._folder.location

    def version(self) -> int:
        """Return the current snapshot version, or 0 if there is none."""
        names = self._folder.names(self._PREFIX)
        return max((int(name.removeprefix(self._PREFIX)) for name in names), default=0)

    def path(self, version: int) -> str:
        """Return the path of a snapshot's plain, unpartitioned Parquet folder."""
        return self._folder.path(f"{self._PREFIX}{version}")

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays pinned to it after later writes."""
        version = self.version()
        if not version:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Publish ``df`` as the next snapshot version, or as a higher ``version`` if given."""
        with self._folder.draft() as staging_path:
            _write(df, self.schema, staging_path)
            self._folder.publish(
                staging_path, f"{self._PREFIX}{version or self.version() + 1}"
            )


class AppendTable:
    """An append-only table of atomic ``batch=<label>`` folders, readable by any Parquet reader."""

    _PREFIX = "batch="

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, location)

    def read(self) -> DataFrame:
        """Read all published batches."""
        if not self._folder.exists():
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(self._folder.location, recursiveFileLookup=True)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` unless it is empty. ``label`` is an idempotency key for safe retries."""
        batch_name = f"{self._PREFIX}{label or uuid4().hex}"
        if self._folder.contains(batch_name):
            return
        with self._folder.draft() as staging_path:
            _write(df, self.schema, staging_path)
            if (
                not self.spark.read.schema(self.schema)
                .parquet(f"{staging_path}/part-*")
                .isEmpty()
            ):
                self._folder.publish(staging_path, batch_name)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table. Keys must be unique and non-null."""
        self.append(df.join(self.read().select(*keys), list(keys), "left_anti"))


class RevisableTable:
    """A table that supports batch appends and moving rows to named archive partitions.

    Each move publishes a ``revision=N`` folder with the active rows in ``shelf=rows`` and the
    archived rows in a sibling partition. One atomic rename commits both, so no row is ever lost
    or duplicated.
    """

    _PREFIX = "revision="
    _ROWS = "rows"

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, location)

    def exists(self) -> bool:
        return bool(self._folder.names(self._PREFIX))

    @property
    def rows_location(self) -> str:
        """The plain Parquet folder holding the current revision's active rows."""
        return self._shelf_location(self._revision(), self._ROWS)

    def read(self) -> DataFrame:
        return AppendTable(self.spark, self.rows_location, self.schema).read()

    def read_with_places(self) -> DataFrame:
        """Read with a row ID, ``place``, that distinguishes duplicates and survives task retries."""
        folder_exists = Folder(self.spark, self.rows_location).exists()
        row_id_expr = (
            "struct(xxhash64(_metadata.file_path), _metadata.row_index)"
            if folder_exists
            else "0"
        )
        return self.read().selectExpr("*", f"{row_id_expr} AS place")

    def append(self, df: DataFrame) -> None:
        AppendTable(self.spark, self.rows_location, self.schema).append(df)

    def shelved(self, partition: str) -> DataFrame:
        """Read the rows archived to ``partition`` across all revisions."""
        paths = (
            self._shelf_location(index + 1, partition)
            for index in range(self._revision())
        )
        existing_paths = [path for path in paths if Folder(self.spark, path).exists()]
        if not existing_paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *existing_paths, recursiveFileLookup=True
        )

    def shelve(self, flagged_df: DataFrame, partition: str) -> None:
        """Rewrite the table, archiving rows whose ``leaves`` flag is true to ``partition``.

        ``flagged_df`` must contain every active row. Nothing is published if no row is flagged.
        """
        revision_df = flagged_df.selectExpr(
            *StructType.fromDDL(self.schema).names,
            f"if(leaves, {literal(partition)}, {literal(self._ROWS)}) AS shelf",
            "'revised' AS batch",
        )
        with self._folder.draft() as staging_path:
            revision_df.write.partitionBy("shelf", "batch").parquet(staging_path)
            if Folder(self.spark, staging_path).contains(f"shelf={partition}"):
                Folder(self.spark, f"{staging_path}/shelf={self._ROWS}").create()
                self._folder.publish(
                    staging_path, f"{self._PREFIX}{self._revision() + 1}"
                )

    def _revision(self) -> int:
        names = self._folder.names(self._PREFIX)
        return max((int(name.removeprefix(self._PREFIX)) for name in names), default=0)

    def _shelf_location(self, revision: int, partition: str) -> str:
        return self._folder.path(f"{self._PREFIX}{revision}/shelf={partition}")


def _write(df: DataFrame, schema: str, path: str) -> None:
    """Write ``df`` as Parquet in ``schema``. An incompatible schema fails before any job runs."""
    df.to(StructType.fromDDL(schema)).write.parquet(path)
