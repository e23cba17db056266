"""Large keyed state for incremental jobs, stored as a regular bucketed Spark table.

Each update appends a partition containing only the changed rows. All partitions are bucketed by
key, so joining a batch to the table or grouping by key does not shuffle the table. Files are sorted
by key, so lookups skip Parquet pages outside the batch's key ranges.
"""

import hashlib
import json
import math
from collections.abc import Callable, Sequence
from functools import cached_property
from heapq import nlargest
from itertools import chain, groupby, pairwise
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roaslake.frames import estimate_input_bytes, union_all
from roaslake.functions.sql import literal, named_columns
from roaslake.sources.folders import Folder

BUCKET_BYTES = 128 << 20
MAX_LIVE_PARTS = 32

# Key gaps are detected across many bins, but only the widest are used in the filter. The filter runs
# on every row, and dozens of ranges cost several times as much as the scan itself.
MAX_KEY_GAPS = 7
_KEY_CELLS = 64

# Minimum state-to-batch size ratio that justifies two extra batch scans to compute key ranges.
_STATE_PER_BATCH = 4

# Small state is also spread across cores, provided each bucket gets at least this many bytes.
_LEAST_BUCKET_BYTES = 1 << 20
_LAYOUT_FILE = "_layout.json"
_AS_NUMBER = {"bigint": "double({})", "date": "unix_date({})"}


class _Partition(NamedTuple):
    """A partition holding either one version's changes or a base snapshot as of that version."""

    version: int
    is_base: bool
    buckets: int
    name: str


class ChangeLog:
    """An append-only table partitioned by version: ``part=change-1``, ``part=change-2``, etc.

    When reads would span more than ``MAX_LIVE_PARTS`` partitions, or buckets would exceed twice
    ``BUCKET_BYTES``, the table is compacted into ``part=base-N-B``. Subsequent reads start from
    that snapshot, and subsequent changes use its B buckets.

    Args:
        keys: The columns used for bucketing, sorting and lookups.
        condense: Compacts the rows of all versions into the smallest equivalent set.
        buckets: The initial bucket count for a new table. By default, derived from the size of
            the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        condense: Callable[[DataFrame], DataFrame],
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._keys = list(keys)
        self._has_null = " OR ".join(f"{key} IS NULL" for key in keys)
        self._condense = condense
        self._first_buckets = buckets
        self._registered: set[_Partition] = set()

    def version(self) -> int:
        """Return the latest version number, or 0 if there are no versions."""
        return max((part.version for part in self._parts()), default=0)

    def buckets(self) -> int:
        """Return the current bucket count. Requires at least one version."""
        return self._parts()[-1].buckets

    def make_room(self, batch_df: DataFrame) -> None:
        """Compact if there are too many partitions, or too few buckets for the table or batch."""
        live_parts = _get_live_partitions(self._parts())
        if not live_parts:
            return
        required_buckets = math.ceil(
            max(self._size(live_parts), estimate_input_bytes(batch_df)) / BUCKET_BYTES
        )
        if (
            required_buckets > 2 * live_parts[-1].buckets
            or len(live_parts) >= MAX_LIVE_PARTS
        ):
            buckets = max(required_buckets, live_parts[-1].buckets)
            self._write(
                self._condense(self.read()),
                f"base-{live_parts[-1].version}-{buckets}",
                buckets,
            )

    def append(
        self,
        df: DataFrame,
        version: int,
        even_if_empty: bool = True,
        has_room: bool = False,
    ) -> None:
        """Atomically append ``df`` as a new version.

        If ``df`` comes from a join with this table, its size is greatly overestimated. In that
        case, call ``make_room`` with the original batch and set ``has_room``.
        """
        if not has_room:
            self.make_room(df)
        if self._folder.contains(_LAYOUT_FILE):
            buckets = self.buckets() if self.version() else self._layout["buckets"]
        else:
            buckets = self._first_buckets or self._buckets_for(estimate_input_bytes(df))
        self._write(df, f"change-{version}", buckets, even_if_empty)

    def read(self, since: int | None = None) -> DataFrame:
        """Read all versions, adding ``log_version`` and ``is_recent`` (newer than ``since``).

        Requires at least one version.
        """
        parts = self._parts()
        since = parts[-1].version if since is None else since
        earlier_parts = _get_live_partitions(
            [part for part in parts if part.version <= since]
        )
        recent_parts = [
            part for part in parts if part.version > since and not part.is_base
        ]
        layout_groups = (
            list(group)
            for _, group in groupby(
                earlier_parts + recent_parts, lambda part: part.buckets
            )
        )
        return union_all(
            self._spark.sql(
                "SELECT * EXCEPT (part), int(split_part(part, '-', 2)) AS log_version, "
                f"{_partition_filter_sql(recent_parts)} AS is_recent "
                f"FROM {self._table_of(group)} WHERE {_partition_filter_sql(group)}"
            )
            for group in layout_groups
        )

    def lookup(
        self, lookup_df: DataFrame | None = None, since: int | None = None
    ) -> DataFrame:
        """Like ``read``, but filtered to the keys in ``lookup_df`` (default: keys of recent rows).

        If much of the table is recent, a window over the buckets finds the changed keys in one scan.
        Otherwise the keys are semi-joined to the table. A null-safe join cannot use bucketing, so
        if any requested key contains a null, all stored keys containing a null are included.
        """
        state_df = self.read(since)
        if lookup_df is None and since is not None and self._has_changed_much(since):
            has_changed = f"any(is_recent) OVER (PARTITION BY {', '.join(self._keys)})"
            flagged_df = state_df.select("*", *named_columns(has_changed=has_changed))
            return flagged_df.filter("has_changed").drop("has_changed")
        keys = (
            state_df.filter("is_recent") if lookup_df is None else lookup_df
        ).select(*self._keys)
        range_filter, has_null_keys = self._extent_of(keys)
        matched_df = state_df.filter(range_filter).join(
            self.by_bucket(keys.distinct()), self._keys, "left_semi"
        )
        return (
            matched_df.unionByName(state_df.filter(self._has_null))
            if has_null_keys
            else matched_df
        )

    def near(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows a batch may match, as (join candidates, null-key rows).

        Both are pruned only if the batch is small relative to the table.
        """
        state_df = self.read()
        keys = batch_df.select(*self._keys)
        is_small = estimate_input_bytes(keys) * _STATE_PER_BATCH < self._size(
            _get_live_partitions(self._parts())
        )
        range_filter, include_null_keys = (
            self._extent_of(keys) if is_small else ("true", True)
        )
        return state_df.filter(range_filter), state_df.filter(
            self._has_null if include_null_keys else "false"
        )

    def by_bucket(self, df: DataFrame) -> DataFrame:
        """Repartition to match the table's buckets, so joins and appends need no further shuffle."""
        return df.repartition(self.buckets(), *self._keys)

    def _has_changed_much(self, since: int) -> bool:
        """Return whether the changes after ``since`` are too large to benefit from range pruning."""
        parts = self._parts()
        change_parts = [
            part for part in parts if part.version > since and not part.is_base
        ]
        return self._size(change_parts) * _STATE_PER_BATCH >= self._size(
            _get_live_partitions(parts)
        )

    def _extent_of(self, keys: DataFrame) -> tuple[str, bool]:
        """Return a range predicate on the leading key column and whether any key contains a null."""
        leading_key = self._keys[0]
        key_stats = named_columns(
            low=f"min({leading_key})",
            high=f"max({leading_key})",
            nulls=f"any({self._has_null})",
        )
        low, high, has_null_keys = keys.agg(*key_stats).first()
        range_filter = " OR ".join(
            f"{leading_key} BETWEEN {literal(start)} AND {literal(end)}"
            for start, end in self._key_ranges(keys, low, high)
        )
        return range_filter or "false", bool(has_null_keys)

    def _key_ranges(
        self, keys: DataFrame, low: object, high: object
    ) -> Sequence[tuple]:
        """Return ranges covering the leading key. For small state, gap detection is not worthwhile."""
        leading_key, dtype = keys.dtypes[0]
        if low is None:
            return []
        if (
            dtype not in _AS_NUMBER
            or self._size(_get_live_partitions(self._parts())) < BUCKET_BYTES
        ):
            return [(low, high)]
        bin_args = ", ".join(
            _AS_NUMBER[dtype].format(expr)
            for expr in (leading_key, literal(low), literal(high))
        )
        bin_columns = named_columns(cell=f"width_bucket({bin_args} + 1, {_KEY_CELLS})")
        bounds = named_columns(low=f"min({leading_key})", high=f"max({leading_key})")
        ranges_df = (
            keys.filter(f"{leading_key} IS NOT NULL")
            .groupBy(*bin_columns)
            .agg(*bounds)
            .drop("cell")
        )
        return _merge_nearby_ranges(sorted(ranges_df.collect()))

    def _parts(self) -> list[_Partition]:
        discovered_parts = []
        for name in (
            entry.removeprefix("part=") for entry in self._folder.names("part=")
        ):
            kind, version, *rest = name.split("-")
            discovered_parts.append(
                _Partition(
                    int(version), kind == "base", int(rest[0]) if rest else 0, name
                )
            )
        parts: list[_Partition] = []
        for part in sorted(discovered_parts):
            inherited_buckets = parts[-1].buckets if parts else self._layout["buckets"]
            parts.append(part._replace(buckets=part.buckets or inherited_buckets))
        return parts

    def _size(self, parts: Sequence[_Partition]) -> int:
        return sum(self._folder.size(f"part={part.name}") for part in parts)

    def _buckets_for(self, size: int) -> int:
        parallelism = min(
            self._spark.sparkContext.defaultParallelism, size // _LEAST_BUCKET_BYTES
        )
        return max(math.ceil(size / BUCKET_BYTES), parallelism, 1)

    @cached_property
    def _layout(self) -> dict:
        return json.loads(self._folder.read_text(_LAYOUT_FILE))

    def _write(
        self, df: DataFrame, name: str, buckets: int, even_if_empty: bool = True
    ) -> None:
        """Write a partition through a short-lived external table.

        Spark only supports bucketed writes to named tables. Dropping the table keeps its files.
        """
        is_new = not self._folder.contains(_LAYOUT_FILE)
        layout = (
            {"buckets": buckets, "columns": dict(df.dtypes)} if is_new else self._layout
        )
        cast_exprs = {
            column: f"CAST({column} AS {dtype})"
            for column, dtype in layout["columns"].items()
        }
        bucketed_df = df.select(*named_columns(**cast_exprs)).repartition(
            buckets, *self._keys
        )
        writer = bucketed_df.write.bucketBy(buckets, *self._keys).sortBy(*self._keys)
        staging_table = f"roaslake_draft_{uuid4().hex}"
        with self._folder.draft() as staging_path:
            writer.saveAsTable(staging_table, format="parquet", path=staging_path)
            self._spark.sql(f"DROP TABLE {staging_table}")
            if even_if_empty or Folder(self._spark, staging_path).names("part-"):
                if is_new:
                    self._folder.write_text(_LAYOUT_FILE, json.dumps(layout))
                self._folder.publish(staging_path, f"part={name}")

    def _table_of(self, parts: Sequence[_Partition]) -> str:
        """Register partitions with the same bucket count in a catalog table and return its name.

        All state lives in the files, so the catalog entry can always be recreated.
        """
        buckets = parts[0].buckets
        columns = self._layout["columns"]
        identity = f"{self._folder.location} {buckets} {columns}"
        table = f"roaslake_{hashlib.sha256(identity.encode()).hexdigest()[:24]}"
        if unregistered_parts := set(parts) - self._registered:
            schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
            keys = ", ".join(self._keys)
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({schema}, part string) USING parquet "
                f"PARTITIONED BY (part) CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                f"INTO {buckets} BUCKETS LOCATION {literal(self._folder.location)}"
            )
            partition_specs = " ".join(
                f"PARTITION (part = {literal(part.name)})"
                for part in unregistered_parts
            )
            self._spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
            self._registered |= unregistered_parts
        return table


def _get_live_partitions(parts: list[_Partition]) -> list[_Partition]:
    """Return the partitions not superseded by a later base snapshot. ``parts`` must be sorted."""
    return parts[
        max((index for index, part in enumerate(parts) if part.is_base), default=0) :
    ]


def _merge_nearby_ranges(ranges: Sequence[tuple]) -> list[tuple]:
    """Merge sorted, disjoint ranges, preserving only the ``MAX_KEY_GAPS`` widest gaps."""
    gaps = [(end, start) for (_, end), (start, _) in pairwise(ranges)]
    widest_gaps = nlargest(MAX_KEY_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [ranges[0][0], *chain(*sorted(widest_gaps)), ranges[-1][1]]
    return list(zip(bounds[::2], bounds[1::2]))


def _partition_filter_sql(parts: Sequence[_Partition]) -> str:
    return (
        f"part IN ({', '.join(literal(part.name) for part in parts)})"
        if parts
        else "false"
    )
