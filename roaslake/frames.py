"""Small helpers for building, reusing and broadcasting DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from roaslake.functions.sql import literal
from roaslake.sources.folders import get_shared_root

MAX_BROADCAST_ROWS = 200_000

_TYPICAL_PARTITION_BYTES = 128 << 20

# Spark reports an unknown size as several exabytes.
_UNKNOWN_SIZE_THRESHOLD_BYTES = 1 << 55

T = TypeVar("T")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer knows to be empty."""
    return create_summary_df(spark, [], schema).limit(0)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame of SQL literals from a few summary rows. Missing fields are null."""
    row_type = StructType.fromDDL(schema)
    structs = [
        f"struct({', '.join(literal(row.get(name)) for name in row_type.names)})"
        for row in rows
    ]
    array_expr = (
        f"CAST(array({', '.join(structs)}) AS array<{row_type.simpleString()}>)"
    )
    return spark.sql(f"SELECT inline({array_expr})")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory, truncating its lineage."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_root(frame.sparkSession))
    return frame.checkpoint()


def materialize_together(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in one query, so that they reuse upstream shuffles."""
    aliases = [f"part_{index}" for index in range(len(frames))]
    combined = materialize(
        union_all(
            frame.selectExpr(f"struct(*) AS {alias}")
            for frame, alias in zip(frames, aliases)
        )
    )
    return [
        combined.filter(f"{alias} IS NOT NULL").selectExpr(f"{alias}.*")
        for alias in aliases
    ]


def broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow join input and add a broadcast hint if it has at most ``max_rows`` rows.

    A larger input uses a shuffle join. Once materialized it is a plain scan, so adaptive query
    execution can split skewed partitions.
    """
    materialized = materialize(frame)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate a DataFrame's input size in bytes without executing it. Unknown sizes count as 0.

    A micro-batch or checkpoint has only an estimated size, which is capped based on its partition count.
    """
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        size = leaf.stats().sizeInBytes()
        if leaf.nodeName() == "LogicalRDD":
            size = min(size, leaf.rdd().getNumPartitions() * _TYPICAL_PARTITION_BYTES)
        total_bytes += size if size < _UNKNOWN_SIZE_THRESHOLD_BYTES else 0
    return total_bytes


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
