"""Connected components of a graph stored as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roaslake.frames import materialize
from roaslake.functions.sql import named_columns
from roaslake.sources.folders import new_workspace

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node reachable via edges ``(low, high)``.

    The minimum nodes themselves are omitted. Each iteration first computes local components within
    each task, over about ``links_per_task`` edges. It then applies the large-star and small-star
    steps of Kiveris et al., which need only a minimum per node and converge in O(log² n)
    iterations. No component or adjacency list has to fit in a single task.
    """

    def connect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * links_per_task:
                yield _compute_local_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _compute_local_stars(pa.Table.from_batches(buffer))

    spark = edges.sparkSession
    edges = materialize(edges.select("low", "high"))
    while True:
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        stars = materialize(
            edges.repartition(num_partitions).mapInArrow(
                connect_partition, "low long, high long"
            )
        )
        if _are_disjoint_stars(stars):
            return stars.selectExpr("high AS node", "low AS component")
        # Round-trip through Parquet: a checkpoint would propagate Spark's size estimate, whose
        # digit count doubles with every join.
        path = new_workspace(spark, "links")
        _small_star(materialize(_large_star(stars))).write.parquet(path)
        edges = spark.read.parquet(path)


def _compute_local_stars(edges: pa.Table) -> pa.RecordBatch:
    """Connect each node directly to the minimum node of its component within ``edges``."""
    edge_array = np.stack([edges["low"].to_numpy(), edges["high"].to_numpy()])
    nodes, endpoints = np.unique(edge_array, return_inverse=True)
    endpoints = endpoints.reshape(edge_array.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"low": nodes[roots][is_leaf], "high": nodes[is_leaf]})


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Check whether every node points to exactly one root, treating a root as pointing to itself."""
    return (
        edges.selectExpr("explode(array(low, high)) AS node", "low")
        .groupBy("node")
        .agg(*named_columns(torn="min(low) < max(low)"))
        .filter("torn")
        .count()
    ) == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(*named_columns(root="min(low)"))
        .selectExpr("high AS low", "root")
    )
    return edges.join(materialize(min_neighbours), "low", "left").selectExpr(
        "nvl(root, low) AS low", "high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(*named_columns(root="min(low)"))
    )
    rewired_edges = edges.join(min_neighbours, "high").selectExpr(
        "root", "if(low = root, high, low) AS node"
    )
    return rewired_edges.selectExpr("root AS low", "node AS high").distinct()
