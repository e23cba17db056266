"""Segment customers by recency, order count and revenue (RFM) using k-means."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from roaslake.frames import materialize
from roaslake.functions.money import money_sum
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.customers import filter_dated_customer_orders

DEFAULT_NUM_SEGMENTS = 5

_RFM_FEATURES = ("recency_days", "orders", "revenue_eur")
_COORDINATE_COLUMNS = ("x", "y", "z")
_NUM_RESTARTS = 8

# The fit has converged once at most this fraction of customers changes segment in an iteration.
_CONVERGENCE_TOLERANCE = 0.005

Centroids = Sequence[Sequence[float]]


def segment_customers(
    orders: DataFrame, today: date, num_segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Return each customer's RFM features and ``segment``, numbered from 0 by ascending centroid revenue.

    The three features are log-transformed and standardised for clustering. No segment is empty as
    long as there are at least ``num_segments`` distinct points.
    """
    customers = materialize(
        filter_dated_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                recency_days=f"datediff({literal(today)}, max(order_date))",
                orders="count(*)",
                revenue_eur=money_sum("order_value_eur"),
            )
        )
    )
    points = customers.select(
        "*",
        *named_columns(
            **dict(zip(_COORDINATE_COLUMNS, _standardized_feature_exprs(customers)))
        ),
    )
    centroids = _refine_centroids(
        points, _initialize_centroids(points, num_segments), num_segments
    )
    sorted_centroids = sorted(centroids, key=lambda centroid: centroid[::-1])
    return points.select(
        *customers.columns,
        *named_columns(segment=f"{_nearest_centroid(sorted_centroids)}.segment"),
    )


def _standardized_feature_exprs(customers: DataFrame) -> list[str]:
    """Return SQL for each standardised log feature. Rounding removes summation-order differences."""
    log_exprs = {
        feature: f"ln(1 + greatest({feature}, 0))" for feature in _RFM_FEATURES
    }
    moments = {
        feature: f"array(round(avg({log_expr}), 9), round(stddev_pop({log_expr}), 9))"
        for feature, log_expr in log_exprs.items()
    }
    return [
        f"({log_expr} - {literal(mean)}) / {literal(stddev)}" if stddev else "0d"
        for log_expr, (mean, stddev) in zip(
            log_exprs.values(), customers.agg(*named_columns(**moments)).first()
        )
    ]


def _nearest_centroid(centroids: Centroids) -> str:
    """Return SQL for a point's squared ``distance`` to the nearest centroid and its ``segment``."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({axis} - {literal(value)}, 2)"
            for axis, value in zip(_COORDINATE_COLUMNS, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {segment} AS segment)")
    return f"array_min(array({', '.join(candidates)}))"


def _refine_centroids(
    points: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Run Lloyd's algorithm on all customers, reseeding an empty cluster at the farthest point.

    Sums use decimals, so the centroids do not depend on how the rows are partitioned.
    """
    means = ", ".join(
        f"double(avg(CAST({axis} AS decimal(18,12))))" for axis in _COORDINATE_COLUMNS
    )
    previous_centroids = None
    while True:
        assignments = points.select(
            "*",
            *named_columns(
                nearest=_nearest_centroid(centroids),
                before=_nearest_centroid(previous_centroids or centroids),
            ),
        )
        aggregations = named_columns(
            mean=f"array({means})",
            size="count(*)",
            moved="count_if(nearest.segment != before.segment)",
            farthest=f"max(array(nearest.distance, {', '.join(_COORDINATE_COLUMNS)}))",
        )
        clusters = sorted(
            assignments.groupBy("nearest.segment").agg(*aggregations).collect()
        )
        if not clusters:
            return centroids
        max_distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        num_reassigned = sum(cluster.moved for cluster in clusters)
        num_points = sum(cluster.size for cluster in clusters)
        if len(clusters) < num_segments and max_distance > 1e-20:
            previous_centroids, centroids = None, [
                *(cluster.mean for cluster in clusters),
                farthest_point,
            ]
        elif (
            previous_centroids and num_reassigned <= _CONVERGENCE_TOLERANCE * num_points
        ):
            return previous_centroids
        else:
            previous_centroids = [centroids[cluster.segment] for cluster in clusters]
            centroids = [cluster.mean for cluster in clusters]


def _initialize_centroids(points: DataFrame, num_segments: int) -> Centroids:
    """Pick the best of several k-means runs on a coarse histogram, to reduce full-data iterations.

    Bins are 0.2 standard deviations wide near the mean and widen outwards, so there are only a few
    thousand of them even with extreme outliers.
    """
    bin_columns = named_columns(
        **{axis: f"sinh(rint(5 * asinh({axis})) / 5)" for axis in _COORDINATE_COLUMNS}
    )
    histogram = np.array(
        sorted(points.groupBy(*bin_columns).count().collect()) or [(0, 0, 0, 1)], float
    )
    bins = histogram[:, :-1]
    weights = histogram[:, -1]
    runs = (
        _fit_weighted_k_means(bins, weights, min(num_segments, len(bins)), seed)
        for seed in range(_NUM_RESTARTS)
    )
    return min(runs)[1]


def _fit_weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, Centroids]:
    """Run weighted k-means once with k-means++ initialisation and return the cost and centroids."""

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    rng, centroids, sampling_weights = np.random.default_rng(seed), [], weights
    for _ in range(k):
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    best_cost = np.inf
    while (cost := weights @ squared_distances(centroids).min(axis=1)) < best_cost:
        best_cost, labels = cost, squared_distances(centroids).argmin(axis=1)
        centroids = [
            np.average(points, 0, weights * (labels == label))
            for label in np.unique(labels)
        ]
    return best_cost, np.array(centroids).tolist()
