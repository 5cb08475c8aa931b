"""K-means clustering of symbols by volatility and tick rate.

K-means needs many restarts to get close to the optimum, and each would cost several Spark jobs. The
restarts therefore run on a fixed-size 2D histogram, and only the best run is refined on all symbols.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor, lit

from tickflow.models import ConvergenceError
from tickflow.operators.bars import select_priced_bars
from tickflow.operators.returns import with_lagged_columns
from tickflow.sources.scratch import materialize

_FEATURES = {"x": "ln(volatility + 0.0001)", "y": "ln(tick_rate + 1)"}
_GRID_STEPS = 128
_RESTARTS = 30
_MAX_STEPS = 100

# Refinement stops once at most this fraction of symbols would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.005


def build_symbol_profiles(bars: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute each symbol's root mean square log return and mean number of ticks per bar."""
    return (
        with_lagged_columns(
            select_priced_bars(bars, "n_ticks"), previous=("avg_price", 1)
        )
        .groupBy("symbol")
        .agg(
            expr("count(previous) AS n_returns"),
            expr("sqrt(avg(pow(ln(avg_price / previous), 2))) AS volatility"),
            expr("avg(greatest(n_ticks, 0)) AS tick_rate"),
        )
        .where(col("n_returns") >= min_returns)
        .drop("n_returns")
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Add a zero-based ``cluster_no``. There are ``k`` clusters unless there are fewer distinct profiles."""
    profiles = materialize(profiles)
    points = _standardise_features(profiles)
    cells = (
        points.groupBy("x_cell", "y_cell").agg(avg("x"), avg("y"), count("*")).collect()
    )
    if not cells:
        return profiles.withColumn("cluster_no", lit(0))
    cell_stats = np.array(sorted(cells))
    centroids = _refine_centroids(
        points,
        _fit_kmeans_with_restarts(cell_stats[:, 2:4], cell_stats[:, 4], k, seed),
        k,
    )
    return points.select(
        *profiles.columns, _find_nearest_centroid(centroids).alias("cluster_no")
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add each feature's z-score and grid cell index."""
    stat_exprs = [
        f"array(avg({f}), stddev_pop({f}), min({f}), max({f}))"
        for f in _FEATURES.values()
    ]
    new_columns = {}
    for (name, feature), stats in zip(
        _FEATURES.items(), profiles.selectExpr(*stat_exprs).first()
    ):
        mean, stddev, low, high = stats
        has_variance = low != high
        new_columns[name] = (
            (expr(feature) - mean) / stddev if has_variance else lit(0.0)
        )
        min_max_scaled = (
            (expr(feature) - low) / (high - low) if has_variance else lit(0.0)
        )
        new_columns[f"{name}_cell"] = floor(min_max_scaled * _GRID_STEPS)
    return profiles.withColumns(new_columns)


def _fit_kmeans_with_restarts(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list:
    """Run weighted k-means++ several times and return the centroids with the lowest inertia."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_STEPS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids, prev_centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, prev_centroids):
                break
        return centroids

    runs = (run_kmeans() for _ in range(_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    ).tolist()


def _find_nearest_centroid(centroids: list) -> Column:
    distance_exprs = [
        f"struct(pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2) AS distance, {cluster_no} AS number)"
        for cluster_no, (x, y) in enumerate(centroids)
    ]
    return expr(f"array_min(array({', '.join(distance_exprs)})).number")


def _refine_centroids(points: DataFrame, centroids: list, k: int) -> list:
    """Run Lloyd's algorithm on all points, splitting a cluster whenever there are fewer than ``k``."""
    for _ in range(_MAX_STEPS):
        cluster_stats = points.groupBy(
            _find_nearest_centroid(centroids).alias("number")
        ).agg(
            expr("array(avg(x), avg(y)) AS mean"),
            expr("min(array(x, y)) AS lowest"),
            expr("max(array(x, y)) AS highest"),
            count("*").alias("size"),
        )
        clusters = sorted(cluster_stats.collect())
        means = [cluster.mean for cluster in clusters]
        splittable = [
            cluster for cluster in clusters if cluster.lowest != cluster.highest
        ]
        if len(clusters) < k and splittable:
            means.remove(splittable[0].mean)
            means += [splittable[0].lowest, splittable[0].highest]
        elif len(clusters) == len(centroids):
            n_reassigned = points.where(
                _find_nearest_centroid(centroids) != _find_nearest_centroid(means)
            ).count()
            if n_reassigned <= _CONVERGENCE_TOLERANCE * sum(
                cluster.size for cluster in clusters
            ):
                return centroids
        centroids = means
    raise ConvergenceError(f"the clusters have not settled after {_MAX_STEPS} steps")
