"""Low-dimensional k-means clustering whose result does not depend on partitioning."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from tarmac.sources.scratch import materialize_measured

# Bins per standard deviation near the mean in the histogram used for initialisation. Bins widen in proportion to
# their distance from the mean, so a trillion rows span no more than 120 bins per feature.
_CELLS_PER_UNIT = 4
# Coordinates are quantised to this step before summing, because integer sums are order-independent.
_STEP = 1e-4
_RESTARTS = 8
# The fit has converged when an iteration reduces the mean squared distance by less than this.
_TOLERANCE = 1e-4


def cluster_rows(
    df: DataFrame, features: Sequence[str], num_clusters: int, output_col: str
) -> DataFrame:
    """Add each row's cluster ID as ``output_col``. ``features`` are up to three SQL expressions, which are standardised.

    Lloyd's algorithm runs until convergence, with one Spark aggregation over all rows per iteration. It needs few
    iterations because the initial centroids are fitted to a coarse histogram of the data.
    """
    if len(features) > 3:
        raise ValueError("The histogram is only small for up to three features")
    df, stats = materialize_measured(
        df, **{feature: _mean_and_stddev(feature) for feature in features}
    )
    scaled_features = [_standardise(feature, *stats[feature]) for feature in features]
    bin_sql = ", ".join(
        f"floor(asinh({feature}) * {_CELLS_PER_UNIT})" for feature in scaled_features
    )
    _, counts, means = _group_means(df, scaled_features, expr(f"array({bin_sql})"))
    if not len(counts):
        return df.withColumn(output_col, lit(0))

    centroids = _initialise_centroids(means, counts, num_clusters)
    improvement = np.inf
    while improvement > _TOLERANCE:
        cluster_ids, counts, means = _group_means(
            df, scaled_features, _nearest_centroid(scaled_features, centroids)
        )
        improvement = np.average(
            ((means - centroids[cluster_ids]) ** 2).sum(axis=1), weights=counts
        )
        centroids[cluster_ids] = means
    return df.withColumn(output_col, _nearest_centroid(scaled_features, centroids))


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = (
        " + ".join(
            f"pow({feature} - {coord:.9e}, 2)"
            for feature, coord in zip(features, centroid)
        )
        for centroid in centroids
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {index} AS id)"
        for index, distance in enumerate(distances)
    )
    return expr(f"array_min(array({candidates})).id")


def _mean_and_stddev(feature: str) -> Column:
    return expr(
        f"array(avg({feature}), IF(min({feature}) < max({feature}), stddev_pop({feature}), 0))"
    )


def _standardise(feature: str, mean: float, stddev: float) -> str:
    """Return z-score SQL. Statistics are rounded to seven digits to mask noise from floating-point summation order."""
    return f"(({feature}) - {mean:.6e}) / {stddev:.6e}" if stddev else "0D"


def _group_means(
    df: DataFrame, features: Sequence[str], group_key: Column
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the sorted keys of the non-empty groups, with each group's row count and feature means."""
    sums = (expr(f"sum(CAST({feature} / {_STEP:e} AS BIGINT))") for feature in features)
    groups = sorted(df.groupBy(group_key).agg(count("*"), *sums).collect())
    totals = np.array([row[1:] for row in groups], dtype=float).reshape(
        -1, 1 + len(features)
    )
    return (
        [row[0] for row in groups],
        totals[:, 0],
        totals[:, 1:] * _STEP / totals[:, :1],
    )


def _initialise_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the sorted centroids from the best of several weighted k-means runs with k-means++ initialisation."""
    rng = np.random.default_rng(0)
    fits = []
    for _ in range(_RESTARTS):
        centroids = np.empty((0, points.shape[1]))
        seed_weights = weights
        while len(centroids) < num_clusters and seed_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=seed_weights / seed_weights.sum())
                    ],
                ]
            )
            seed_weights = weights * _squared_distances(points, centroids).min(axis=1)
        cost = np.inf
        while True:
            distances = _squared_distances(points, centroids)
            previous_cost = cost
            cost = np.average(distances.min(axis=1), weights=weights)
            if previous_cost - cost < _TOLERANCE:
                break
            labels = distances.argmin(axis=1)
            for cluster in np.unique(labels):
                centroids[cluster] = np.average(
                    points, axis=0, weights=weights * (labels == cluster)
                )
        fits.append((cost, sorted(centroids.tolist())))
    return np.array(min(fits)[1])


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)
