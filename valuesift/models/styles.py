"""Cluster companies into styles using k-means on the ranks of their five metrics.

Coordinates are integer ranks (the number of companies with a smaller value), so sums are exact and
the clustering does not depend on row order or partitioning. Centroids are initialized from a
fixed-size grid summary, which makes restarts cheap. The best initialization is then refined by
iterating over the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    floor,
    get,
    sqrt,
)

from valuesift.functions.metrics import METRICS, all_metrics_finite
from valuesift.operators.ordering import with_ranks
from valuesift.operators.reshape import pivot_value, unpivot
from valuesift.sources.scratch import materialize

# Three bins for each of five metrics give at most 243 grid cells.
_GRID_STEPS = 3
_RESTARTS = 24
_STEPS_PER_RESTART = 25
# Convergence tolerance on the drop in inertia, as a fraction of the total sum of squares.
_MIN_IMPROVEMENT = 0.002


def _build_rank_vectors(companies: DataFrame) -> DataFrame:
    valid_companies = materialize(
        companies.filter(all_metrics_finite()).select("code", "passes", *METRICS)
    )
    metric_values = unpivot(
        valid_companies,
        ["code", "passes"],
        {name: col(name) for name in METRICS},
        "metric",
    )
    return materialize(
        with_ranks(metric_values, ["metric"], {"rank": col("value")})
        .groupBy("code", "passes", col("group_size").alias("n_companies"))
        .agg(
            *[(pivot_value("rank", "metric", name) - 1).alias(name) for name in METRICS]
        )
    )


def _means(points: DataFrame, label: Column) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the sorted distinct labels, with the point count and mean vector of each."""
    sums = [F.sum(col(name).cast("decimal(20,0)")) for name in METRICS]
    rows = sorted(points.groupBy(label.alias("label")).agg(count("*"), *sums).collect())
    totals = np.array([row[1:] for row in rows], dtype=float).reshape(
        -1, 1 + len(METRICS)
    )
    return [row.label for row in rows], totals[:, 0], totals[:, 1:] / totals[:, :1]


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, n_styles: int
) -> np.ndarray:
    """Return the centroids from the best of several weighted k-means runs on the grid cells."""
    if len(cells) <= n_styles:
        return cells
    rng, trials = np.random.default_rng(0), []
    for _ in range(_RESTARTS):
        centroids = rng.choice(
            cells, n_styles, replace=False, p=weights / weights.sum()
        )
        for _ in range(_STEPS_PER_RESTART):
            sq_distances = ((cells[:, None] - centroids) ** 2).sum(axis=2)
            assignments = sq_distances.argmin(axis=1)
            for cluster in np.unique(assignments):
                members = assignments == cluster
                centroids[cluster] = np.average(
                    cells[members], axis=0, weights=weights[members]
                )
        trials.append((weights @ sq_distances.min(axis=1), centroids))
    return min(trials, key=lambda trial: trial[0])[1]


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array column of the point's squared distance to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {float(value)!r}D, 2)"
            for name, value in zip(METRICS, centroid)
        )
        for centroid in centroids
    )
    return array(*map(expr, distance_exprs))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    sq_distances = _squared_distances(centroids)
    return (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int")


def _find_farthest_point(points: DataFrame, centroids: np.ndarray) -> list[int] | None:
    """Return the point farthest from its nearest centroid, or None if all points are centroids."""
    min_sq_distance = array_min(_squared_distances(centroids))
    farthest = (
        points.filter(min_sq_distance > 0)
        .orderBy(min_sq_distance.desc(), *METRICS)
        .select(*METRICS)
        .first()
    )
    return list(farthest) if farthest else None


def cluster_by_style(companies: DataFrame, n_styles: int = 5) -> DataFrame:
    """Return each company's ``cluster`` and ``distance`` to its centroid, in normalized ranks."""
    points = _build_rank_vectors(companies)
    cell = array(
        *[floor(col(name) * _GRID_STEPS / col("n_companies")) for name in METRICS]
    )
    _, weights, cells = _means(points, cell)
    if not len(cells):
        return points.selectExpr("code", "passes", "0 as cluster", "0d as distance")
    # Total sum of squares for uniformly distributed ranks, used to scale the convergence tolerance.
    total_ss = len(METRICS) * weights.sum() ** 3 / 12
    centroids = _init_centroids(cells, weights, n_styles)
    while True:
        labels, sizes, means = _means(points, _nearest_centroid(centroids))
        extra_centroid = (
            _find_farthest_point(points, means) if len(labels) < n_styles else None
        )
        if extra_centroid is None and len(labels) == len(centroids):
            if (
                sizes @ ((means - centroids) ** 2).sum(axis=1)
                <= _MIN_IMPROVEMENT * total_ss
            ):
                break
        centroids = (
            means if extra_centroid is None else np.vstack([means, extra_centroid])
        )
    distance = sqrt(get(_squared_distances(means), "cluster")) / col("n_companies")
    return points.withColumn("cluster", _nearest_centroid(centroids)).select(
        "code", "passes", "cluster", distance.alias("distance")
    )
