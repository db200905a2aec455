"""Weighted k-means run to convergence: no empty clusters, and each centre at its cluster mean."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, struct

from stallworks.scratch import materialize
from stallworks.session import run_concurrently

Centre = tuple[float, ...]

MAX_ITERATIONS = 200

# Width of the grid cells used to pre-aggregate points, as a multiple of the tolerance.
CELL_WIDTH = 20


def fit_centres(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    k: int,
    tolerance: float,
    num_runs: int = 3,
) -> list[Centre]:
    """Return the sorted `k` centres of the best run, or fewer given fewer distinct points.

    Each centre converges to within `tolerance` of the weighted mean of its cluster. Most
    iterations run on grid cells, whose number levels off as points are added. Only the final
    refinement scans all `points`, which should be materialized.
    """
    grid_keys = (
        floor(col(column) / (CELL_WIDTH * tolerance)) for column in feature_cols
    )
    means = (
        _weighted_mean(column, weight_col).alias(column) for column in feature_cols
    )
    cells = points.groupBy(*grid_keys).agg(*means, F.sum(weight_col).alias(weight_col))
    cells = materialize(cells.select(*feature_cols, weight_col))
    if cells.isEmpty():
        return []
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(cells)
    # The default solver fails when there are fewer distinct points than centres.
    kmeans = KMeans(
        k=k,
        weightCol=weight_col,
        tol=tolerance / 2,
        maxIter=MAX_ITERATIONS,
        solver="row",
    )
    models = run_concurrently(
        points.sparkSession,
        lambda seed: kmeans.fit(vectors, {kmeans.seed: seed}),
        range(num_runs),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = [tuple(map(float, centre)) for centre in best_model.clusterCenters()]
    return refine_centres(points, feature_cols, weight_col, centres, k, tolerance)


def refine_centres(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    centres: Sequence[Centre],
    k: int,
    tolerance: float,
) -> list[Centre]:
    """Run Lloyd's algorithm from `centres` until convergence.

    MLlib may return fewer than `k` centres or leave a cluster empty. Each missing centre is
    reinitialized at a point that is far from its assigned centre.
    """
    cluster_mean = array(
        *(_weighted_mean(column, weight_col) for column in feature_cols)
    )
    farthest_point = F.max(
        struct("nearest.distance", array(*feature_cols).alias("point"))
    )
    for _ in range(MAX_ITERATIONS):
        centres = sorted(centres)
        clusters = (
            points.withColumn("nearest", nearest_centre(feature_cols, centres))
            .groupBy("nearest.number")
            .agg(cluster_mean.alias("mean"), farthest_point.alias("outlier"))
            .collect()
        )
        outliers = sorted(
            (c.outlier for c in clusters if c.outlier.distance > 1e-12), reverse=True
        )
        reseeded_centres = [
            tuple(outlier.point) for outlier in outliers[: k - len(clusters)]
        ]
        max_shift = max(
            math.dist(cluster.mean, centres[cluster.number - 1]) for cluster in clusters
        )
        if not reseeded_centres and max_shift <= tolerance:
            return sorted(centres[cluster.number - 1] for cluster in clusters)
        centres = [tuple(cluster.mean) for cluster in clusters] + reseeded_centres
    raise RuntimeError(f"the centres did not settle in {MAX_ITERATIONS} steps")


def nearest_centre(feature_cols: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return a row's nearest centre as a struct of `distance`, 1-based `number` and `position`."""

    def build_candidate_sql(number: int, centre: Centre) -> str:
        squared_diffs = (
            f"power({column} - {value!r}D, 2)"
            for column, value in zip(feature_cols, centre)
        )
        position = ", ".join(f"{value!r}D" for value in centre)
        return f"(sqrt({' + '.join(squared_diffs)}), {number}, array({position}))"

    candidates = ", ".join(
        build_candidate_sql(number, centre) for number, centre in enumerate(centres, 1)
    )
    return expr(f"array_min(array({candidates}))").cast(
        "struct<distance: double, number: int, position: array<double>>"
    )


def _weighted_mean(column: str, weight_col: str) -> Column:
    return F.sum(col(column) * col(weight_col)) / F.sum(weight_col)
