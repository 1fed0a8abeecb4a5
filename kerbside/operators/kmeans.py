"""Fit k-means on weighted points using Spark ML with randomized initialization."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    expr,
    greatest,
    lit,
    stddev_pop,
    zip_with,
)

from kerbside.errors import ConvergenceError
from kerbside.functions.labels import sum_row_count_if
from kerbside.functions.vectors import standardized, vector
from kerbside.limits import ROWS_PER_TASK
from kerbside.operators.centers import Centers, summarize_clusters
from kerbside.operators.cluster_quality import compute_silhouette_scores
from kerbside.operators.lloyd import (
    CLUSTER_SUMMARY_SCHEMA,
    MAX_ITERATIONS,
    TOLERANCE,
    cluster_totals,
    iter_cluster_summaries,
)
from kerbside.presets import SEED
from kerbside.session import map_concurrently
from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured
from kerbside.sources.tables import create_local_dataframe

# Spark's estimator requires an iteration limit. Fits that must converge fail if they reach it.
_UNTIL_SETTLED = 10_000

# Below this many points per task, scheduling overhead exceeds compute time.
_MIN_POINTS_PER_TASK = 10_000


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. ``start`` is the init mode: ``k-means||`` or ``random``."""

    k: int = 2
    max_iterations: int = MAX_ITERATIONS
    start: str = "k-means||"
    seed: int = SEED


def _rebalance_weights(points: Measured, features: Sequence[str]) -> DataFrame:
    """Split high-weight points, preserving total weight and at most doubling the row count.

    Spark's initialization ignores weights when sampling rows. Splitting makes it follow the
    record distribution instead of oversampling rare vectors. Each point is first split into
    batches, which are repartitioned across tasks before being exploded into individual rows.
    """
    spark = points.frame.sparkSession
    batch_size = min(ROWS_PER_TASK.get(spark), _MIN_POINTS_PER_TASK)
    num_partitions = max(
        min(spark.sparkContext.defaultParallelism, math.ceil(points.rows / batch_size)),
        math.ceil(points.rows / ROWS_PER_TASK.get(spark)),
    )
    avg_weight = points.frame.agg(avg("row_count")).first()[0]
    batch_rows_sql = f"int(least(parts - first_part, {batch_size}))"
    return (
        points.frame.select(vector(features).alias("point"), "row_count")
        .withColumn("parts", ceil(col("row_count") / avg_weight))
        .withColumn(
            "first_part", expr(f"explode(sequence(0, parts - 1, {batch_size}))")
        )
        .repartition(num_partitions)
        .sortWithinPartitions("point", "first_part")
        .select(
            array_to_vector("point").alias("features"),
            expr(
                f"explode(array_repeat(row_count / parts, {batch_rows_sql})) AS weight"
            ),
        )
    )


def fit_model(
    points: Measured,
    features: Sequence[str],
    settings: KMeansSettings = KMeansSettings(),
) -> KMeansModel | None:
    """Fit k clusters, capped at the number of distinct points. Return None for empty input."""
    if not points.rows:
        return None
    vectors_df = points.frame.select(
        array_to_vector(vector(features)).alias("features"), "row_count"
    )
    estimator = KMeans(
        k=settings.k,
        maxIter=settings.max_iterations,
        tol=TOLERANCE,
        initMode=settings.start,
        seed=settings.seed,
        weightCol="weight",
        # The block solver fails when initialization finds fewer than k distinct centers.
        solver="row",
    )
    model = estimator.fit(_rebalance_weights(points, features))
    if len(model.clusterCenters()) < min(settings.k, points.rows):
        # Initialization can sample the same vector twice. Refit on distinct points to avoid this.
        model = estimator.setParams(initMode="random", weightCol="row_count").fit(
            vectors_df
        )
    return model


def extract_centers(model: KMeansModel | None, features: Sequence[str]) -> Centers:
    """Return a model's distinct centers, keyed by the cluster IDs it predicts."""
    positions = dict.fromkeys(map(tuple, model.clusterCenters())) if model else {}
    return Centers(tuple(features), dict(enumerate(positions)))


def fit_centers(
    points: Measured,
    features: Sequence[str],
    settings: KMeansSettings = KMeansSettings(),
) -> Centers:
    """Fit k-means and return just the centers."""
    return extract_centers(fit_model(points, features, settings), features)


def compare_cluster_counts(
    points: Measured, features: Sequence[str], k_values: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Fit k-means on distinct points for each ``k`` and flag the best by silhouette score.

    Values of k above the number of points are skipped. Ties go to the smaller k.
    """
    spark = points.frame.sparkSession

    def evaluate(k: int) -> tuple[list[tuple], float]:
        model = fit_model(
            points, features, KMeansSettings(k, _UNTIL_SETTLED, seed=seed)
        )
        if model.summary.numIter >= _UNTIL_SETTLED:
            raise ConvergenceError(
                f"{k} centers still move after {_UNTIL_SETTLED} iterations"
            )
        centers = extract_centers(model, features)
        totals = cluster_totals(points, centers)
        scores = compute_silhouette_scores(points, centers, totals)
        mean_silhouette = fmean(
            scores.values(), [totals[cluster_id].rows for cluster_id in scores]
        )
        return list(iter_cluster_summaries(centers, totals)), mean_silhouette

    k_values = sorted(k for k in k_values if k <= points.rows)
    results = dict(zip(k_values, map_concurrently(spark, evaluate, k_values)))
    best_k = max(results, key=lambda k: results[k][1], default=None)
    rows = (
        (k, *cluster, silhouette, k == best_k)
        for k, (clusters, silhouette) in results.items()
        for cluster in clusters
    )
    schema = f"k int, {CLUSTER_SUMMARY_SCHEMA}, silhouette double, chosen boolean"
    return create_local_dataframe(spark, rows, schema)


def compare_starts(
    points: Measured, features: Sequence[str], num_runs: int, seed: int = SEED
) -> DataFrame:
    """Fit two clusters on distinct points with random restarts, returning a row per ``run_no``.

    ``agreement`` is the fraction of rows assigned as in run 1, allowing for swapped cluster IDs.
    """
    spark = points.frame.sparkSession
    schema = "run_no int, center_0 array<double>, center_1 array<double>, cost double, agreement double"
    if points.rows < 2:
        return create_local_dataframe(spark, [], schema)

    base_settings = KMeansSettings(start="random")
    centers_by_run = map_concurrently(
        spark,
        lambda run: fit_centers(
            points, features, replace(base_settings, seed=seed + run)
        ),
        range(num_runs),
    )
    assignment_cols, metric_cols = {}, []
    for run, centers in enumerate(centers_by_run):
        assignment_cols[f"cluster_{run}"], assignment_cols[f"distance_{run}"] = (
            centers.nearest()
        )
        cost = F.sum(col(f"distance_{run}") * col("row_count"))
        match_rate = sum_row_count_if(
            col(f"cluster_{run}") == col("cluster_0")
        ) / F.sum("row_count")
        metric_cols.append(
            array(cost, greatest(match_rate, 1 - match_rate)).alias(f"run_{run}")
        )
    metrics = points.frame.withColumns(assignment_cols).agg(*metric_cols).first()
    rows = (
        (run + 1, *centers.positions.values(), *metrics[run])
        for run, centers in enumerate(centers_by_run)
    )
    return create_local_dataframe(spark, rows, schema)


def fit_standardized(
    encoded_df: DataFrame,
    features: Sequence[str],
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Scale features to mean 0 and population stddev 1, fit k-means, and summarize the clusters.

    Constant features are scaled to 0. ``center`` and ``cost`` are in scaled units, and
    ``raw_center`` is the center in the original units.
    """
    observation = Observation()
    stat_cols = (array(*map(avg, features)), array(*map(stddev_pop, features)))
    raw_points = materialize(
        encoded_df.select(*features).observe(observation, *stat_cols)
    )
    means, stddevs = ([x or 0.0 for x in values] for values in observation.get.values())
    scaled_cols = map(standardized, features, means, stddevs)
    points = raw_points.bounding(
        raw_points.frame.select(*scaled_cols, lit(1).alias("row_count"))
    )

    offset_from_mean = zip_with("center", lit(stddevs), lambda x, stddev: x * stddev)
    raw_center = zip_with(offset_from_mean, lit(means), lambda x, mean: x + mean).alias(
        "raw_center"
    )
    clusters_df = summarize_clusters(
        points.frame, fit_centers(points, features, settings)
    )
    return clusters_df.select("cluster_id", "center", raw_center, "row_count", "cost")
