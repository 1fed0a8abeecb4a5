"""Cluster profiling and quality metrics."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    zip_with,
)

from kerbside.functions.vectors import vector
from kerbside.operators import point_tasks
from kerbside.operators.centers import Centers, Totals, assign_clusters
from kerbside.operators.dictionary import unpivot_fields
from kerbside.operators.features import count_distinct_rows
from kerbside.operators.lloyd import cluster_totals, sum_by_cluster
from kerbside.operators.ranking import top_n_per_group
from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured
from kerbside.sources.tables import create_local_dataframe


def compute_silhouette_scores(
    points: Measured, centers: Centers, totals: Mapping[int, Totals]
) -> dict[int, float | None]:
    """Compute each non-empty cluster's mean silhouette score, or None if it is the only one.

    Using squared distances lets the exact score be derived from ``totals`` in one pass, without
    pairwise comparisons. The ``totals`` must be computed over the same points.
    """
    if len(totals) < 2:
        return dict.fromkeys(totals)
    means = centers.moved_to_means(totals).positions
    sizes = np.zeros(len(means))
    variances = np.full(len(means), np.inf)
    for index, (cluster_id, center) in enumerate(centers.positions.items()):
        if total := totals.get(cluster_id):
            sizes[index] = total.rows
            variances[index] = max(
                total.cost / total.rows - math.dist(total.mean, center) ** 2, 0
            )
    score_fn = partial(
        point_tasks.silhouette, np.array([list(means.values())]), variances, sizes
    )
    score_sums = sum_by_cluster(points, lit(""), {"": centers}, score_fn, width=1)
    return {
        cluster_id: score_sum / count
        for _, cluster_id, count, (score_sum,) in score_sums
    }


def summarize_silhouettes(points: Measured, centers: Centers) -> DataFrame:
    """Return the ``row_count`` and mean ``silhouette`` of each non-empty cluster."""
    totals = cluster_totals(points, centers)
    scores = compute_silhouette_scores(points, centers, totals)
    rows = (
        (cluster_id, totals[cluster_id].rows, score)
        for cluster_id, score in scores.items()
    )
    schema = "cluster_id bigint, row_count bigint, silhouette double"
    return create_local_dataframe(points.frame.sparkSession, rows, schema)


def with_cluster_shares(clusters_df: DataFrame) -> DataFrame:
    """Add each cluster's ``share`` of all rows to a DataFrame with one row per cluster."""
    aggregated_df = clusters_df.agg(
        collect_list(struct("*")).alias("clusters"),
        F.sum("row_count").alias("all_rows"),
    )
    share = try_divide("row_count", "all_rows").alias("share")
    return aggregated_df.select(inline("clusters"), "all_rows").select(
        *clusters_df.columns, share
    )


def centers_by_feature(clusters_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode centers to one row per cluster and feature, adding the feature's ``overall`` mean.

    ``overall`` averages the centers weighted by cluster size, so it equals the mean of all rows
    once the fit has converged.
    """
    coordinates = explode(map_from_arrays(lit(list(features)), "center"))
    window = Window.partitionBy("feature")
    weight = col("row_count")
    overall_mean = F.sum(col("center") * weight).over(window) / F.sum(weight).over(
        window
    )
    exploded_df = clusters_df.select(
        "cluster_id", weight, coordinates.alias("feature", "center")
    )
    return exploded_df.withColumn("overall", overall_mean)


def profile_values(assigned_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each value's ``share`` of each cluster and its ``lift`` over its overall share."""
    values_df = unpivot_fields(assigned_df, fields, keep=["cluster_id"])
    counts_df = materialize(
        count_distinct_rows(values_df, ["cluster_id", "field", "value"])
    ).frame
    # Each window partition and the broadcast table hold at most one row per cluster.
    sizes_df = (
        counts_df.where(col("field") == fields[0])
        .groupBy("field", "cluster_id")
        .agg(F.sum("row_count").alias("cluster_rows"))
        .withColumn("all_rows", F.sum("cluster_rows").over(Window.partitionBy("field")))
        .drop("field")
    )
    value_count = F.sum("row_count").over(Window.partitionBy("field", "value"))
    return (
        counts_df.join(broadcast(sizes_df), "cluster_id")
        .withColumn("share", col("row_count") / col("cluster_rows"))
        .withColumn("lift", col("share") / (value_count / col("all_rows")))
        .drop("cluster_rows", "all_rows")
    )


def find_top_combinations(
    assigned_df: DataFrame, fields: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` most frequent value combinations per cluster, breaking ties by value."""
    counts_df = count_distinct_rows(
        assigned_df.fillna("", list(fields)), ["cluster_id", *fields]
    )
    order_by = [desc("row_count"), *map(asc, fields)]
    top_df = top_n_per_group(counts_df, "cluster_id", order_by, n)
    return top_df.select("cluster_id", "place", *fields, "row_count")


def find_cluster_outliers(
    encoded_df: DataFrame, centers: Centers, row_key: str, n: int
) -> DataFrame:
    """Return each cluster's ``n`` rows farthest from its center, breaking ties by lowest key.

    ``main_feature`` is the feature that deviates most from the center, taking the first on ties.
    """
    candidates_df = assign_clusters(encoded_df, centers).select(
        "cluster_id", row_key, "squared_distance", *centers.features
    )
    order_by = [desc("squared_distance"), asc(row_key)]
    deviations = zip_with(
        vector(centers.features), "center", lambda code, x: F.abs(code - x)
    )
    max_position = array_position(deviations, array_max(deviations)).cast("int")
    main_feature = element_at(lit(list(centers.features)), max_position).alias(
        "main_feature"
    )
    return (
        top_n_per_group(candidates_df, "cluster_id", order_by, n)
        .withColumn("center", centers.position_of("cluster_id"))
        .select("cluster_id", "place", row_key, "squared_distance", main_feature)
    )
