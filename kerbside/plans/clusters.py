"""Queries that assign records to the stored cluster centers and profile the clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_intersect, asc, explode, lit

from kerbside.jobs.clustering import refresh_assignments
from kerbside.jobs.encoding import report_text_struct
from kerbside.operators.centers import assign_clusters, summarize_clusters
from kerbside.operators.cluster_quality import (
    find_top_combinations,
    find_cluster_outliers,
    profile_values,
    summarize_silhouettes,
    with_cluster_shares,
)
from kerbside.operators.encode import encode_usable_records
from kerbside.operators.features import count_distinct_rows
from kerbside.operators.ranking import top_n_per_group
from kerbside.operators.sketches import estimate_percentiles
from kerbside.plans.stored_models import load_stored_centers
from kerbside.presets import BASE16, REPORT_FIELDS
from kerbside.sources.scratch import materialize
from kerbside.sources.store import Store
from kerbside.sources.tables import read_table


def _load_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded_df = encode_usable_records(
        read_table(spark, data_dir, "stops"), ["row_id", report_text_struct()]
    )
    assigned_df = assign_clusters(encoded_df, load_stored_centers(spark, data_dir))
    return assigned_df.select("row_id", "report.*", "cluster_id", "squared_distance")


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable record's nearest stored center and the squared distance to it."""
    return _load_cluster_assignments(spark, data_dir).select(
        "row_id", "cluster_id", "squared_distance"
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, share and cost of each stored cluster, including empty clusters."""
    points = encode_usable_records(
        read_table(spark, data_dir, "stops"), [lit(1).alias("row_count")]
    )
    summary_df = summarize_clusters(points, load_stored_centers(spark, data_dir))
    return with_cluster_shares(summary_df).select(
        "cluster_id", "row_count", "share", "cost"
    )


def cluster_preview(
    spark: SparkSession, data_dir: str, count: int = 50, cluster_id: int | None = None
) -> DataFrame:
    """Return a deterministic preview of one or all clusters: the first report rows by row_id."""
    report_df = _load_cluster_assignments(spark, data_dir).drop("squared_distance")
    if cluster_id is not None:
        # Filter with explode: a predicate would be pushed into the distance computation and slow it.
        matching_ids = array_intersect(
            array("cluster_id"), array(lit(cluster_id).cast("long"))
        )
        report_df = report_df.withColumn("cluster_id", explode(matching_ids))
    return top_n_per_group(report_df, "cluster_id", [asc("row_id")], count).drop(
        "place"
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and lift of each report field value in each cluster."""
    return profile_values(_load_cluster_assignments(spark, data_dir), REPORT_FIELDS)


def cluster_top_vehicles(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most frequent make and model pairs in each cluster."""
    return find_top_combinations(
        _load_cluster_assignments(spark, data_dir), ["make", "model"], count
    )


def cluster_outliers(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the records farthest from their cluster center, each with its most deviant feature."""
    encoded_df = encode_usable_records(read_table(spark, data_dir, "stops"), ["row_id"])
    return find_cluster_outliers(
        encoded_df, load_stored_centers(spark, data_dir), "row_id", count
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each stored cluster over all its records."""
    encoded_df = encode_usable_records(read_table(spark, data_dir, "stops"))
    points = materialize(count_distinct_rows(encoded_df, BASE16))
    return summarize_silhouettes(points, load_stored_centers(spark, data_dir))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's squared distance percentiles, for use as outlier thresholds."""
    return estimate_percentiles(
        _load_cluster_assignments(spark, data_dir),
        "cluster_id",
        "squared_distance",
        [50, 90, 99],
        rank_error=5e-4,
    )


def refresh_cluster_assignments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the update batch to the stored cluster assignments, and report the changes."""
    store = Store(spark, output, data_dir)
    return refresh_assignments(
        store,
        store.read_source("stops"),
        read_table(spark, data_dir, "stop_updates"),
        load_stored_centers(spark, data_dir),
    )
