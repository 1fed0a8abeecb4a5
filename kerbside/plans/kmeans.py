"""Queries that fit k-means clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, posexplode

from kerbside.functions.encoders import text_or_empty
from kerbside.jobs.clustering import (
    cluster_files,
    cluster_members,
    refit_centers,
    refit_per_group,
    report_loaded,
    store_clusters,
    store_report,
)
from kerbside.jobs.encoding import encode_loaded, report_text_struct
from kerbside.jobs.loading import load_files, restore_archive
from kerbside.operators.centers import summarize_clusters
from kerbside.operators.cluster_quality import centers_by_feature
from kerbside.operators.encode import encode_usable_records
from kerbside.operators.features import count_distinct_rows, build_wide_features
from kerbside.operators.kmeans import (
    compare_cluster_counts,
    compare_starts,
    fit_centers,
    fit_standardized,
)
from kerbside.plans.stored_models import load_stored_centers
from kerbside.presets import ALT15, BASE16, REPORT_FIELDS, WIDE23
from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured
from kerbside.sources.store import Store
from kerbside.sources.tables import read_table
from kerbside.sources.text_files import restored_file_id


def _materialize_base_points(spark: SparkSession, data_dir: str) -> Measured:
    encoded_df = encode_usable_records(read_table(spark, data_dir, "stops"))
    return materialize(count_distinct_rows(encoded_df, BASE16))


def cluster_stop_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the main job: load the export files, write dictionaries, and fit two clusters."""
    store = Store(spark, output, data_dir)
    return cluster_files(store, restore_archive(store), strict=strict)


def report_stop_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    cluster_id: int = 1,
) -> DataFrame:
    """Load the export files, fit two clusters, and write every record with its cluster assignment.

    Rows assigned to ``cluster_id`` are also written to the ``cluster_listing`` table.
    """
    store = Store(spark, output, data_dir)
    load_files(store, restore_archive(store), strict=strict)
    encode_loaded(store)
    report_loaded(store)
    store.write("cluster_listing", cluster_members(store, cluster_id))
    cluster_sizes = store.measured("centers").for_join()
    size_col = col("row_count").alias("cluster_size")
    report = store.read("cluster_report").join(cluster_sizes, "cluster_id")
    return report.select(
        restored_file_id(), "features", *REPORT_FIELDS, "cluster_id", size_col
    )


def cluster_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit two clusters and write each record's race, gender, vehicle and cluster assignment.

    Cluster centers and sizes are also written to the ``centers`` table.
    """
    store = Store(spark, output, data_dir)
    encoded_df = encode_usable_records(
        store.read_source("stops"), ["row_id", report_text_struct()]
    )
    store_report(store, encoded_df, store_clusters(store, encoded_df), "row_id")
    return store.read("cluster_report")


def cluster_center_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two clusters and list their centers by feature name, alongside the overall mean."""
    points = _materialize_base_points(spark, data_dir)
    return centers_by_feature(
        summarize_clusters(points.frame, fit_centers(points, BASE16)), BASE16
    )


def kmeans_from_given_centers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warm-start a resumable k-means fit from the stored centers to keep cluster IDs stable."""
    store = Store(spark, output, data_dir)
    encoded_df = encode_usable_records(store.read_source("stops"))
    return refit_centers(store, encoded_df, load_stored_centers(spark, data_dir))


def kmeans_per_district(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the stored centers for each district to compare clusters across districts."""
    district = text_or_empty("district").alias("district")
    store = Store(spark, output, data_dir)
    encoded_df = encode_usable_records(store.read_source("stops"), [district])
    return refit_per_group(
        store, encoded_df, "district", load_stored_centers(spark, data_dir)
    )


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k from 2 to 8 and compare cost and cluster separation."""
    return compare_cluster_counts(
        _materialize_base_points(spark, data_dir), BASE16, range(2, 9)
    )


def kmeans_alt15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster without gender and violation type, then report their distribution by cluster."""
    excluded_feature_flags = {
        "females": col("gender") == "F",
        "citations": col("violation_type") == "Citation",
    }
    flag_cols = [flag.alias(name) for name, flag in excluded_feature_flags.items()]
    points = materialize(
        encode_usable_records(read_table(spark, data_dir, "stops"), flag_cols)
        .groupBy(*ALT15)
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in excluded_feature_flags)
        )
    )
    return summarize_clusters(
        points.frame, fit_centers(points, ALT15), list(excluded_feature_flags)
    )


def kmeans_wide_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on codes and dictionary indices, standardised so no feature dominates distances."""
    encoded_df = build_wide_features(read_table(spark, data_dir, "stops"), "row_id")
    return fit_standardized(encoded_df.where("usable"), WIDE23)


def kmeans_start_stability(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 5
) -> DataFrame:
    """Compare random initialisations for k=2 and write the lowest-cost fit to ``best_centers``."""
    results = compare_starts(_materialize_base_points(spark, data_dir), BASE16, runs)
    best_centers = (
        results.orderBy("cost", "run_no")
        .limit(1)
        .select(posexplode(array("center_0", "center_1")).alias("cluster_id", "center"))
        .withColumn("cluster_id", col("cluster_id").cast("long"))
    )
    Store(spark, output, data_dir).write("best_centers", best_centers)
    return results
