"""Fit and persist k-means clusters, initialized randomly or from stored centers."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from kerbside.functions.parsing import EXPORT, Layout
from kerbside.functions.vectors import vector
from kerbside.jobs.encoding import encode_loaded
from kerbside.jobs.indexing import store_loaded_dictionaries
from kerbside.jobs.loading import load_files
from kerbside.jobs.reporting import report
from kerbside.limits import GROUPS_PER_FIT
from kerbside.operators import lloyd
from kerbside.operators.centers import (
    Centers,
    assign_clusters,
    assign_clusters_if_usable,
    summarize_clusters,
)
from kerbside.operators.encode import encode_with_usable_flag
from kerbside.operators.features import sum_row_counts, count_distinct_rows
from kerbside.operators.kmeans import KMeansSettings, extract_centers, fit_model
from kerbside.operators.versions import (
    VERSION_COLUMNS,
    VersionedTable,
    with_initial_version,
    compute_batch_digest,
)
from kerbside.presets import BASE16
from kerbside.session import run_concurrently
from kerbside.sources.scratch import materialize
from kerbside.sources.store import Commit, Store
from kerbside.sources.tables import create_local_dataframe


def store_clusters(
    store: Store,
    encoded_df: DataFrame,
    features: Sequence[str] = BASE16,
    settings: KMeansSettings = KMeansSettings(),
    origin: str = "record table",
    counted: DataFrame | None = None,
) -> Centers:
    """Stage: fit k-means, write ``centers`` with their sizes and costs, and save the model.

    ``origin`` identifies the input dataset; stored centers from a different origin are rejected.
    ``counted`` is an optional pre-aggregated form of the same records with a ``row_count`` column.
    If provided, it is read instead of ``encoded_df``.
    """

    def fit_and_save(commit: Commit) -> None:
        if counted is None:
            points = materialize(count_distinct_rows(encoded_df, features))
        else:
            points = materialize(sum_row_counts(counted, features))
        model = fit_model(points, features, settings)
        centers = extract_centers(model, features)
        commit.note("centers", list(centers.positions.items()))
        commit.write("centers", summarize_clusters(points.frame, centers))
        if model:
            model.save(commit.attach("cluster_model"))

    store.once("cluster", fit_and_save, features, settings, origin)
    report("cluster", store.read("centers"))
    return Centers(tuple(features), dict(store.note("centers")))


def cluster_loaded(
    store: Store,
    settings: KMeansSettings = KMeansSettings(),
    counted: DataFrame | None = None,
) -> Centers:
    """Stage: fit clusters on the loaded records' ``features`` and persist them."""
    encoded_df = store.read("features")
    return store_clusters(
        store, encoded_df, BASE16, settings, origin="loaded files", counted=counted
    )


def store_report(
    store: Store, encoded_df: DataFrame, centers: Centers, *keep: str
) -> None:
    """Stage: write each record's ``report`` fields and cluster ID to ``cluster_report``."""

    def write_report(commit: Commit) -> None:
        assigned_df = assign_clusters(encoded_df, centers)
        commit.write(
            "cluster_report", assigned_df.select(*keep, "report.*", "cluster_id")
        )

    store.once("report", write_report, centers, keep)


def report_loaded(
    store: Store,
    settings: KMeansSettings = KMeansSettings(),
    counted: DataFrame | None = None,
) -> None:
    """Stages: cluster the loaded records' ``features`` and write the cluster report."""
    encoded_df = store.read("features").withColumn("features", vector(BASE16))
    centers = cluster_loaded(store, settings, counted)
    store_report(
        store, encoded_df, centers, "source_file", "line_no", "line_id", "features"
    )


def cluster_members(store: Store, cluster_id: int = 1) -> DataFrame:
    """Return the stored ``cluster_report`` rows for the given cluster."""
    return store.read("cluster_report").where(col("cluster_id") == cluster_id)


def cluster_files(
    store: Store,
    input_dir: str,
    layout: Layout = EXPORT,
    settings: KMeansSettings = KMeansSettings(),
    strict: bool = False,
) -> DataFrame:
    """Run the main job: load a directory, then fit and persist dictionaries and cluster centers."""
    load_files(store, input_dir, layout, strict)

    def encode_and_cluster() -> None:
        encode_loaded(store)
        cluster_loaded(store, settings)

    run_concurrently(
        store.spark, encode_and_cluster, partial(store_loaded_dictionaries, store)
    )
    return store.read("centers")


def refit_centers(store: Store, encoded_df: DataFrame, start: Centers) -> DataFrame:
    """Refit clusters from the given initial centers and write ``refitted_centers``.

    The distinct points and each iteration's centers are checkpointed, so an interrupted fit
    resumes after its last completed iteration without rescanning the records.
    """
    distinct_df = count_distinct_rows(encoded_df, start.features)
    store.once("points", lambda commit: commit.write("points", distinct_df), start)
    points = store.measured("points")

    state = lloyd.Fit(start)
    if checkpoint := store.note("refit"):
        positions, iterations_left = checkpoint
        state = lloyd.Fit(Centers(start.features, dict(positions)), iterations_left)
    while not state.stopped:
        state = state.advanced(lloyd.cluster_totals(points, state.centers))
        with store.commit() as commit:
            commit.note(
                "refit", [list(state.centers.positions.items()), state.iterations_left]
            )

    def write_centers(commit: Commit) -> None:
        rows = lloyd.iter_cluster_summaries(
            state.centers, lloyd.cluster_totals(points, state.centers)
        )
        commit.write(
            "refitted_centers",
            create_local_dataframe(store.spark, rows, lloyd.CLUSTER_SUMMARY_SCHEMA),
        )

    store.once("refit", write_centers)
    return store.read("refitted_centers")


def refit_per_group(
    store: Store, encoded_df: DataFrame, group_col: str, start: Centers
) -> DataFrame:
    """Refit clusters from ``start`` for each value of a string column and write ``group_centers``.

    All groups share each pass over the points. If there are too many to hold their centers in
    memory, they are hashed into buckets, which are fitted and written sequentially.
    """
    spark, group_key = store.spark, col(group_col)
    points = materialize(count_distinct_rows(encoded_df, [group_col, *start.features]))
    groups_df = points.frame.select(group_col).distinct()
    num_buckets = max(math.ceil(groups_df.count() / GROUPS_PER_FIT.get(spark)), 1)

    def fit_bucket(commit: Commit, bucket: int) -> None:
        in_bucket = pmod(xxhash64(group_key), lit(num_buckets)) == bucket
        bucket_points = (
            points if num_buckets == 1 else materialize(points.frame.where(in_bucket))
        )
        initial_centers = {
            group: start for (group,) in groups_df.where(in_bucket).collect()
        }
        centers = lloyd.fit_groups(bucket_points, group_key, initial_centers)
        totals = lloyd.compute_group_totals(bucket_points, group_key, centers)
        rows = (
            (group, *summary)
            for group in centers
            for summary in lloyd.iter_cluster_summaries(centers[group], totals[group])
        )
        schema = f"{group_col} string, {lloyd.CLUSTER_SUMMARY_SCHEMA}"
        commit.append("group_centers", create_local_dataframe(spark, rows, schema))

    for bucket in range(num_buckets):
        store.once(
            f"groups {bucket}",
            partial(fit_bucket, bucket=bucket),
            group_col,
            start,
            num_buckets,
        )
    return store.read("group_centers")


def refresh_assignments(
    store: Store, records: DataFrame, updates_df: DataFrame, centers: Centers
) -> DataFrame:
    """Upsert a batch of updates into ``assignments`` and return the outcome for each record.

    The table is initialized from ``records``. A record that becomes unusable keeps a tombstone row
    with a null cluster, so that a late-arriving older version can't restore its assignment;
    ``current_assignments`` filters those rows out.

    The report is committed with the upsert, so replaying a batch returns the same report.
    """

    def compute_assignments(versions_df: DataFrame) -> DataFrame:
        return assign_clusters_if_usable(
            encode_with_usable_flag(versions_df, VERSION_COLUMNS),
            centers,
            VERSION_COLUMNS,
        )

    def upsert_and_report(commit: Commit) -> None:
        report_df = _describe_assignment_changes(
            table.changes_from(table.upsert(commit, compute_assignments(updates_df)))
        )
        commit.append(
            "assignment_reports", report_df.withColumn("delivery", lit(batch_digest))
        )

    table = VersionedTable(store, "assignments")
    batch_digest = compute_batch_digest(updates_df)
    table.create(compute_assignments(with_initial_version(records)), centers)
    store.once(f"refresh {batch_digest}", upsert_and_report)
    table.compact_if_due()
    return (
        store.read("assignment_reports")
        .where(col("delivery") == batch_digest)
        .drop("delivery")
    )


def _describe_assignment_changes(changes_df: DataFrame) -> DataFrame:
    old_cluster = col("before.cluster_id")
    new_cluster = col("after.cluster_id")
    outcome = (
        when(old_cluster.isNull() & new_cluster.isNull(), "skipped")
        .when(old_cluster.isNull(), "added")
        .when(new_cluster.isNull(), "removed")
        .when(old_cluster != new_cluster, "moved")
        .otherwise("same")
    )
    return changes_df.select(
        "row_id",
        "after.update_id",
        old_cluster.alias("old_cluster_id"),
        new_cluster.alias("new_cluster_id"),
        outcome.alias("outcome"),
    )


def current_assignments(store: Store) -> DataFrame:
    """Return the stored cluster assignment of each record whose current version is usable."""
    current_df = VersionedTable(store, "assignments").current()
    return current_df.where(col("cluster_id").isNotNull()).select(
        "row_id", "cluster_id"
    )
