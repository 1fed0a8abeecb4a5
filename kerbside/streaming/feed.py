"""Streaming jobs for the feed of new and corrected records. ``feed_df`` is from ``watch_feed``.

Late messages must never be dropped, so a watermark cannot be used to expire streaming state.
The jobs keep their state in stored tables instead, so executors never have to hold it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from kerbside.functions.labels import percentage
from kerbside.functions.parsing import us_date
from kerbside.functions.vectors import vector
from kerbside.operators.centers import Centers, assign_clusters_if_usable
from kerbside.operators.dictionary import unpivot_fields
from kerbside.operators.encode import encode_with_usable_flag, encode_usable_records
from kerbside.operators.forest_evaluation import TaskForests, score_with_labels
from kerbside.operators.lookup import join_small_to_large
from kerbside.operators.versions import (
    VERSION_COLUMNS,
    VersionedTable,
    with_initial_version,
    deduplicate_messages,
    with_sent_day,
)
from kerbside.presets import BASE16, DICTIONARY_FIELDS
from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured
from kerbside.sources.store import Commit, Store
from kerbside.streaming.runner import process_available_batches


def _encode_feature_versions(versions_df: DataFrame) -> DataFrame:
    base16 = when(col("usable"), vector(BASE16)).alias("base16")
    return encode_with_usable_flag(versions_df, VERSION_COLUMNS).select(
        *VERSION_COLUMNS, base16
    )


def upsert_features(
    store: Store, feed_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Seed ``feature_table`` from ``records_df``, upsert the feed and return the usable rows.

    An unusable version is stored with a null vector, so it still supersedes older, usable ones.
    """
    table = VersionedTable(store, "feature_table")
    table.create(_encode_feature_versions(with_initial_version(records_df)))
    process_available_batches(
        "features",
        _encode_feature_versions(feed_df),
        store,
        table.upsert,
        table.compact_if_due,
    )
    return table.current().where(col("base16").isNotNull()).drop("changed_at")


def count_daily_clusters(
    store: Store, feed_df: DataFrame, centers: Centers
) -> DataFrame:
    """Update ``daily_cluster_sizes`` with the feed's record counts by stop day and cluster.

    A correction decrements the count of the record's previous group and increments the new one.
    """
    group_schema = "stop_day date, cluster_id bigint"
    schemas = {
        "placements": f"row_id bigint, changed_at timestamp_ntz, update_id bigint, {group_schema}",
        "daily_cluster_sizes": f"{group_schema}, row_count bigint",
    }
    store.declare("daily clusters", schemas, centers)
    assignments = VersionedTable(store, "placements")

    def update_counts(commit: Commit, batch_df: DataFrame) -> None:
        deltas = (
            struct(
                f"{side}.stop_day", f"{side}.cluster_id", lit(delta).alias("row_count")
            )
            for side, delta in (("before", -1), ("after", 1))
        )
        counts_df = (
            assignments.changes_from(assignments.upsert(commit, batch_df))
            .select(inline(array(*deltas)))
            .where(col("cluster_id").isNotNull())
            .unionByName(store.read("daily_cluster_sizes"))
            .groupBy("stop_day", "cluster_id")
            .agg(F.sum("row_count").alias("row_count"))
        )
        commit.write("daily_cluster_sizes", counts_df.where(col("row_count") > 0))

    encoded_df = encode_with_usable_flag(
        feed_df, [*VERSION_COLUMNS, us_date("stop_date").alias("stop_day")]
    )
    assigned_df = assign_clusters_if_usable(
        encoded_df, centers, [*VERSION_COLUMNS, "stop_day"]
    )
    process_available_batches(
        "daily_clusters", assigned_df, store, update_counts, assignments.compact_if_due
    )
    return store.read("daily_cluster_sizes")


def monitor_unseen_values(
    store: Store, feed_df: DataFrame, dictionaries: Measured
) -> DataFrame:
    """Update ``unseen_values`` with feed values that are missing from the dictionaries.

    Each batch appends partial counts, which are merged into the totals once the stream is drained.
    """
    schema = (
        "field string, value string, update_count bigint, first_sent_at timestamp_ntz"
    )
    store.declare("unseen values", {"unseen_values": schema, "new_findings": schema})
    key_cols = ["field", "value"]

    def append_unseen_values(commit: Commit, batch_df: DataFrame) -> None:
        new_messages = commit.append(
            "examined", deduplicate_messages(store, "examined", batch_df)
        )
        counts_df = (
            unpivot_fields(new_messages.frame, DICTIONARY_FIELDS, keep=["sent_at"])
            .groupBy(key_cols)
            .agg(
                count("*").alias("update_count"),
                F.min("sent_at").alias("first_sent_at"),
            )
        )
        if dictionaries.fits_broadcast:
            unseen_df = counts_df.join(dictionaries.for_join(), key_cols, "left_anti")
        else:
            unseen_df = join_small_to_large(
                materialize(counts_df), dictionaries.frame, key_cols, "left_anti"
            )
        commit.append("new_findings", unseen_df)

    messages_df = with_sent_day(feed_df).select(
        "update_id", "sent_day", "sent_at", *DICTIONARY_FIELDS
    )
    process_available_batches("unseen_values", messages_df, store, append_unseen_values)
    if store.segments("new_findings"):
        totals_df = (
            store.read("unseen_values")
            .unionByName(store.read("new_findings"))
            .groupBy(key_cols)
            .agg(
                F.sum("update_count").alias("update_count"),
                F.min("first_sent_at").alias("first_sent_at"),
            )
        )
        with store.commit() as commit:
            commit.write("unseen_values", totals_df)
            commit.clear("new_findings")
    return store.read("unseen_values")


def monitor_forests(
    store: Store, feed_df: DataFrame, forests: TaskForests
) -> DataFrame:
    """Append deduplicated ``predictions`` for usable messages and update ``daily_success``."""
    schema = (
        "forest string, sent_day date, scored bigint, predicted_positive bigint, errors bigint, "
        "success_rate double"
    )
    store.declare("forest monitor", {"daily_success": schema}, forests)
    metrics = {
        "scored": lit(True),
        "predicted_positive": col("prediction") == 1,
        "errors": col("prediction") != col("label"),
    }

    def update_metrics(commit: Commit, batch_df: DataFrame) -> None:
        new_predictions = commit.append(
            "predictions", deduplicate_messages(store, "predictions", batch_df)
        )
        metric_cols = (
            condition.cast("long").alias(name) for name, condition in metrics.items()
        )
        correct_count = col("scored") - col("errors")
        daily_metrics_df = (
            new_predictions.frame.select("forest", "sent_day", *metric_cols)
            .unionByName(store.read("daily_success").drop("success_rate"))
            .groupBy("forest", "sent_day")
            .agg(*(F.sum(name).alias(name) for name in metrics))
            .withColumn("success_rate", percentage(correct_count, col("scored")))
        )
        commit.write("daily_success", daily_metrics_df)

    message_cols = ["update_id", "row_id", "sent_day"]
    encoded_df = encode_usable_records(with_sent_day(feed_df), message_cols)
    process_available_batches(
        "forest_monitor",
        score_with_labels(encoded_df, forests, message_cols),
        store,
        update_metrics,
    )
    return store.read("daily_success")
