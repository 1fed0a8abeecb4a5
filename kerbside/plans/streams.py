"""Streaming queries that process all available input and write the results to a store.

Rerunning a query with the same ``output`` resumes it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part

from kerbside.jobs.indexing import store_dictionaries
from kerbside.jobs.loading import restore_arrivals
from kerbside.plans.stored_models import load_stored_centers, load_stored_forests
from kerbside.schema import RECORD_FIELDS
from kerbside.sources.store import Store
from kerbside.sources.tables import table_path
from kerbside.sources.text_files import restored_file_id
from kerbside.streaming.feed import (
    count_daily_clusters,
    monitor_forests,
    upsert_features,
    monitor_unseen_values,
)
from kerbside.streaming.files import ingest_arrivals, refresh_dictionaries
from kerbside.streaming.moving_centers import update_streaming_centers
from kerbside.streaming.runner import watch_feed, watch_files


def _read_export_stream(store: Store) -> DataFrame:
    """Stream the archived files, excluding any partially restored by an interrupted run."""
    completed_dirs = restore_arrivals(store)
    arrival_dir = split_part("source_file", lit("/"), lit(-4))
    return watch_files(store.spark, store.path("arrivals")).where(
        arrival_dir.isin(completed_dirs)
    )


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_feed(spark, table_path(data_dir, "stop_updates"))


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming export files, appending each record once and quarantining malformed lines."""
    store = Store(spark, output, data_dir)
    records = ingest_arrivals(store, _read_export_stream(store))
    return records.select(restored_file_id(), *RECORD_FIELDS)


def stream_dictionary_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the seven frequency dictionaries as export files arrive."""
    store = Store(spark, output, data_dir)
    return refresh_dictionaries(store, _read_export_stream(store))


def stream_feature_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the stored records' feature vectors from the update stream."""
    store = Store(spark, output, data_dir)
    return upsert_features(
        store, _read_update_stream(spark, data_dir), store.read_source("stops")
    )


def stream_unseen_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor updates for values not in the stored dictionaries, which would break indexing."""
    store = Store(spark, output, data_dir)
    dictionaries = store_dictionaries(store, store.read_source("stops"))
    return monitor_unseen_values(
        store, _read_update_stream(spark, data_dir), dictionaries
    )


def stream_daily_cluster_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count streamed records by stop date and stored cluster, using the latest version of each."""
    centers = load_stored_centers(spark, data_dir)
    return count_daily_clusters(
        Store(spark, output, data_dir), _read_update_stream(spark, data_dir), centers
    )


def stream_forest_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the update stream with the stored forests and track accuracy by ``sent_at`` date."""
    forests = load_stored_forests(spark, data_dir)
    return monitor_forests(
        Store(spark, output, data_dir), _read_update_stream(spark, data_dir), forests
    )


def stream_center_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored centers from the stream, one ``sent_at`` date at a time."""
    centers = load_stored_centers(spark, data_dir)
    return update_streaming_centers(
        Store(spark, output, data_dir), _read_update_stream(spark, data_dir), centers
    )
