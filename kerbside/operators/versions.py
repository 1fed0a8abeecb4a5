"""Versioned records, updated by messages that may arrive late or more than once.

Records are keyed by ``row_id`` and messages by ``update_id``. A record's current version is the
one with the latest ``changed_at``, with ties broken by the highest ``update_id``.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, max_by, struct, when

from kerbside.limits import ROWS_PER_TASK
from kerbside.sources.buckets import BucketSpec
from kerbside.sources.sizing import WORD_BYTES, Measured
from kerbside.sources.store import Commit, Store

VERSION_COLUMNS = ("row_id", "changed_at", "update_id")

# A bucketed table is compacted only once its change log reaches this fraction of its row count.
_COMPACTION_RATIO = 0.25


def _version_key() -> Column:
    return struct("changed_at", "update_id")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record, using partial aggregation before the shuffle."""
    payload = struct(*(name for name in versions.columns if name != "row_id"))
    latest = max_by(payload, _version_key()).alias("latest")
    return versions.groupBy("row_id").agg(latest).select("row_id", "latest.*")


def with_initial_version(records: DataFrame) -> DataFrame:
    """Add null version columns to initial records, so that any update supersedes them."""
    return records.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("long"),
        }
    )


def _select_record_keys(versions: Measured) -> Measured:
    return Measured(
        versions.frame.select("row_id"), versions.rows, versions.rows * 2 * WORD_BYTES
    )


class VersionedTable:
    """A merge-on-read table with one current row per ``row_id``, maintained by upserts.

    An upsert only appends to a change log, so its cost scales with the batch size rather than
    the table size. Versions are resolved at read time, so out-of-order and duplicate batches
    don't affect the result.

    While the changed keys fit the broadcast limit, the base table is never shuffled. Once they
    exceed it, the table and all later changes are bucketed by ``row_id``, which again avoids
    shuffling stored data.
    """

    def __init__(self, store: Store, name: str):
        self._store = store
        self._base = name
        self._changes = f"{name}_changes"

    def create(self, initial_df: DataFrame, *run_args: object) -> None:
        """Write the initial rows, one per record, unless a run with these ``run_args`` already did."""
        name = self._base
        self._store.once(name, lambda commit: commit.write(name, initial_df), *run_args)

    def upsert(self, commit: Commit, versions: DataFrame) -> Measured:
        """Append the batch's latest version of each record to the change log and return those rows."""
        return commit.append(
            self._changes, get_latest_versions(versions), self._buckets()
        )

    def current(self) -> DataFrame:
        """Return the current version of every record. Unchanged rows skip version comparison."""
        (base_df,) = self._store.read_for_join(self._base)
        if not self._store.segments(self._changes):
            return base_df
        changes = self._store.measured(self._changes)
        changed_keys = _select_record_keys(changes).for_join()
        conflicting_df = base_df.where(col("update_id").isNotNull()).join(
            changed_keys, "row_id", "left_semi"
        )
        latest_df = get_latest_versions(changes.frame.unionByName(conflicting_df))
        return base_df.join(changed_keys, "row_id", "left_anti").unionByName(latest_df)

    def changes_from(self, batch: Measured) -> DataFrame:
        """Return ``(row_id, before, after)`` for each record in an uncommitted batch.

        ``before`` is null for a new record, and equals ``after`` if the incoming version is stale.
        """
        history_dfs = self._store.read_for_join(self._base)
        if self._store.segments(self._changes):
            history_dfs += self._store.read_for_join(self._changes)
        batch_keys = _select_record_keys(batch).for_join()
        matched_dfs = (df.join(batch_keys, "row_id", "left_semi") for df in history_dfs)
        existing_df = reduce(DataFrame.unionByName, matched_dfs)
        versions = existing_df.withColumn("stored", lit(True)).unionByName(
            batch.frame, allowMissingColumns=True
        )
        payload = struct(*existing_df.columns)
        return versions.groupBy("row_id").agg(
            max_by(payload, when(col("stored"), _version_key())).alias("before"),
            max_by(payload, _version_key()).alias("after"),
        )

    def compact(self) -> None:
        """Merge the change log into the base table and bucket it, so reads become a plain scan."""
        spark = self._store.spark
        total_rows = (
            self._store.measured(self._base).rows
            + self._store.measured(self._changes).rows
        )
        # Round up to a power of two so the bucket count is stable until the table doubles.
        target_buckets = 2 ** math.ceil(
            math.log2(1 + total_rows / ROWS_PER_TASK.get(spark))
        )
        num_buckets = min(
            max(target_buckets, 2),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        with self._store.commit() as commit:
            commit.write(self._base, self.current(), BucketSpec("row_id", num_buckets))
            commit.clear(self._changes)

    def compact_if_due(self) -> None:
        """Compact if the changed keys exceed the broadcast limit.

        If the table is already bucketed, the change log must also reach ``_COMPACTION_RATIO``.
        """
        if not self._store.segments(self._changes):
            return
        changed_keys = _select_record_keys(self._store.measured(self._changes))
        ratio_reached = (
            changed_keys.rows
            >= _COMPACTION_RATIO * self._store.measured(self._base).rows
        )
        if not changed_keys.fits_broadcast and (ratio_reached or not self._buckets()):
            self.compact()

    def _buckets(self) -> BucketSpec | None:
        return next(
            (segment.buckets for segment in self._store.segments(self._base)), None
        )


def compute_batch_digest(messages: DataFrame) -> str:
    """Return a digest of the batch's update IDs, independent of message order and duplicates."""
    digest_sql = "concat(count(*), '-', hex(coalesce(bit_xor(xxhash64(update_id)), 0)))"
    return messages.select("update_id").distinct().selectExpr(digest_sql).first()[0]


def deduplicate_messages(
    store: Store, received_table: str, messages: DataFrame
) -> DataFrame:
    """Return the distinct messages whose ``update_id`` is not yet in ``received_table``.

    Both inputs have a ``sent_day`` column. A resent message keeps its original day, so only the
    days in this batch are read from the stored table, regardless of how much history it holds.
    """
    messages = messages.distinct()
    if not store.segments(received_table):
        return messages
    sent_day = col("sent_day")
    batch_days = messages.agg(collect_set(sent_day)).first()[0]
    seen_ids = (
        store.read(received_table).where(sent_day.isin(batch_days)).select("update_id")
    )
    return messages.join(seen_ids, "update_id", "left_anti")


def with_sent_day(messages: DataFrame) -> DataFrame:
    """Add ``sent_day``, the calendar date on which a message was first sent."""
    return messages.withColumn("sent_day", col("sent_at").cast("date"))
