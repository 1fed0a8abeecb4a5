"""Incremental daily updates of cluster centers from the feed, without refitting on past records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from kerbside.operators.centers import Centers, Totals
from kerbside.operators.encode import encode_usable_records
from kerbside.operators.features import count_distinct_rows
from kerbside.operators.lloyd import cluster_totals, iter_cluster_summaries
from kerbside.operators.versions import deduplicate_messages, with_sent_day
from kerbside.sources.sizing import Measured
from kerbside.sources.store import Commit, Store
from kerbside.sources.tables import create_local_dataframe
from kerbside.streaming.runner import process_available_batches


@dataclass
class _Progress:
    """Running totals per cluster, and a snapshot of the centers at the start of ``day``."""

    day: str
    frozen: Centers
    totals: dict[int, Totals]

    @classmethod
    def load(cls, store: Store, start: Centers) -> "_Progress":
        day, positions, totals = store.note("moving_centers", ("", start.positions, []))
        snapshot = Centers(start.features, dict(positions))
        return cls(
            day, snapshot, {cluster_id: Totals(*total) for cluster_id, total in totals}
        )

    def save(self, commit: Commit) -> None:
        positions = list(self.frozen.positions.items())
        totals = list(self.totals.items())
        commit.note("moving_centers", (self.day, positions, totals))
        rows = (
            summary[:3]
            for summary in iter_cluster_summaries(self.centers(), self.totals)
        )
        schema = "cluster_id bigint, center array<double>, row_count bigint"
        commit.write(
            "moving_centers",
            create_local_dataframe(commit.store.spark, rows, schema).coalesce(1),
        )

    def centers(self) -> Centers:
        return self.frozen.moved_to_means(self.totals)

    def add(self, day: str, points: Measured) -> None:
        if day > self.day:
            self.day, self.frozen = day, self.centers()
        for cluster_id, total in cluster_totals(points, self.frozen).items():
            previous_total = self.totals.get(cluster_id)
            self.totals[cluster_id] = (
                previous_total.plus(total) if previous_total else total
            )


def _process_pending_days(store: Store, progress: _Progress) -> None:
    """Process ``waiting_points`` in date order, committing after each day."""
    if not store.segments("waiting_points"):
        return
    pending_points = store.measured("waiting_points")
    sent_day = col("sent_day")
    for day in sorted(pending_points.frame.agg(collect_set(sent_day)).first()[0]):
        if day.isoformat() > store.note("assigned_through", ""):
            progress.add(day.isoformat(), pending_points.where(sent_day == day))
            with store.commit() as commit:
                progress.save(commit)
                commit.note("assigned_through", day.isoformat())
    with store.commit() as commit:
        commit.clear("waiting_points")
        commit.note("assigned_through", "")


def update_streaming_centers(
    store: Store, feed_df: DataFrame, start: Centers
) -> DataFrame:
    """Update the centers for each day of the feed, writing ``moving_centers`` after every day.

    Messages are assigned to the nearest center as of the start of their day, even if the day spans
    multiple runs. Each center is then updated to the mean of all points ever assigned to it.

    Files arrive out of order, so batches only enqueue their points, and days are processed in order
    once the stream is drained. If a previous run has already started a later day, a late-arriving
    message counts toward that day, because assignments are never recomputed.
    """

    def enqueue_points(commit: Commit, batch_df: DataFrame) -> None:
        new_messages = commit.append(
            "queued_updates", deduplicate_messages(store, "queued_updates", batch_df)
        )
        points_df = count_distinct_rows(
            new_messages.frame, ["sent_day", *start.features]
        )
        commit.append("waiting_points", points_df.sortWithinPartitions("sent_day"))

    progress = _Progress.load(store, start)
    store.once("moving centers", progress.save, start)
    if store.note("assigned_through"):
        # A previous run was interrupted between days. Drain its queue before adding new points.
        _process_pending_days(store, progress)
    encoded_df = encode_usable_records(
        with_sent_day(feed_df), ["update_id", "sent_day"]
    )
    process_available_batches(
        "centers",
        encoded_df.select("update_id", "sent_day", *start.features),
        store,
        enqueue_points,
    )
    _process_pending_days(store, progress)
    return store.read("moving_centers")
