"""Streaming matches batch results despite small micro-batches, late data, duplicates and crashes."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.jobs.indexing import store_dictionaries
from kerbside.plans import dictionaries_sql, loading_sql, streams, streams_sql
from kerbside.plans.stored_models import load_stored_centers, load_stored_forests
from kerbside.schema import RECORD_FIELDS
from kerbside.sources.filesystem import Folder
from kerbside.sources.store import Store
from kerbside.sources.tables import read_table
from kerbside.streaming import feed, files, moving_centers
from kerbside.streaming.moving_centers import update_streaming_centers
from kerbside.streaming.runner import watch_feed, watch_files
from tests import brute_force, made_up
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows


@pytest.fixture
def rough_run(spark, tmp_path, monkeypatch):
    """Run a job on three files, one per micro-batch, crashing just after and just before a commit.

    The last file to arrive has by far the oldest modification time.
    """

    def run_with_failures(job, read_stream, input_files: list[Path]):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def process_available():
            return job(
                Store(spark, tmp_path / "store"),
                read_stream(spark, landing_dir, batch_bytes=1),
            )

        def run_until_crash(batch_id: int, after_commit: bool) -> None:
            original_create_json = Folder.create_json

            def failing_create_json(folder, name, manifest):
                metadata = manifest["notes"]
                should_fail = batch_id in (
                    metadata[key] for key in metadata if key.startswith("last_batch/")
                )
                if after_commit or not should_fail:
                    original_create_json(folder, name, manifest)
                if should_fail:
                    raise InterruptedError

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Folder, "create_json", failing_create_json)
                process_available()

        shutil.copy(input_files[0], landing_dir)
        run_until_crash(batch_id=0, after_commit=True)
        shutil.copy(input_files[1], landing_dir)
        run_until_crash(batch_id=1, after_commit=False)
        os.utime(shutil.copy(input_files[2], landing_dir), times=(10**9, 10**9))
        return process_available()

    return run_with_failures


@pytest.fixture
def feed_files(awkward) -> list[Path]:
    """Return feed files that each span all days, with duplicate and stale messages across files."""
    return sorted(Path(awkward, "stop_updates.parquet").iterdir())


@pytest.fixture
def export_files(tmp_path) -> tuple[str, list[Path]]:
    """Write three synthetic export files and a dataset containing the same lines."""
    lines = [
        made_up.export_line(made_up.make_record(color=color)) for color in "ABBCCC"
    ]
    lines_by_file = {
        1: [made_up.HEADER, lines[0], lines[0], "cut"],
        2: [made_up.HEADER.upper(), made_up.HEADER, *lines[1:], made_up.HEADER.upper()],
        3: [made_up.HEADER, *lines, ""],
    }
    for file_id, file_lines in lines_by_file.items():
        made_up.write_text(tmp_path / f"{file_id}.txt", file_lines)
    data_dir = made_up.write_tables(
        tmp_path, {"stop_lines": made_up.make_line_table(lines_by_file)}
    )
    return data_dir, sorted(tmp_path.glob("*.txt"))


def test_ingest(spark, tmp_path, rough_run, export_files):
    data_dir, input_files = export_files
    records = rough_run(files.ingest_arrivals, watch_files, input_files).select(
        *RECORD_FIELDS
    )
    expected_sql = f"SELECT * EXCLUDE (file_id) FROM ({loading_sql.EXPORT_RECORDS})"
    assert_matches_sql(records, data_dir, expected_sql)
    rejected = Store(spark, tmp_path / "store").read("rejected_lines")
    assert sorted(row.line_text for row in rejected.collect()) == ["", "cut"]
    line_ids = Store(spark, tmp_path / "store").read("records").select("line_id")
    assert line_ids.distinct().count() == records.count()


def test_dictionary_refresh(rough_run, export_files):
    data_dir, input_files = export_files
    result = rough_run(files.refresh_dictionaries, watch_files, input_files)
    assert_matches_sql(result, data_dir, dictionaries_sql.EXPORT_DICTIONARIES)


def test_dictionaries_are_reranked_after_each_run(spark, store, tmp_path):
    def ingest_colors(colors: str) -> list:
        lines = [
            made_up.export_line(made_up.make_record(color=color)) for color in colors
        ]
        made_up.write_text(
            tmp_path / "landing" / f"{colors}.txt", [made_up.HEADER, *lines]
        )
        result = files.refresh_dictionaries(
            store, watch_files(spark, tmp_path / "landing")
        )
        return result.where("field = 'color'").drop("field").orderBy("idx").collect()

    assert ingest_colors("AAB") == [("A", 0, 2), ("B", 1, 1)]
    assert ingest_colors("BBC") == [("B", 0, 3), ("A", 1, 2), ("C", 2, 1)]


def test_feature_upsert(spark, awkward, rough_run, feed_files):
    def job(store, stream):
        return feed.upsert_features(store, stream, read_table(spark, awkward, "stops"))

    result = rough_run(job, watch_feed, feed_files)
    assert_matches_sql(result, awkward, streams_sql.CURRENT_FEATURES)


def test_unseen_values(spark, awkward, rough_run, feed_files):
    def job(store, stream):
        dictionaries = store_dictionaries(store, read_table(spark, awkward, "stops"))
        return feed.monitor_unseen_values(store, stream, dictionaries)

    assert_matches_sql(
        rough_run(job, watch_feed, feed_files), awkward, streams_sql.UNSEEN_VALUES
    )


def test_daily_cluster_sizes(spark, awkward, rough_run, feed_files):
    def job(store, stream):
        return feed.count_daily_clusters(
            store, stream, load_stored_centers(spark, awkward)
        )

    result = rough_run(job, watch_feed, feed_files)
    assert_matches_sql(result, awkward, streams_sql.DAILY_CLUSTER_SIZES)


def test_forest_monitor(spark, awkward, tmp_path, rough_run, feed_files):
    def job(store, stream):
        return feed.monitor_forests(store, stream, load_stored_forests(spark, awkward))

    result = rough_run(job, watch_feed, feed_files)
    assert_matches_sql(result, awkward, streams_sql.DAILY_SUCCESS_RATES)
    predictions = (
        Store(spark, tmp_path / "store")
        .read("predictions")
        .select("update_id", "forest")
    )
    assert (
        predictions.count()
        == predictions.distinct().count()
        == sum(r.scored for r in result.collect())
    )


def test_center_updates_handle_out_of_order_days(spark, awkward, rough_run, feed_files):
    def job(store, stream):
        return update_streaming_centers(
            store, stream, load_stored_centers(spark, awkward)
        )

    result = rough_run(job, watch_feed, feed_files)
    assert_same_rows(result.collect(), brute_force.compute_daily_centers(awkward))


def test_center_updates_resume_between_days_and_within_a_day(
    spark, awkward, tmp_path, monkeypatch
):
    messages = sql_rows(awkward, "SELECT * FROM stop_updates ORDER BY sent_at")
    centers_per_call = []
    original_cluster_totals = moving_centers.cluster_totals

    def fail_on_second_day(points, centers):
        centers_per_call.append(centers)
        if len(centers_per_call) == 2:
            raise InterruptedError
        return original_cluster_totals(points, centers)

    def ingest_messages(name: str, batch: list[dict]):
        made_up.write_rows(
            tmp_path / "landing" / f"{name}.parquet", "stop_updates", batch
        )
        store = Store(spark, tmp_path / "store")
        stream = watch_feed(spark, tmp_path / "landing")
        return update_streaming_centers(
            store, stream, load_stored_centers(spark, awkward)
        )

    monkeypatch.setattr(moving_centers, "cluster_totals", fail_on_second_day)
    with pytest.raises(InterruptedError):
        ingest_messages("first", messages[:120])
    first_day_centers = Store(spark, tmp_path / "store").read("moving_centers")
    assert {
        row[0]: tuple(row[1]) for row in first_day_centers.collect()
    } == centers_per_call[1].positions
    ingest_messages("second", messages[120:190])
    result = ingest_messages("third", messages[190:] + messages[:20])
    assert centers_per_call[2] == centers_per_call[1] != centers_per_call[0]
    assert_same_rows(result.collect(), brute_force.compute_daily_centers(awkward))


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_center_updates_process_backlog_in_date_order(spark, data_dir, tmp_path):
    for _ in range(2):
        result = streams.stream_center_updates(spark, data_dir, tmp_path)
        assert_same_rows(result.collect(), brute_force.compute_daily_centers(data_dir))
