"""Store commits are atomic, and interrupted jobs resume where they left off."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, when

from kerbside.errors import (
    KerbsideError,
    ReconciliationError,
    StoreConflictError,
    ModelTooLargeError,
)
from kerbside.jobs import clustering
from kerbside.plans import dictionaries
from kerbside.plans.loading import full_analysis_run
from kerbside.plans.loading_sql import OUTPUT_COUNTS
from kerbside.sources import store as store_module
from kerbside.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from kerbside.sources.store import Store
from kerbside.sources.tables import collect_model
from tests.compare import assert_matches_sql


def ids(store: Store, table: str) -> list[int]:
    reopened = Store(store.spark, store.folder)
    return sorted(row.id for row in reopened.read(table).collect())


def test_failed_commit_leaves_store_unchanged(spark, store):
    store.write("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.write("numbers", spark.range(5))
        commit.append("more", spark.range(5))
        raise InterruptedError
    assert ids(store, "numbers") == [0, 1]
    assert Store(spark, store.folder).tables == ["numbers"]


def test_write_preserves_existing_files(spark, store):
    existing_file = Path(store.folder, "numbers", "keepsake.txt")
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("mine")
    original_df = store.write("numbers", spark.range(2)).frame
    store.write("numbers", spark.range(3))
    assert (existing_file.read_text(), original_df.count(), ids(store, "numbers")) == (
        "mine",
        2,
        [0, 1, 2],
    )


def test_rows_are_routed_to_their_tables(spark, store):
    df = spark.range(5).withColumn("text", lit("abc"))
    route = when(col("id") < 2, "low").otherwise("high")
    with store.commit() as commit:
        commit.append_routed(
            df, route, {"low": ["id"], "high": ["id", "text"], "none": ["id"]}
        )
    assert [ids(store, table) for table in ("low", "high", "none")] == [
        [0, 1],
        [2, 3, 4],
        [],
    ]
    assert store.read("low").columns == ["id"]
    assert (store.measured("high").rows, store.measured("high").size) == (
        3,
        3 * (24 + 3),
    )


def test_small_segments_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_SMALL_SEGMENTS", 2)
    for number in range(4):
        with store.commit() as commit:
            commit.append("numbers", spark.range(number, number + 1))
    assert [segment.rows for segment in store.segments("numbers")] == [3, 1]
    assert ids(store, "numbers") == [0, 1, 2, 3]


def test_concurrent_writer_raises_conflict(spark, store):
    stale_store = Store(spark, store.folder)
    store.write("numbers", spark.range(1))
    with pytest.raises(StoreConflictError):
        stale_store.write("numbers", spark.range(2))
    assert ids(store, "numbers") == [0]


def test_stage_runs_once_and_rejects_changed_arguments(spark, store):
    runs = []
    store.once("stage", runs.append, "input a")
    Store(spark, store.folder).once("stage", runs.append, "input a")
    assert len(runs) == 1
    with pytest.raises(StoreConflictError):
        store.once("stage", runs.append, "input b")


def test_store_rejects_different_source(spark, tmp_path):
    Store(spark, tmp_path, source="tables/a").write("numbers", spark.range(1))
    assert Store(spark, tmp_path, source="tables/a/").tables == ["numbers"]
    with pytest.raises(StoreConflictError):
        Store(spark, tmp_path, source="tables/b")


def test_stored_dictionaries_are_reused_only_for_same_input(spark, awkward, tmp_path):
    dictionaries.dictionary_fit(spark, awkward, tmp_path)
    fitted_segments = Store(spark, tmp_path).segments("dictionaries")
    dictionaries.dictionary_apply(spark, awkward, tmp_path)
    assert Store(spark, tmp_path).segments("dictionaries") == fitted_segments
    with pytest.raises(StoreConflictError):
        dictionaries.index_stop_files(spark, awkward, tmp_path)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (file,) = materialize(spark.range(3, numPartitions=1)).frame.inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_completed_stage_deletes_scratch_tables(spark, store):
    files = []
    store.once(
        "stage", lambda _: files.extend(materialize(spark.range(3)).frame.inputFiles())
    )
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )


def test_non_local_master_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(KerbsideError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_oversized_model_raises_instead_of_truncating(spark):
    assert len(collect_model(spark.range(3), 3, "nodes")) == 3
    with pytest.raises(ModelTooLargeError):
        collect_model(spark.range(4), 3, "nodes")


def test_interrupted_analysis_resumes_and_rerun_detects_missing_rows(
    spark, awkward, tmp_path, monkeypatch
):
    def fail_mid_commit(store, codes, *_):
        with store.commit() as commit:
            commit.write("cluster_report", codes.limit(1))
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(clustering, "store_report", fail_mid_commit)
        full_analysis_run(spark, awkward, tmp_path)
    partial_store = Store(spark, tmp_path)
    assert (
        "centers" in partial_store.tables
        and "cluster_report" not in partial_store.tables
    )

    assert_matches_sql(
        full_analysis_run(spark, awkward, tmp_path), awkward, OUTPUT_COUNTS
    )
    final_store = Store(spark, tmp_path)
    assert all(
        final_store.segments(table) == partial_store.segments(table)
        for table in partial_store.tables
    )
    for model in ("cluster_model", "injury_forest", "gender_forest"):
        assert Path(final_store.attachment(model)).is_dir()

    final_store.write("rejected_lines", final_store.read("rejected_lines").limit(1))
    with pytest.raises(ReconciliationError):
        full_analysis_run(spark, awkward, tmp_path)
