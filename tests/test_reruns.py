"""Tests that rerunning a query with the same output directory never returns stale results."""

from pathlib import Path

import pytest

from kerbside.errors import StoreConflictError
from kerbside.jobs import loading as loading_jobs
from kerbside.plans import clusters, dictionaries, features, loading, streams
from kerbside.sources.store import Store
from tests import made_up
from tests.compare import assert_matches_sql
from tests.test_results_match_sql import SQL_BY_QUERY


def build_export_file_rows(file_id: int, colors: str) -> list[dict]:
    lines = [made_up.export_line(made_up.make_record(color=color)) for color in colors]
    return made_up.make_line_table({file_id: [made_up.HEADER, *lines]})


def append_rows(data_dir: str, table: str, rows: list[dict]) -> None:
    table_dir = Path(data_dir, f"{table}.parquet")
    made_up.write_rows(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet", table, rows
    )


@pytest.fixture
def tables(tmp_path) -> str:
    rows_by_table = {
        "stops": [made_up.make_record(row_id=1)],
        "stop_lines": build_export_file_rows(1, "AAB"),
        "stop_updates": [
            made_up.make_message(1, 1, 0, year="1950"),
            made_up.make_message(2, 2, 0, make="X"),
        ],
        "given_centers": made_up.CENTERS,
        "forest_nodes": made_up.FOREST_NODES,
    }
    return made_up.write_tables(tmp_path / "tables", rows_by_table)


@pytest.mark.parametrize(
    "query", [streams.stream_ingest_files, streams.stream_dictionary_refresh]
)
def test_file_streams_ingest_new_files_exactly_once(
    spark, tables, tmp_path, monkeypatch, query
):
    def restore_and_interrupt(
        lines, folder, original_restore=loading_jobs.restore_files
    ):
        original_restore(lines, folder)
        raise InterruptedError

    query(spark, tables, tmp_path / "out")
    append_rows(tables, "stop_lines", build_export_file_rows(0, "BBC"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading_jobs, "restore_files", restore_and_interrupt)
        query(spark, tables, tmp_path / "out")
    assert_matches_sql(
        query(spark, tables, tmp_path / "out"), tables, SQL_BY_QUERY[query]
    )

    append_rows(
        tables, "stop_lines", [{"file_id": 1, "line_no": 99, "line_text": "late"}]
    )
    with pytest.raises(StoreConflictError, match="file 1 has changed"):
        query(spark, tables, tmp_path / "out")


@pytest.mark.parametrize(
    "query, table, rows",
    [
        (dictionaries.dictionary_fit, "stops", [made_up.make_record(row_id=2)]),
        (features.feature_vectors, "stops", [made_up.make_record(row_id=2)]),
        (loading.ingest_stop_files, "stop_lines", build_export_file_rows(2, "C")),
        (
            streams.stream_center_updates,
            "given_centers",
            [made_up.CENTERS[0] | {"cluster_id": 0}],
        ),
        (
            streams.stream_forest_monitor,
            "forest_nodes",
            [made_up.FOREST_NODES[0] | {"tree_no": 5}],
        ),
    ],
    ids=["dictionaries", "features", "files", "centers", "forests"],
)
def test_rerun_with_changed_input_or_model_raises_conflict(
    spark, tables, tmp_path, query, table, rows
):
    query(spark, tables, tmp_path / "out")
    append_rows(tables, table, rows)
    with pytest.raises(StoreConflictError):
        query(spark, tables, tmp_path / "out")


def test_extending_dictionaries_does_not_affect_other_queries(spark, tables, tmp_path):
    for query in (
        dictionaries.dictionary_extend,
        dictionaries.dictionary_fit,
        dictionaries.dictionary_apply,
        streams.stream_unseen_values,
    ):
        assert_matches_sql(
            query(spark, tables, tmp_path / "out"), tables, SQL_BY_QUERY[query]
        )


def test_cluster_assignment_refresh_is_idempotent(spark, tables, tmp_path):
    query = clusters.refresh_cluster_assignments
    for _ in range(2):
        assert_matches_sql(
            query(spark, tables, tmp_path / "out"), tables, SQL_BY_QUERY[query]
        )
    assert len(Store(spark, tmp_path / "out").segments("assignments_changes")) == 1
