"""Upserts produce the same table regardless of update order, batching or duplicate delivery."""

import pytest

from kerbside.jobs.clustering import current_assignments, refresh_assignments
from kerbside.jobs.loading import merge_updates
from kerbside.plans.clusters_sql import cluster_assignment_sql
from kerbside.plans.loading_sql import CURRENT_VERSION_CTES, MERGED_RECORDS
from kerbside.plans.stored_models import load_stored_centers
from kerbside.sources.store import Store
from kerbside.sources.tables import read_table
from tests import made_up
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("compacted", [False, True])
def test_upsert_handles_out_of_order_and_overlapping_batches(
    spark, awkward, tmp_path, compacted
):
    records, updates = (
        read_table(spark, awkward, name) for name in ("stops", "stop_updates")
    )
    for minutes in ("2, 3", "1, 2", "0, 3"):
        batch = updates.where(f"minute(changed_at) IN ({minutes})")
        table = merge_updates(Store(spark, tmp_path), records, batch)
        if compacted:
            table.compact()
    assert_matches_sql(table.current().drop("changed_at"), awkward, MERGED_RECORDS)


def test_upsert_does_not_rewrite_base_table(spark, awkward, store):
    records, updates = (
        read_table(spark, awkward, name) for name in ("stops", "stop_updates")
    )
    merge_updates(store, records, updates.where("row_id = 17"))
    original_segments = store.segments("merged_records")
    merge_updates(store, records, updates)
    assert store.segments("merged_records") == original_segments
    assert store.segments("merged_records_changes")[0].rows == 1


def test_refreshed_assignments_match_full_recompute(spark, awkward, store):
    records, updates = (
        read_table(spark, awkward, name) for name in ("stops", "stop_updates")
    )
    refresh_assignments(store, records, updates, load_stored_centers(spark, awkward))
    recompute_sql = (
        f"SELECT row_id, cluster_id FROM ({cluster_assignment_sql('current_records')})"
    )
    assert_matches_sql(
        current_assignments(store),
        awkward,
        f"WITH {CURRENT_VERSION_CTES} {recompute_sql}",
    )


def test_stale_valid_update_does_not_restore_removed_assignment(spark, store, tmp_path):
    tables = {
        "stops": [made_up.make_record(row_id=1)],
        "stop_updates": [
            made_up.make_message(1, 1, 9, year="20O4"),
            made_up.make_message(2, 1, 5),
        ],
        "given_centers": made_up.CENTERS,
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    records, updates = (
        read_table(spark, data_dir, name) for name in ("stops", "stop_updates")
    )
    centers = load_stored_centers(spark, data_dir)
    reports = [
        refresh_assignments(
            store, records, updates.where(f"update_id = {n}"), centers
        ).first()
        for n in (1, 2)
    ]
    assert [(row.update_id, row.outcome) for row in reports] == [
        (1, "removed"),
        (1, "skipped"),
    ]
    assert current_assignments(store).isEmpty()
