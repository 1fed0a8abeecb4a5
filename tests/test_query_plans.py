"""Tests for scans, shuffles and broadcasts in physical query plans."""

import re

import pytest

from kerbside.jobs.loading import merge_updates
from kerbside.operators import ingest
from kerbside.operators.ingest import get_accepted_records, mark_table_headers
from kerbside.plans import clusters, dictionaries, encoding, features, forests, loading
from kerbside.presets import BASE16, DICTIONARY_FIELDS
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        encoding.out_of_state_flags,
        features.labeled_examples,
        clusters.nearest_center,
        forests.forest_vote_scores,
    ],
)
def test_encoding_and_scoring_use_single_scan_without_python_udfs(
    spark, sample, plan_of, query
):
    operators = extract_operators(plan_of(query(spark, sample)))
    assert operators.count("Scan") == 1
    assert set(operators) <= {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}


@pytest.mark.parametrize(
    "query, columns",
    [
        (encoding.year_repair_audit, {"year"}),
        (dictionaries.approx_dictionary_sizes, {*DICTIONARY_FIELDS}),
        (dictionaries.approx_frequent_values, {*DICTIONARY_FIELDS}),
        (features.feature_statistics, {*BASE16}),
        (clusters.cluster_sizes, {*BASE16}),
        (clusters.cluster_outliers, {"row_id", *BASE16}),
        (clusters.cluster_top_vehicles, {"make", "model", *BASE16}),
        (forests.forest_feature_importance, {"personal_injury", *BASE16}),
    ],
)
def test_summaries_use_single_scan_with_column_pruning(
    spark, sample, plan_of, query, columns
):
    plan = plan_of(query(spark, sample))
    (schema,) = re.findall(r"^ReadSchema: struct<(.*)>", plan, re.MULTILINE)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan)
    )


def test_window_group_limit_precedes_each_shuffle(spark, sample, plan_of):
    operators = extract_operators(plan_of(clusters.cluster_preview(spark, sample)))
    pre_shuffle_operators = [
        op for op, next_op in zip(operators, operators[1:]) if next_op == "Exchange"
    ]
    assert pre_shuffle_operators == ["WindowGroupLimit"] * 2


@pytest.mark.usefixtures("plain_shuffles")
def test_lines_are_split_once_and_not_shuffled(spark, sample, plan_of):
    plan = plan_of(
        get_accepted_records(
            mark_table_headers(read_table(spark, sample, "stop_lines"))
        )
    )
    assert plan.count("split(") == 1
    assert "Exchange" not in extract_operators(plan)


@pytest.mark.usefixtures("plain_shuffles")
def test_small_dictionaries_are_broadcast_without_a_shuffle(spark, sample, plan_of):
    operators = extract_operators(
        plan_of(dictionaries.dictionary_invert(spark, sample))
    )
    assert (operators.count("BroadcastHashJoin"), operators.count("Exchange")) == (7, 0)


@pytest.mark.usefixtures("plain_shuffles")
def test_only_dictionary_above_broadcast_limit_is_shuffled(
    spark, sample, plan_of, configure
):
    configure("spark.kerbside.broadcastBytes", 30_000)
    operators = extract_operators(
        plan_of(dictionaries.dictionary_invert(spark, sample))
    )
    assert operators.count("SortMergeJoin") == 1


@pytest.mark.usefixtures("plain_shuffles")
def test_reading_a_merged_table_shuffles_only_changed_records(spark, sample, plan_of):
    operators = extract_operators(plan_of(loading.merge_stop_updates(spark, sample)))
    assert (operators.count("Exchange"), operators.count("SortMergeJoin")) == (1, 0)


@pytest.mark.usefixtures("plain_shuffles", "tight_limits")
def test_batches_too_large_to_broadcast_do_not_shuffle_bucketed_tables(
    spark, sample, store, plan_of
):
    records_df, updates_df = (
        read_table(spark, sample, name) for name in ("stops", "stop_updates")
    )
    for batch_index in range(2):
        table = merge_updates(
            store, records_df, updates_df.where(f"update_id % 3 = {batch_index}")
        )
    incoming_batch = materialize(updates_df.select(table.current().columns))
    for df in (table.current(), table.changes_from(incoming_batch)):
        plan = plan_of(df)
        scan_ids = re.findall(
            r"^\((\d+)\) Scan(?:.+\n)+?Bucketed: true", plan, re.MULTILINE
        )
        assert len(scan_ids) == 2
        for scan_id in scan_ids:
            operators = extract_operators(plan[plan.index(f"\n({scan_id}) Scan") :])
            assert "Exchange" not in operators[: operators.index("Sort")]


def test_header_detection_uses_predicate_pushdown_without_sort(
    spark, sample, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        ingest, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    mark_table_headers(read_table(spark, sample, "stop_lines"))
    (plan,) = plans
    assert "LessThanOrEqual(line_no,1)" in plan and "Sort" not in plan
