"""Test trained classifiers on held-out records and against brute-force implementations."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import Vectors

from kerbside.functions.sampling import held_out
from kerbside.functions.trees import Forest, Node, prediction
from kerbside.functions.vectors import vector
from kerbside.jobs.classification import classify_files
from kerbside.operators.encode import encode_usable_records
from kerbside.operators.forest_training import (
    ForestSettings,
    materialize_weighted_examples,
    train_forest,
    train_forests,
)
from kerbside.operators.forests import describe_forests, build_node_table, read_forests
from kerbside.plans import classifiers
from kerbside.plans.features import train_test_split
from kerbside.plans.loading_sql import CURRENT_VERSION_CTES, EXPORT_CTES
from kerbside.presets import GENDER_TASK, INJURY_TASK, TASKS
from kerbside.sources.store import Store
from kerbside.sources.tables import read_table
from tests import brute_force, made_up
from tests.brute_force import max_allowed_errors, to_matrix, load_usable_rows
from tests.compare import assert_same_rows

POSITIVE_TEXT = {INJURY_TASK: "Yes", GENDER_TASK: "F"}


def get_labels(rows: list[dict], task) -> np.ndarray:
    return np.array([row[task.target] == POSITIVE_TEXT[task] for row in rows])


def assert_count_near_expected(count: int, fraction: float, total: int) -> None:
    assert abs(count - fraction * total) <= 3 * math.sqrt(total)


@pytest.mark.parametrize(
    "query, task, classes",
    [
        (classifiers.classify_injury_files, INJURY_TASK, (0.0, 1.0)),
        (classifiers.classify_gender_files, GENDER_TASK, ("Male", "Female")),
    ],
    ids=["injury", "gender"],
)
def test_classifier_on_held_out_records(spark, larger_sample, query, task, classes):
    result = query(spark, larger_sample).collect()
    rows, features = load_usable_rows(
        larger_sample, task.features, "export_records", f"WITH {EXPORT_CTES}"
    )
    expected = zip(
        features.tolist(), (classes[int(label)] for label in get_labels(rows, task))
    )
    assert sorted((row.features, row.label) for row in result) == sorted(expected)

    test_rows = [row for row in result if row.held_out]
    assert_count_near_expected(len(test_rows), 0.3, len(result))
    assert all((row.prediction in classes) == row.held_out for row in result)
    errors = sum(row.prediction != row.label for row in test_rows)
    test_labels = [row.label == classes[1] for row in test_rows]
    assert errors <= max_allowed_errors(
        to_matrix(row.features for row in test_rows), test_labels
    )
    assert errors < min(sum(test_labels), len(test_labels) - sum(test_labels))
    (rate,) = {row.success_rate for row in result}
    assert rate == pytest.approx(100 - 100 * errors / len(test_rows))


def test_held_out_success_rates_beat_majority_baseline(spark, larger_sample):
    test_count = train_test_split(spark, larger_sample).where("held_out").count()
    result = (
        classifiers.forest_held_out_rates(spark, larger_sample)
        .orderBy("forest")
        .collect()
    )
    assert [row[:2] for row in result] == [
        ("gender", test_count),
        ("injury", test_count),
    ]
    assert all(row.success_rate > row.majority_rate for row in result)


def test_held_out_confusion_matrix_matches_trained_forests(spark, sample, monkeypatch):
    trained_forests = {}

    def train_forests_spy(*args):
        trained_forests.update(train_forests(*args))
        return trained_forests

    monkeypatch.setattr(classifiers, "train_forests", train_forests_spy)
    result = {
        row.forest: row
        for row in classifiers.forest_held_out_rates(spark, sample).collect()
    }
    held_out_by_id = dict(train_test_split(spark, sample).collect())
    for task in TASKS:
        rows, features = load_usable_rows(sample, task.features)
        nodes = build_node_table(spark, [trained_forests[task]]).collect()
        predicted = brute_force.forest_predictions(nodes, task.features, features)
        outcomes = zip(rows, get_labels(rows, task), predicted, strict=True)
        counts = Counter(
            (label, pred)
            for row, label, pred in outcomes
            if held_out_by_id[row["row_id"]]
        )
        assert result[task.name][2:6] == (
            counts[1, 1],
            counts[0, 1],
            counts[1, 0],
            counts[0, 0],
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_and_predict(name: str, flipped_years: set[int]) -> list:
        lines = [
            made_up.export_line(
                made_up.make_record(
                    year=str(year),
                    gender="MF"[(year % 3 == 0) ^ (year in flipped_years)],
                )
            )
            for year in range(1940, 2018)
        ]
        made_up.write_text(tmp_path / "stops.txt", [made_up.HEADER, *lines])
        store = Store(spark, tmp_path / name)
        classify_files(store, tmp_path / "stops.txt", GENDER_TASK)
        return store.read("gender_predictions").orderBy("line_id").collect()

    first = train_and_predict("first", flipped_years=set())
    second = train_and_predict(
        "second",
        {int(row.features[GENDER_TASK.features.index("year")]) for row in first},
    )
    assert first and all(a.label != b.label for a, b in zip(first, second, strict=True))
    assert [row.prediction for row in first] == [row.prediction for row in second]


def test_prediction_matches_majority_vote_of_saved_trees(spark, awkward, tmp_path):
    encoded_df = encode_usable_records(read_table(spark, awkward, "stops"))
    path = str(tmp_path / "model")
    forest = train_forest(
        materialize_weighted_examples(encoded_df, [GENDER_TASK]), GENDER_TASK, path=path
    )
    trees = [RandomForestClassificationModel.load(f"{path}/tree-{n}") for n in range(3)]
    for features, predicted in encoded_df.select(
        vector(GENDER_TASK.features), prediction(forest)
    ).collect():
        assert predicted == (
            sum(tree.predict(Vectors.dense(features)) for tree in trees) >= 2
        )
    assert read_forests(build_node_table(spark, [forest])) == [forest]


def test_exported_forests_are_well_formed_and_accurate(spark, sample):
    exported_nodes = classifiers.forest_model_export(spark, sample).collect()
    for task in TASKS:
        nodes = [node for node in exported_nodes if node.forest == task.name]
        internal_nodes = [node for node in nodes if node.feature is not None]
        children = [
            (node.tree_no, 2 * node.node_no + branch)
            for node in internal_nodes
            for branch in (0, 1)
        ]
        roots = [(0, 1), (1, 1), (2, 1)]
        assert sorted((node.tree_no, node.node_no) for node in nodes) == sorted(
            roots + children
        )
        assert all(node.node_no < 2**11 and node.vote in (0, 1) for node in nodes)
        rows, features = load_usable_rows(sample, task.features)
        labels = get_labels(rows, task)
        errors = (
            brute_force.forest_predictions(nodes, task.features, features) != labels
        ).sum()
        assert errors <= max_allowed_errors(features, labels)


def test_bootstrap_keeps_heavily_duplicated_examples_in_every_tree(spark, tmp_path):
    stops = [
        made_up.make_record(
            row_id=n, year=str(2000 + n % 6), personal_injury=["No", "Yes"][n % 2]
        )
        for n in range(600)
    ]
    data_dir = made_up.write_tables(tmp_path, {"stops": stops})
    encoded_df = encode_usable_records(read_table(spark, data_dir, "stops"))
    # All features are split candidates, so only bootstrap sampling could prevent an exact fit.
    forests = train_forests(
        encoded_df, [INJURY_TASK], ForestSettings(feature_subset="all")
    )
    nodes = build_node_table(spark, forests.values()).collect()
    rows, features = load_usable_rows(data_dir)
    for tree_no in range(3):
        tree = [node for node in nodes if node.tree_no == tree_no]
        predicted = brute_force.forest_predictions(tree, INJURY_TASK.features, features)
        assert (predicted == get_labels(rows, INJURY_TASK)).all()


def test_describe_forests_renders_rules_as_text(spark):
    right_subtree = Node(3, 1, "belts", 0.5, (Node(6, 0), Node(7, 1)))
    forest = Forest(
        "gender", {0: Node(1, 0, "year", 2004.5, (Node(2, 0), right_subtree))}
    )
    (row,) = describe_forests(spark, {GENDER_TASK: forest}).collect()
    assert (row.forest, row.tree_no, row.depth, row.node_count) == ("gender", 0, 2, 5)
    assert row.rules.splitlines() == [
        "if year <= 2004.5:",
        "  predict Male",
        "else (year > 2004.5):",
        "  if belts <= 0.5:",
        "    predict Male",
        "  else (belts > 0.5):",
        "    predict Female",
    ]


def test_both_trained_forests_are_described(spark, awkward):
    result = classifiers.forest_description_text(spark, awkward).collect()
    assert Counter(row.forest for row in result) == {"injury": 3, "gender": 3}
    assert all(row.rules.count("predict") == (row.node_count + 1) / 2 for row in result)


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_decision_tree_matches_exhaustive_search(spark, data_dir):
    rows, features = load_usable_rows(data_dir)
    expected = brute_force.fit_decision_tree(
        features, get_labels(rows, INJURY_TASK), depth=4
    )
    assert_same_rows(
        classifiers.injury_decision_tree(spark, data_dir).collect(), expected
    )


def test_cross_validation(spark, sample, tmp_path):
    result = classifiers.injury_forest_tuning(spark, sample, tmp_path).collect()
    rows, features = load_usable_rows(sample)
    labels = dict(zip((row["row_id"] for row in rows), get_labels(rows, INJURY_TASK)))
    param_grid = [(3, 5), (3, 10), (15, 5), (15, 10)]
    assert sorted(
        (row.row_id, row.tree_count, row.max_depth, row.label) for row in result
    ) == [
        (row_id, *params, labels[row_id])
        for row_id in sorted(labels)
        for params in param_grid
    ]
    fold_sizes = Counter(fold for _, fold in {(row.row_id, row.fold) for row in result})
    assert fold_sizes.total() == len(rows)
    for fold in range(3):
        assert_count_near_expected(fold_sizes[fold], 1 / 3, len(rows))

    errors = Counter((row[1], row[2]) for row in result if row.prediction != row.label)
    best_params = min(param_grid, key=lambda params: errors[params])
    assert {(row.tree_count, row.max_depth) for row in result if row.chosen} == {
        best_params
    }
    assert errors[best_params] <= max_allowed_errors(features, list(labels.values()))
    rates_df = (
        Store(spark, tmp_path).read("tuning_rates").orderBy("tree_count", "max_depth")
    )
    expected_rates = [100 - 100 * errors[params] / len(rows) for params in param_grid]
    assert [row.success_rate for row in rates_df.collect()] == pytest.approx(
        expected_rates
    )


@pytest.mark.parametrize("data_dir", ["larger_sample", "awkward"], indirect=True)
def test_new_records_are_scored_with_saved_forest(spark, data_dir):
    result = {
        row.row_id: row
        for row in classifiers.score_new_stops(spark, data_dir).collect()
    }
    new_records_sql = "(SELECT * FROM latest_updates ANTI JOIN stops USING (row_id))"
    rows, features = load_usable_rows(
        data_dir, table=new_records_sql, ctes=f"WITH {CURRENT_VERSION_CTES}"
    )
    labels = get_labels(rows, INJURY_TASK)
    expected = [
        (row["row_id"], row["update_id"], label) for row, label in zip(rows, labels)
    ]
    assert sorted(row[:3] for row in result.values()) == sorted(expected)
    errors = sum(row.prediction != row.label for row in result.values())
    assert errors <= max_allowed_errors(features, labels)


def test_predictions_are_null_without_training_examples(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, {"stop_updates": [made_up.make_message(5, 9, changed=0)]}
    )
    assert classifiers.score_new_stops(spark, data_dir).collect() == [(9, 5, 0.0, None)]


@pytest.mark.parametrize(
    "query",
    [
        classifiers.classify_gender_files,
        classifiers.forest_model_export,
        classifiers.injury_decision_tree,
        classifiers.injury_forest_tuning,
        train_test_split,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_split_is_complete_and_proportional_across_subgroups(spark, larger_sample):
    result = train_test_split(spark, larger_sample).collect()
    rows = sorted(load_usable_rows(larger_sample)[0], key=lambda row: row["row_id"])
    assert sorted(row.row_id for row in result) == [row["row_id"] for row in rows]
    held_out_by_id = dict(result)
    injured = [row for row in rows if row["personal_injury"] == "Yes"]
    female = [row for row in rows if row["gender"] == "F"]
    for group in (rows, injured, female, rows[: len(rows) // 2]):
        assert_count_near_expected(
            sum(held_out_by_id[row["row_id"]] for row in group), 0.3, len(group)
        )


def test_split_depends_on_seed_and_not_on_partitioning(spark):
    def get_held_out_ids(num_partitions: int, seed: int) -> set[int]:
        test_df = spark.range(1000, numPartitions=num_partitions).where(
            held_out("id", 0.3, seed)
        )
        return {row.id for row in test_df.collect()}

    assert (
        get_held_out_ids(1, seed=1)
        == get_held_out_ids(7, seed=1)
        != get_held_out_ids(7, seed=2)
    )
