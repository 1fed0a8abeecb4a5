"""Queries that train classifiers for personal injury and for the recorded gender."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.sampling import held_out
from kerbside.jobs.classification import (
    classified_records,
    classify_files,
    save_forest,
    score_new_records,
)
from kerbside.jobs.loading import restore_archive
from kerbside.jobs.reporting import report
from kerbside.operators.decision_tree import grow_tree
from kerbside.operators.encode import encode_usable_records
from kerbside.operators.forest_evaluation import compute_confusion_counts
from kerbside.operators.forest_training import (
    materialize_weighted_examples,
    train_forests,
)
from kerbside.operators.forest_tuning import ForestSize, cross_validate
from kerbside.operators.forests import describe_forests, build_node_table
from kerbside.presets import (
    GENDER_TASK,
    HOLDOUT_FRACTION,
    INJURY_TASK,
    SEED,
    TASKS,
    ClassificationTask,
)
from kerbside.sources.store import Store
from kerbside.sources.tables import read_table


def _classify(store: Store, task: ClassificationTask, strict: bool) -> DataFrame:
    classify_files(store, restore_archive(store), task, strict=strict)
    return classified_records(store, task)


def classify_injury_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Train an injury forest on 70% of the export files' records, and test it on the rest."""
    return _classify(Store(spark, output, data_dir), INJURY_TASK, strict)


def classify_gender_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Train a gender forest on 70% of the export files' records, and test it on the rest."""
    return _classify(Store(spark, output, data_dir), GENDER_TASK, strict)


def forest_held_out_rates(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Train both forests on 70% of the stored records, and return holdout confusion counts."""
    is_holdout = held_out("row_id", HOLDOUT_FRACTION, seed)
    records = read_table(spark, data_dir, "stops")
    forests = train_forests(encode_usable_records(records.where(~is_holdout)), TASKS)
    return compute_confusion_counts(
        encode_usable_records(records.where(is_holdout)), forests
    )


def injury_decision_tree(
    spark: SparkSession, data_dir: str, max_depth: int = 4
) -> DataFrame:
    """Fit a shallow, deterministic decision tree for personal injury as a baseline for the forest."""
    encoded_df = encode_usable_records(read_table(spark, data_dir, "stops"))
    return grow_tree(
        materialize_weighted_examples(encoded_df, [INJURY_TASK]), INJURY_TASK, max_depth
    )


def forest_model_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train both forests on all records, and store them as a node table for the scoring jobs."""
    forests = train_forests(
        encode_usable_records(read_table(spark, data_dir, "stops")), TASKS
    )
    nodes_df = build_node_table(spark, forests.values())
    return Store(spark, output, data_dir).write("forest_nodes", nodes_df).frame


def forest_description_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both forests on all records, and return each tree's rules as human-readable text."""
    forests = train_forests(
        encode_usable_records(read_table(spark, data_dir, "stops")), TASKS
    )
    return describe_forests(spark, forests)


def injury_forest_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate injury forests over a grid of 3 or 15 trees and depths of 5 or 10.

    Returns every out-of-fold prediction, and stores each setting's accuracy in ``tuning_rates``.
    """
    encoded_df = encode_usable_records(read_table(spark, data_dir, "stops"), ["row_id"])
    param_grid = [
        ForestSize(num_trees, depth) for num_trees in (3, 15) for depth in (5, 10)
    ]
    cv_result = cross_validate(encoded_df, INJURY_TASK, param_grid, "row_id")
    Store(spark, output, data_dir).write("tuning_rates", cv_result.rates)
    report("cross-validation", cv_result.rates)
    return cv_result.predictions


def score_new_stops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save an injury forest trained on the stored records, and use it to score new records."""
    store = Store(spark, output, data_dir)
    records = store.read_source("stops")
    save_forest(store, records, INJURY_TASK)
    return score_new_records(
        store, records, read_table(spark, data_dir, "stop_updates"), INJURY_TASK
    )
