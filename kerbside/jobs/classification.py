"""Train random forests, evaluate them on a test set, and score new records."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit

from kerbside.functions.labels import class_name, binary_label, percentage
from kerbside.functions.parsing import EXPORT, Layout
from kerbside.functions.trees import prediction
from kerbside.functions.vectors import vector
from kerbside.jobs.encoding import encode_loaded, split_features
from kerbside.jobs.loading import load_files
from kerbside.jobs.reporting import report
from kerbside.operators.encode import encode_with_usable_flag, encode_usable_records
from kerbside.operators.features import get_required_columns
from kerbside.operators.forest_training import (
    ForestSettings,
    materialize_weighted_examples,
    load_forest,
    train_and_save,
    train_forest,
)
from kerbside.operators.lookup import join_small_to_large
from kerbside.operators.versions import VERSION_COLUMNS, get_latest_versions
from kerbside.presets import ClassificationTask
from kerbside.sources.scratch import materialize
from kerbside.sources.store import Commit, Store
from kerbside.sources.tables import create_local_dataframe

_RATE_SCHEMA = "task string, tested bigint, errors bigint, success_rate double"


def classify_loaded(
    store: Store,
    task: ClassificationTask,
    settings: ForestSettings = ForestSettings(),
    shared: DataFrame | None = None,
) -> None:
    """Train and evaluate a forest on a train/test split of the stored ``features``.

    This stage saves ``<task>_forest`` and writes ``<task>_predictions`` and ``<task>_success_rate``.
    Pass the output of ``materialize_weighted_examples`` as ``shared`` to reuse it across tasks
    instead of rereading the training set.
    """

    def train_and_evaluate(commit: Commit) -> None:
        train_df, test_df = split_features(store, settings.seed)
        examples_df = (
            materialize_weighted_examples(train_df, [task])
            if shared is None
            else shared
        )
        # Bootstrap sampling hashes the columns in order, so column order affects the model.
        examples_df = examples_df.select(
            *dict.fromkeys([*get_required_columns([task]), *examples_df.columns])
        )
        forest = train_forest(
            examples_df, task, settings, commit.attach(f"{task.name}_forest")
        )
        predictions_df = test_df.select(
            "line_id",
            vector(task.features).alias("features"),
            class_name(task, binary_label(task)).alias("label"),
            class_name(task, prediction(forest)).alias("prediction"),
        )
        test_count = count("prediction")
        correct_count = count_if(col("prediction") == col("label"))
        observation = Observation()
        observed_df = predictions_df.observe(
            observation,
            test_count.alias("tested"),
            (test_count - correct_count).alias("errors"),
            percentage(correct_count, test_count).alias("success_rate"),
        )
        commit.write(f"{task.name}_predictions", observed_df)
        accuracy_df = create_local_dataframe(
            store.spark, [(task.name, *observation.get.values())], _RATE_SCHEMA
        )
        commit.write(f"{task.name}_success_rate", accuracy_df)

    store.once(f"classify {task.name}", train_and_evaluate, task, settings)
    report("held-out test", store.read(f"{task.name}_success_rate"))


def classify_files(
    store: Store,
    input_path: str,
    task: ClassificationTask,
    layout: Layout = EXPORT,
    settings: ForestSettings = ForestSettings(),
    strict: bool = False,
) -> DataFrame:
    """Load the input files, train and save a forest, and return its test set accuracy."""
    load_files(store, input_path, layout, strict)
    encode_loaded(store)
    classify_loaded(store, task, settings)
    return store.read(f"{task.name}_success_rate")


def classified_records(
    store: Store, task: ClassificationTask, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return all examples from a completed classification run. Only test rows have predictions."""
    train_features_df, _ = split_features(store, settings.seed)
    train_df = train_features_df.select(
        vector(task.features).alias("features"),
        class_name(task, binary_label(task)).alias("label"),
        lit(False).alias("held_out"),
    )
    test_df = store.read(f"{task.name}_predictions").select(
        "features", "label", lit(True).alias("held_out"), "prediction"
    )
    accuracy = store.read(f"{task.name}_success_rate").first().success_rate
    return train_df.unionByName(test_df, allowMissingColumns=True).withColumn(
        "success_rate", lit(accuracy).cast("double")
    )


def save_forest(
    store: Store,
    records_df: DataFrame,
    task: ClassificationTask,
    settings: ForestSettings = ForestSettings(),
) -> None:
    """Run the stage that trains on all usable records and saves ``<task>_scoring_forest``."""

    def train(commit: Commit) -> None:
        examples_df = materialize_weighted_examples(
            encode_usable_records(records_df), [task]
        )
        train_and_save(
            examples_df, task, commit.attach(f"{task.name}_scoring_forest"), settings
        )

    store.once(f"train {task.name}", train, task, settings)


def score_new_records(
    store: Store, records_df: DataFrame, updates_df: DataFrame, task: ClassificationTask
) -> DataFrame:
    """Score updates with a new ``row_id`` using the saved forest, and write ``<task>_scores``."""
    forest = load_forest(store.spark, store.attachment(f"{task.name}_scoring_forest"))
    latest_df = get_latest_versions(
        encode_with_usable_flag(updates_df, VERSION_COLUMNS)
    ).where("usable")
    new_records_df = join_small_to_large(
        materialize(latest_df), records_df, ["row_id"], "left_anti"
    )
    scores_df = new_records_df.select(
        "row_id",
        "update_id",
        binary_label(task).alias("label"),
        prediction(forest).alias("prediction"),
    )
    return store.write(f"{task.name}_scores", scores_df).frame
