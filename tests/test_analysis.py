"""Test that the full analysis shares work across models, on synthetic, often malformed lines."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from kerbside.functions.sampling import held_out
from kerbside.jobs.classification import classify_loaded
from kerbside.jobs.clustering import report_loaded
from kerbside.jobs.encoding import encode_loaded, split_features
from kerbside.jobs.loading import load_files
from kerbside.operators.forest_training import load_forest
from kerbside.plans.loading import full_analysis_run
from kerbside.presets import HOLDOUT_FRACTION, SEED, TASKS
from kerbside.sources.store import Store
from tests.compare import assert_same_rows
from tests.made_up import HEADER, write_text


@pytest.fixture(scope="module")
def analysis(spark, awkward, tmp_path_factory) -> tuple[Store, Counter]:
    """Run the analysis twice; return its store and per-table counts of rows scanned by writes."""
    df_class, scanned_files = type(spark.range(0)), []

    def tracking_write(df: DataFrame, get_writer=df_class.write.fget):
        scanned_files.extend(df.inputFiles())
        return get_writer(df)

    output_dir = tmp_path_factory.mktemp("analysis")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(tracking_write))
        for _ in range(2):
            full_analysis_run(spark, awkward, output_dir)
    store = Store(spark, output_dir)
    rows_read = Counter()
    for table in store.tables:
        for file in store.read(table).inputFiles():
            rows_read[table] += (
                scanned_files.count(file) * pq.read_metadata(file).num_rows
            )
    return store, rows_read


def test_training_records_are_grouped_once_and_not_read_for_testing(analysis):
    store, rows_read = analysis
    grouping_scans, report_scans = 1, 1
    assert (
        rows_read["training"]
        == (grouping_scans + report_scans) * store.measured("training").rows
    )


def test_held_out_records_are_not_read_for_training(analysis):
    store, rows_read = analysis
    point_scans, report_scans = 1, 1
    assert (
        rows_read["held_out"]
        == (point_scans + report_scans + len(TASKS)) * store.measured("held_out").rows
    )


@pytest.mark.parametrize("task", [task.name for task in TASKS])
def test_success_rate_is_computed_without_rereading_predictions(analysis, task):
    store, rows_read = analysis
    is_correct = [
        row.prediction == row.label
        for row in store.read(f"{task}_predictions").collect()
    ]
    expected = (
        task,
        len(is_correct),
        is_correct.count(False),
        100 * sum(is_correct) / len(is_correct),
    )
    assert_same_rows(store.read(f"{task}_success_rate").collect(), [expected])
    assert rows_read[f"{task}_predictions"] == 0


def test_success_rates_are_null_without_records(store, tmp_path):
    write_text(tmp_path / "in.txt", [HEADER, "", HEADER])
    load_files(store, tmp_path / "in.txt")
    encode_loaded(store, split_seed=SEED)
    for task in TASKS:
        classify_loaded(store, task)
        assert store.read(f"{task.name}_success_rate").collect() == [
            (task.name, 0, 0, None)
        ]


@pytest.mark.parametrize("seed", [SEED, SEED + 1], ids=["stored seed", "other seed"])
def test_train_test_split_uses_requested_seed(analysis, seed):
    store, _ = analysis
    features_df = store.read("features")
    is_held_out = held_out("line_key", HOLDOUT_FRACTION, seed)
    for split_df, condition in zip(
        split_features(store, seed), (~is_held_out, is_held_out)
    ):
        assert_same_rows(split_df.collect(), features_df.where(condition).collect())


def test_shared_and_standalone_models_match_on_dirty_and_duplicate_lines(
    spark, analysis
):
    (shared_store, _), standalone_store = analysis, Store(spark)
    load_files(standalone_store, shared_store.attachment("restored"))
    encode_loaded(standalone_store)
    report_loaded(standalone_store)
    tables = ["features", "unusable_records", "centers", "cluster_report"]
    for task in TASKS:
        classify_loaded(standalone_store, task)
        tables += [f"{task.name}_predictions", f"{task.name}_success_rate"]
        shared_path, standalone_path = (
            store.attachment(f"{task.name}_forest")
            for store in (shared_store, standalone_store)
        )
        assert load_forest(spark, shared_path) == load_forest(spark, standalone_path)
    for table in tables:
        assert_same_rows(
            shared_store.read(table).collect(),
            standalone_store.read(table).collect(),
            table,
        )
