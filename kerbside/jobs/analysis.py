"""End-to-end analysis pipeline, from input files to stored tables and models."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbside.errors import ReconciliationError
from kerbside.functions.parsing import EXPORT, Layout
from kerbside.jobs.classification import classify_loaded
from kerbside.jobs.clustering import report_loaded
from kerbside.jobs.encoding import encode_loaded, split_features
from kerbside.jobs.indexing import store_loaded_dictionaries
from kerbside.jobs.loading import load_files
from kerbside.operators.forest_training import materialize_weighted_examples
from kerbside.presets import SEED, TASKS
from kerbside.session import run_concurrently
from kerbside.sources.scratch import scratch_scope
from kerbside.sources.store import Store
from kerbside.sources.tables import create_local_dataframe

OUTPUTS = (
    "records",
    "rejected_lines",
    "features",
    "unusable_records",
    "dictionaries",
    "centers",
    "cluster_report",
    "success_rates",
)


def _build_training_counts(store: Store) -> tuple[DataFrame, DataFrame]:
    """Return weighted examples for the forests (training set) and clustering (training + test)."""
    train_df, test_df = split_features(store, SEED)
    weighted_train_df = materialize_weighted_examples(train_df, TASKS)
    weighted_test_df = test_df.withColumn("row_count", lit(1)).select(
        weighted_train_df.columns
    )
    return weighted_train_df, weighted_train_df.union(weighted_test_df)


def _encode_and_train(store: Store) -> None:
    encode_loaded(store, split_seed=SEED)
    accuracy_tables = [f"{task.name}_success_rate" for task in TASKS]
    all_fitted = {"centers", *accuracy_tables} <= set(store.tables)
    with scratch_scope(store.spark):
        examples_df, clustering_df = (
            (None, None) if all_fitted else _build_training_counts(store)
        )
        classification_jobs = (
            partial(classify_loaded, store, task, shared=examples_df) for task in TASKS
        )
        run_concurrently(
            store.spark,
            partial(report_loaded, store, counted=clustering_df),
            *classification_jobs,
        )
    accuracy_df = reduce(DataFrame.union, map(store.read, accuracy_tables))
    store.once(
        "success rates", lambda commit: commit.write("success_rates", accuracy_df)
    )


def _count_outputs(store: Store) -> dict[str, int]:
    output_name_dfs = (
        store.read(name).select(lit(name).alias("output_name")) for name in OUTPUTS
    )
    counts = dict(
        reduce(DataFrame.union, output_name_dfs)
        .groupBy("output_name")
        .count()
        .collect()
    )
    return {name: counts.get(name, 0) for name in OUTPUTS}


def _reconcile(store: Store, counts: dict[str, int]) -> None:
    line_counts = store.note("lines")
    checks = {
        "lines": (
            line_counts["all"],
            line_counts["headers"] + counts["records"] + counts["rejected_lines"],
        ),
        "records": (counts["records"], counts["features"] + counts["unusable_records"]),
        "usable records": (counts["features"], counts["cluster_report"]),
    }
    for check_name, (expected, actual) in checks.items():
        if expected != actual:
            raise ReconciliationError(
                f"of {expected} {check_name}, the outputs account for {actual}"
            )


def analyze_files(
    store: Store, input_path: str, layout: Layout = EXPORT, strict: bool = False
) -> DataFrame:
    """Run all stages not yet committed to the store and return each output's ``row_count``.

    Independent stages run concurrently. The outputs are then read back and their row counts
    reconciled to check that every input line is accounted for.
    """
    load_files(store, input_path, layout, strict)
    run_concurrently(
        store.spark,
        partial(_encode_and_train, store),
        partial(store_loaded_dictionaries, store),
    )
    counts = _count_outputs(store)
    _reconcile(store, counts)
    return create_local_dataframe(
        store.spark, counts.items(), "output_name string, row_count bigint"
    )
