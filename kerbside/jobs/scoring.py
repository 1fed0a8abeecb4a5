"""Batch-score input files with previously stored models, without any training."""

from pyspark.sql import DataFrame

from kerbside.functions.labels import class_name
from kerbside.functions.parsing import QUOTED_CSV, Layout
from kerbside.functions.trees import prediction
from kerbside.jobs.encoding import encode_loaded
from kerbside.jobs.loading import load_files
from kerbside.operators.centers import Centers
from kerbside.operators.forest_evaluation import TaskForests
from kerbside.presets import INJURY_TASK, REPORT_FIELDS, TASKS
from kerbside.sources.store import Commit, Store


def score_files(
    store: Store,
    input_dir: str,
    centers: Centers,
    forests: TaskForests,
    layout: Layout = QUOTED_CSV,
    strict: bool = False,
) -> DataFrame:
    """Write each usable record's cluster ID and per-task predictions to ``scored_records``.

    The cluster ID is null if there are no centers. A prediction is null if its task has no forest.
    """
    load_files(store, input_dir, layout, strict)
    encode_loaded(store, shown=(*REPORT_FIELDS, INJURY_TASK.target))

    def score(commit: Commit) -> None:
        cluster_id, _ = centers.nearest()
        prediction_cols = (
            class_name(task, prediction(forests.get(task))).alias(
                f"{task.name}_prediction"
            )
            for task in TASKS
        )
        scored_df = store.read("features").select(
            "source_file",
            "line_no",
            "report.*",
            cluster_id.alias("cluster_id"),
            *prediction_cols,
        )
        commit.write("scored_records", scored_df)

    store.once("score", score, centers, forests)
    return store.read("scored_records")
