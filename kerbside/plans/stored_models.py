"""Load pretrained models from the source tables for scoring."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbside.operators.centers import Centers
from kerbside.operators.forest_evaluation import TaskForests
from kerbside.operators.forests import match_forests_to_tasks, read_forests
from kerbside.presets import BASE16, TASKS, ClassificationTask
from kerbside.sources.tables import read_table


def load_stored_centers(spark: SparkSession, data_dir: str) -> Centers:
    """Load the cluster centers from the ``given_centers`` table."""
    return Centers.from_table(read_table(spark, data_dir, "given_centers"), BASE16)


def load_stored_forests(
    spark: SparkSession, data_dir: str, tasks: Sequence[ClassificationTask] = TASKS
) -> TaskForests:
    """Load each task's forest from the ``forest_nodes`` table."""
    return match_forests_to_tasks(
        read_forests(read_table(spark, data_dir, "forest_nodes")), tasks
    )
