"""Train random forests with Spark ML, save them, and load them for scoring.

Spark's built-in bootstrap ignores row weights when sampling, and its model predicts from summed
class probabilities. Each tree is therefore fitted separately with its own bootstrap weights, and
the trees are loaded into a ``Forest``, which predicts by majority vote like any stored forest.
"""

import math
import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import compress

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, regexp_extract, xxhash64

from kerbside.functions.labels import binary_label
from kerbside.functions.sampling import poisson_draw
from kerbside.functions.trees import Forest, Node
from kerbside.functions.vectors import vector
from kerbside.operators.features import count_distinct_rows, get_required_columns
from kerbside.presets import SEED, ClassificationTask
from kerbside.session import map_concurrently
from kerbside.sources.filesystem import Folder
from kerbside.sources.scratch import materialize, new_scratch_path, scratch_scope
from kerbside.sources.tables import collect_model

_EXAMPLES_PER_FILE = 10_000

_TASK_FILE = "task.json"
_SAVED_NODE_SCHEMA = (
    "nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``feature_subset`` is Spark's ``featureSubsetStrategy``."""

    tree_count: int = 3
    max_depth: int = 10
    max_bins: int = 32
    impurity: str = "gini"
    feature_subset: str = "sqrt"
    seed: int = SEED

    def candidates(self, feature_count: int) -> str:
        """Return ``feature_subset``, resolving ``sqrt`` over all features, even constant ones."""
        if self.feature_subset == "sqrt":
            return str(math.ceil(math.sqrt(feature_count)))
        return self.feature_subset


def _select_varying_features(
    examples_df: DataFrame, features: Sequence[str]
) -> tuple[str, ...]:
    """Return the non-constant features, the first if all are constant, or none for empty input.

    A node whose candidate features are all constant becomes a leaf regardless of its impurity.
    """
    is_varying = examples_df.agg(
        *(F.min(name) < F.max(name) for name in features)
    ).first()
    if is_varying[0] is None:
        return ()
    return tuple(compress(features, is_varying)) or (features[0],)


def _bootstrap_sample(
    examples_df: DataFrame, task: ClassificationTask, seed: int
) -> DataFrame:
    """Draw one tree's bootstrap sample from weighted examples, in the estimator's input format.

    The bootstrap samples each record Poisson(1) times. An example representing n records
    therefore gets a Poisson(n) weight, which gives an equivalent sample with far fewer rows.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    weight = poisson_draw(col("row_count"), xxhash64(*examples_df.columns), seed)
    # The explode blocks predicate pushdown, so each weight is computed only once.
    sampled_df = examples_df.withColumn("weight", explode(array(weight))).where(
        "weight > 0"
    )
    return sampled_df.select(
        array_to_vector(vector(task.features)).alias("features"),
        binary_label(task).alias("label", metadata=label_metadata),
        "weight",
    )


def train_and_save(
    examples_df: DataFrame,
    task: ClassificationTask,
    path: str,
    settings: ForestSettings = ForestSettings(),
) -> None:
    """Train a forest and save it under a new path, together with its feature order.

    ``examples_df`` holds materialized encoded rows weighted by ``row_count``. If it is empty,
    nothing is saved. Constant features are dropped so they don't displace other split candidates.
    """
    subset_strategy = settings.candidates(len(task.features))
    task = replace(task, features=_select_varying_features(examples_df, task.features))
    if not task.features:
        return

    def train_tree(tree_no: int) -> str:
        # A very small dataset can produce an empty sample, so retry with a new seed.
        rng = random.Random(f"{settings.seed} {tree_no}")
        sample = None
        while not (sample and sample.rows):
            seed = rng.getrandbits(31)
            sample = materialize(
                _bootstrap_sample(examples_df, task, seed), _EXAMPLES_PER_FILE
            )
        estimator = RandomForestClassifier(
            numTrees=1,
            bootstrap=False,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            impurity=settings.impurity,
            featureSubsetStrategy=subset_strategy,
            seed=seed,
            weightCol="weight",
        )
        estimator.fit(sample.frame).save(f"{path}/tree-{tree_no}")
        return f"tree-{tree_no}"

    with scratch_scope(examples_df.sparkSession):
        tree_dirs = map_concurrently(
            examples_df.sparkSession, train_tree, range(settings.tree_count)
        )
    metadata = {"name": task.name, "features": task.features, "trees": tree_dirs}
    Folder(examples_df.sparkSession, path).create_json(_TASK_FILE, metadata)


def _parse_saved_tree(
    rows: Mapping[int, Row], spark_node_id: int, node_no: int, features: Sequence[str]
) -> Node:
    row = rows[spark_node_id]
    if row.leftChild < 0:
        return Node(node_no, int(row.prediction))
    children = (
        _parse_saved_tree(rows, row.leftChild, 2 * node_no, features),
        _parse_saved_tree(rows, row.rightChild, 2 * node_no + 1, features),
    )
    feature, (threshold,) = (
        features[row.split.featureIndex],
        row.split.leftCategoriesOrThreshold,
    )
    return Node(node_no, int(row.prediction), feature, threshold, children)


def load_forest(spark: SparkSession, path: str) -> Forest | None:
    """Load a forest saved by ``train_and_save``, or return None if there was no training data."""
    folder = Folder(spark, path)
    if not folder.last_name(_TASK_FILE):
        return None
    metadata = folder.read_json(_TASK_FILE)
    tree_no_col = regexp_extract(
        "_metadata.file_path", r"/tree-(\d+)/data/[^/]*$", 1
    ).cast("int")
    nodes_df = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(
        *(f"{path}/{tree_dir}/data" for tree_dir in metadata["trees"])
    )
    rows_by_tree = defaultdict(dict)
    for tree_no, node in collect_model(
        nodes_df.select(tree_no_col, "nodeData"), what="forest nodes"
    ):
        rows_by_tree[tree_no][node.id] = node
    trees = {
        tree_no: _parse_saved_tree(rows_by_tree[tree_no], 0, 1, metadata["features"])
        for tree_no in sorted(rows_by_tree)
    }
    return Forest(metadata["name"], trees)


def train_forest(
    examples_df: DataFrame,
    task: ClassificationTask,
    settings: ForestSettings = ForestSettings(),
    path: str | None = None,
) -> Forest | None:
    """Train and return a forest, saving it to ``path`` if given or to a scratch path otherwise."""
    path = path or new_scratch_path(examples_df.sparkSession, "forest")
    train_and_save(examples_df, task, path, settings)
    return load_forest(examples_df.sparkSession, path)


def materialize_weighted_examples(
    encoded_df: DataFrame, tasks: Sequence[ClassificationTask], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate encoded records into materialized weighted examples for training and testing."""
    examples_df = count_distinct_rows(encoded_df, [*by, *get_required_columns(tasks)])
    return materialize(examples_df, _EXAMPLES_PER_FILE).frame


def train_forests(
    encoded_df: DataFrame,
    tasks: Sequence[ClassificationTask],
    settings: ForestSettings = ForestSettings(),
) -> dict[ClassificationTask, Forest]:
    """Train a forest for each task, scanning the encoded records only once."""
    examples_df = materialize_weighted_examples(encoded_df, tasks)
    forests = map_concurrently(
        encoded_df.sparkSession,
        lambda task: train_forest(examples_df, task, settings),
        tasks,
    )
    return {task: forest for task, forest in zip(tasks, forests) if forest}
