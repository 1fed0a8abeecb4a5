"""Evaluate random forests against labeled records.

Records are first aggregated into distinct encoded rows with counts, so each tree is evaluated
once per distinct row rather than once per record.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from kerbside.functions.labels import (
    sum_row_count,
    binary_label,
    percentage,
    sum_row_count_if,
)
from kerbside.functions.trees import Forest, leaf_numbers
from kerbside.operators.features import count_distinct_rows
from kerbside.operators.forests import score
from kerbside.presets import ClassificationTask
from kerbside.sources.tables import create_local_dataframe

type TaskForests = Mapping[ClassificationTask, Forest]

_NODE_KEY = ["forest", "tree_no", "node_no"]


def score_with_labels(
    encoded_df: DataFrame, forests: TaskForests, keep_cols: Sequence[str]
) -> DataFrame:
    """Run ``score`` and add each record's true ``label`` for each forest's task."""
    labels = (when(col("forest") == task.name, binary_label(task)) for task in forests)
    target_cols = [task.target for task in forests if task.target not in keep_cols]
    return (
        score(encoded_df, forests.values(), [*keep_cols, *target_cols])
        .withColumn("label", coalesce(*labels, lit(0.0)))
        .drop(*target_cols)
    )


def _score_distinct_rows(
    encoded_df: DataFrame, forests: TaskForests, keep_cols: Sequence[str] = ()
) -> DataFrame:
    distinct_df = count_distinct_rows(encoded_df, encoded_df.columns)
    return score_with_labels(distinct_df, forests, [*keep_cols, "row_count"])


def _count_confusion_cell(label: int, predicted: int) -> Column:
    return sum_row_count_if((col("label") == label) & (col("prediction") == predicted))


def compute_confusion_counts(encoded_df: DataFrame, forests: TaskForests) -> DataFrame:
    """Compute each forest's confusion matrix, accuracy and majority-class baseline."""
    names_df = create_local_dataframe(
        encoded_df.sparkSession, [(task.name,) for task in forests], "forest string"
    )
    total = sum_row_count()
    majority_count = greatest(
        sum_row_count_if(col("label") == 0), sum_row_count_if(col("label") == 1)
    )
    return (
        _score_distinct_rows(encoded_df, forests)
        .unionByName(names_df, allowMissingColumns=True)
        .groupBy("forest")
        .agg(
            total.alias("row_count"),
            _count_confusion_cell(label=1, predicted=1).alias("true_positives"),
            _count_confusion_cell(label=0, predicted=1).alias("false_positives"),
            _count_confusion_cell(label=1, predicted=0).alias("false_negatives"),
            _count_confusion_cell(label=0, predicted=0).alias("true_negatives"),
            percentage(
                _count_confusion_cell(1, 1) + _count_confusion_cell(0, 0), total
            ).alias("success_rate"),
            percentage(majority_count, total).alias("majority_rate"),
        )
    )


def compute_error_rates_by_group(
    encoded_df: DataFrame, forests: TaskForests, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each forest's accuracy, false negative rate and false positive rate per group."""
    total = F.sum("row_count")
    positives = sum_row_count_if(col("label") == 1)
    return (
        _score_distinct_rows(encoded_df, forests, group_cols)
        .groupBy("forest", *group_cols)
        .agg(
            total.alias("row_count"),
            positives.alias("positives"),
            percentage(
                _count_confusion_cell(1, 1) + _count_confusion_cell(0, 0), total
            ).alias("success_rate"),
            percentage(_count_confusion_cell(label=1, predicted=0), positives).alias(
                "miss_rate"
            ),
            percentage(
                _count_confusion_cell(label=0, predicted=1), total - positives
            ).alias("false_alarm_rate"),
        )
    )


def evaluate_vote_thresholds(encoded_df: DataFrame, forests: TaskForests) -> DataFrame:
    """Compute each forest's precision and recall at every vote threshold."""
    thresholds_df = create_local_dataframe(
        encoded_df.sparkSession,
        [
            (forest.name, n)
            for forest in forests.values()
            for n in range(1, len(forest.trees) + 1)
        ],
        "forest string, votes int",
    )
    # Window partitions stay small: one row per vote count.
    forest_window = Window.partitionBy("forest")
    cumulative_window = forest_window.orderBy(desc("votes"))
    predicted_positives = F.sum("rows").over(cumulative_window)
    true_positives = F.sum("positives").over(cumulative_window)
    return (
        _score_distinct_rows(encoded_df, forests)
        .unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy("forest", "votes")
        .agg(
            sum_row_count().alias("rows"),
            sum_row_count_if(col("label") == 1).alias("positives"),
        )
        .select(
            "forest",
            col("votes").alias("min_votes"),
            predicted_positives.alias("flagged"),
            true_positives.alias("hits"),
            try_divide(true_positives, predicted_positives).alias("precision"),
            try_divide(true_positives, F.sum("positives").over(forest_window)).alias(
                "recall"
            ),
        )
        .where(col("min_votes") > 0)
    )


def _count_leaf_rows(encoded_df: DataFrame, forests: TaskForests) -> DataFrame:
    """Compute ``row_count`` and ``positives`` for each leaf reached by at least one record."""
    leaf_assignments = array(
        *(
            struct(
                lit(forest.name),
                binary_label(task),
                map_from_arrays(lit(list(forest.trees)), leaf_numbers(forest)),
            )
            for task, forest in forests.items()
        )
    ).cast("array<struct<forest: string, label: double, leaves: map<bigint, bigint>>>")
    return (
        count_distinct_rows(encoded_df, encoded_df.columns)
        .select("row_count", inline(leaf_assignments))
        .select(
            "row_count",
            "forest",
            "label",
            explode("leaves").alias("tree_no", "node_no"),
        )
        .groupBy(*_NODE_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_row_count_if(col("label") == 1).alias("positives"),
        )
    )


def extract_leaf_rules(encoded_df: DataFrame, forests: TaskForests) -> DataFrame:
    """Return each leaf's ``conditions``, vote, record count and number of correct predictions."""
    rules_df = create_local_dataframe(
        encoded_df.sparkSession,
        (
            (
                forest.name,
                tree_no,
                node.number,
                [
                    (split.feature, comparison, split.threshold)
                    for split, comparison in path
                ],
                node.vote,
            )
            for forest in forests.values()
            for tree_no, root in forest.trees.items()
            for node, path in root.walk()
            if not node.children
        ),
        "forest string, tree_no bigint, node_no bigint, "
        "conditions array<struct<feature: string, comparison: string, threshold: double>>, "
        "vote int",
    )
    vote = col("vote")
    positives = col("positives")
    correct_count = when(vote == 1, positives).when(
        vote == 0, col("row_count") - positives
    )
    return (
        rules_df.join(_count_leaf_rows(encoded_df, forests), _NODE_KEY, "left")
        .select(*rules_df.columns, "row_count", correct_count.alias("correct"))
        .fillna(0, ["row_count", "correct"])
    )


def compute_feature_importance(
    encoded_df: DataFrame, forests: TaskForests
) -> DataFrame:
    """Sum each feature's Gini ``gain`` on the records over its splits and normalize per forest."""
    leaf_paths_df = create_local_dataframe(
        encoded_df.sparkSession,
        (
            (
                forest.name,
                tree_no,
                node.number,
                split.number,
                split.feature,
                comparison == "<=",
            )
            for forest in forests.values()
            for tree_no, root in forest.trees.items()
            for node, path in root.walk()
            if not node.children
            for split, comparison in path
        ),
        "forest string, tree_no bigint, node_no bigint, split bigint, feature string, low boolean",
    )

    def compute_branch_stats(in_branch: Column) -> tuple[Column, Column]:
        row_count = sum_row_count_if(in_branch)
        return row_count, try_divide(
            F.sum(when(in_branch, col("positives"))), row_count
        )

    # Compute the impurity decrease in a form that floating-point error cannot make negative.
    (left_count, left_rate), (right_count, right_rate) = compute_branch_stats(
        col("low")
    ), compute_branch_stats(~col("low"))
    gain = (
        2.0
        * left_count
        * right_count
        / (left_count + right_count)
        * F.pow(left_rate - right_rate, 2)
    )
    return (
        _count_leaf_rows(encoded_df, forests)
        .join(leaf_paths_df, _NODE_KEY)
        .groupBy("forest", "tree_no", "split", "feature")
        .agg(coalesce(gain, lit(0.0)).alias("gain"))
        .groupBy("forest", "feature")
        .agg(count("*").alias("split_count"), F.sum("gain").alias("gain"))
        .withColumn(
            "importance",
            try_divide("gain", F.sum("gain").over(Window.partitionBy("forest"))),
        )
    )
