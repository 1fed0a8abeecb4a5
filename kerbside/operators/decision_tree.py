"""Exact, deterministic decision tree training.

Spark's tree estimator picks thresholds from a sample, and floating-point error decides ties.
Here every code is a candidate threshold and splits are compared as exact fractions. Each tree level
takes one aggregation, which returns one row per node, feature and code regardless of input size.
"""

from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from kerbside.functions.labels import binary_label, sum_row_count_if
from kerbside.presets import ClassificationTask
from kerbside.sources.tables import collect_model, create_local_dataframe


class _Counts(NamedTuple):
    rows: int = 0
    positives: int = 0

    def plus(self, other: "_Counts") -> "_Counts":
        return _Counts(self.rows + other.rows, self.positives + other.positives)

    def minus(self, other: "_Counts") -> "_Counts":
        return _Counts(self.rows - other.rows, self.positives - other.positives)

    @property
    def impurity(self) -> Fraction:
        """The Gini impurity, weighted by row count."""
        return Fraction(2 * self.positives * (self.rows - self.positives), self.rows)


class _Split(NamedTuple):
    feature: str
    threshold: int
    low: _Counts
    high: _Counts


# A node's row and positive counts, keyed by feature and code.
type _Histogram = Mapping[str, Mapping[int, _Counts]]


def _node_number_expr(splits: Mapping[int, _Split], node_no: int = 1) -> Column:
    if node_no not in splits:
        return lit(node_no)
    goes_left = col(splits[node_no].feature) <= splits[node_no].threshold
    left = _node_number_expr(splits, 2 * node_no)
    right = _node_number_expr(splits, 2 * node_no + 1)
    return when(goes_left, left).otherwise(right)


def _compute_level_histograms(
    train_df: DataFrame,
    task: ClassificationTask,
    splits: Mapping[int, _Split],
    depth: int,
) -> dict[int, _Histogram]:
    bins_df = (
        train_df.withColumns(
            {"node_no": _node_number_expr(splits), "label": binary_label(task)}
        )
        .where(col("node_no") >= 2**depth)
        .select("node_no", "label", "row_count", posexplode(array(*task.features)))
        .groupBy("node_no", "pos", "col")
        .agg(F.sum("row_count"), sum_row_count_if(col("label") == 1))
    )
    histograms = defaultdict(lambda: {feature: {} for feature in task.features})
    for node_no, feature_index, code, *counts in collect_model(
        bins_df, what="candidate splits"
    ):
        histograms[node_no][task.features[feature_index]][code] = _Counts(*counts)
    return histograms


def _sum_counts(histogram: _Histogram) -> _Counts:
    counts_by_code = next(iter(histogram.values()))
    return _Counts(*map(sum, zip(*counts_by_code.values())))


def _find_best_split(histogram: _Histogram) -> _Split | None:
    """Return the first split with the largest impurity reduction, or None if none reduces it."""
    total = _sum_counts(histogram)
    best_split, min_impurity = None, total.impurity
    for feature, counts_by_code in histogram.items():
        left = _Counts()
        for code in sorted(counts_by_code)[:-1]:
            left = left.plus(counts_by_code[code])
            right = total.minus(left)
            if (impurity := left.impurity + right.impurity) < min_impurity:
                best_split = _Split(feature, code, left, right)
                min_impurity = impurity
    return best_split


def grow_tree(
    train_df: DataFrame, task: ClassificationTask, max_depth: int
) -> DataFrame:
    """Fit a tree on materialized, encoded rows weighted by ``row_count``; return one row per node.

    Ties between splits are broken by feature order, then by lowest threshold.
    """
    counts: dict[int, _Counts] = {}
    splits: dict[int, _Split] = {}
    for depth in range(max(max_depth, 1)):
        for node_no, histogram in _compute_level_histograms(
            train_df, task, splits, depth
        ).items():
            counts[node_no] = _sum_counts(histogram)
            if depth < max_depth and (split := _find_best_split(histogram)):
                splits[node_no] = split
                counts[2 * node_no], counts[2 * node_no + 1] = split.low, split.high

    rows = []
    for node_no, (row_count, positives) in sorted(counts.items()):
        feature, threshold = splits[node_no][:2] if node_no in splits else (None, None)
        majority_label = int(2 * positives > row_count)
        rows.append((node_no, feature, threshold, row_count, positives, majority_label))
    return create_local_dataframe(
        train_df.sparkSession,
        rows,
        "node_no bigint, feature string, threshold double, "
        "row_count bigint, positives bigint, vote int",
    )
