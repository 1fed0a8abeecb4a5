"""Tune a forest's tree count and depth with k-fold cross-validation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct

from kerbside.functions.labels import (
    sum_row_count,
    binary_label,
    percentage,
    sum_row_count_if,
)
from kerbside.functions.sampling import fold_number
from kerbside.functions.trees import prediction
from kerbside.operators.forest_training import (
    ForestSettings,
    materialize_weighted_examples,
    train_forest,
)
from kerbside.operators.lookup import join_lookup
from kerbside.presets import ClassificationTask
from kerbside.session import map_concurrently
from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured
from kerbside.sources.tables import create_local_dataframe


class ForestSize(NamedTuple):
    tree_count: int
    max_depth: int


class TuningResult(NamedTuple):
    """``rates`` has one row per forest size; ``predictions`` has one per size and record."""

    rates: DataFrame
    predictions: DataFrame


def cross_validate(
    encoded_df: DataFrame,
    task: ClassificationTask,
    sizes: Sequence[ForestSize],
    row_key: str,
    num_folds: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> TuningResult:
    """Compute out-of-fold predictions and accuracy for each forest size.

    The ``chosen`` size has the fewest errors. Ties are broken by fewer trees, then lower depth.

    Trees are grown independently and top-down, so a smaller forest can be derived by taking the
    first trees of a larger one and truncating their depth. One fit per fold covers all sizes.
    """
    spark, sizes = encoded_df.sparkSession, sorted(sizes)
    folds_df = encoded_df.withColumn(
        "fold", fold_number(row_key, num_folds, settings.seed)
    )
    examples_df = materialize_weighted_examples(folds_df, [task], by=["fold"])
    example_key = concat_ws(",", "fold", task.target, *task.features)
    max_size_settings = replace(
        settings,
        tree_count=max(size.tree_count for size in sizes),
        max_depth=max(size.max_depth for size in sizes),
    )

    def predict_fold(fold: int) -> Measured:
        is_held_out = col("fold") == fold
        forest = train_forest(examples_df.where(~is_held_out), task, max_size_settings)
        prediction_cols = (
            prediction(forest.reduced_to(*size)) if forest else lit(0.0)
            for size in sizes
        )
        return materialize(
            examples_df.where(is_held_out).select(
                example_key.alias("example"),
                array(*prediction_cols).alias("predictions"),
                "row_count",
                binary_label(task).alias("label"),
            )
        )

    predictions = reduce(
        Measured.union, map_concurrently(spark, predict_fold, range(num_folds))
    )
    total, *error_counts = predictions.frame.agg(
        sum_row_count(),
        *(
            sum_row_count_if(col("predictions")[i] != col("label"))
            for i in range(len(sizes))
        ),
    ).first()
    best_size = sizes[error_counts.index(min(error_counts))]

    rates_df = create_local_dataframe(
        spark,
        [
            (*size, total, count, size == best_size)
            for size, count in zip(sizes, error_counts)
        ],
        "tree_count int, max_depth int, row_count bigint, errors bigint, chosen boolean",
    ).withColumn("success_rate", 100 - percentage(col("errors"), col("row_count")))

    result_structs = (
        struct(
            lit(size.tree_count).alias("tree_count"),
            lit(size.max_depth).alias("max_depth"),
            "fold",
            binary_label(task).alias("label"),
            col("predictions")[i].alias("prediction"),
            lit(size == best_size).alias("chosen"),
        )
        for i, size in enumerate(sizes)
    )
    prediction_lookup = predictions.bounding(predictions.frame.drop("label"))
    joined_df = join_lookup(
        folds_df, example_key, prediction_lookup, "predictions", row_key
    )
    return TuningResult(
        rates_df, joined_df.select(row_key, inline(array(*result_structs)))
    )
