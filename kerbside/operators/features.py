"""Feature tables built from encoded records, and their summary statistics."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from kerbside.functions.encoders import UNKNOWN
from kerbside.functions.labels import binary_label, sum_row_count_if
from kerbside.functions.vectors import sparse_one_hot, vector
from kerbside.operators.dictionary import fit_and_index, fit_dictionaries, index_records
from kerbside.operators.encode import encode_with_usable_flag
from kerbside.presets import DICTIONARY_FIELDS, ClassificationTask
from kerbside.sources.scratch import materialize


def count_distinct_rows(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Return each distinct combination of ``columns`` with its ``row_count``.

    Encoded columns have low cardinality, so the result is small regardless of input size.
    Training and evaluation use it with ``row_count`` as the sample weight: every record
    contributes, but the input is scanned once and even a very common vector takes only one row.
    """
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def sum_row_counts(counted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum ``row_count`` by ``columns``, like ``count_distinct_rows`` for pre-aggregated input."""
    return counted.groupBy(*columns).agg(F.sum("row_count").alias("row_count"))


def get_required_columns(tasks: Sequence[ClassificationTask]) -> list[str]:
    """Return the distinct encoded columns that the tasks use as features or targets."""
    return list(
        dict.fromkeys(name for task in tasks for name in (*task.features, task.target))
    )


def build_wide_features(records_df: DataFrame, row_key: str) -> DataFrame:
    """Return each record's dictionary indices and codes (valid only where ``usable`` is true).

    Encoding runs first so that joining a dictionary too large to broadcast shuffles codes
    instead of raw text.
    """
    return fit_and_index(
        encode_with_usable_flag(records_df, [row_key, *DICTIONARY_FIELDS]), row_key
    )


def build_sparse_features(
    records_df: DataFrame, row_key: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Return each usable record's codes and one-hot text fields in the ``sparse_one_hot`` layout.

    The dictionaries are fitted on all records, including unusable ones. Only their sizes, one
    per field, are collected to the driver.
    """
    dictionaries = materialize(fit_dictionaries(records_df))
    dictionary_sizes = dict(dictionaries.frame.groupBy("field").count().collect())
    category_sizes = {
        f"{field}_index": dictionary_sizes.get(field, 0) for field in DICTIONARY_FIELDS
    }
    encoded_df = encode_with_usable_flag(
        records_df, [row_key, *DICTIONARY_FIELDS]
    ).where("usable")
    indexed_df = index_records(encoded_df, dictionaries, row_key)
    return indexed_df.select(row_key, *sparse_one_hot(feature_cols, category_sizes))


def stack_vectors(
    df: DataFrame, keep_cols: Sequence[str], vectors: dict[str, Column]
) -> DataFrame:
    """Unpivot vectors into ``(*keep_cols, source_name, features)`` rows, dropping null vectors."""
    vector_structs = (
        struct(lit(name).alias("source_name"), vector_col.alias("features"))
        for name, vector_col in vectors.items()
    )
    return df.select(*keep_cols, inline(array(*vector_structs))).where(
        col("features").isNotNull()
    )


def build_labeled_examples(
    encoded_df: DataFrame,
    tasks: Sequence[ClassificationTask],
    keep_cols: Sequence[str] = (),
    skip_unknown: bool = False,
) -> DataFrame:
    """Return one ``(*keep_cols, task, label, features)`` row per record and task.

    Examples with an unknown target get label 0, or are dropped if ``skip_unknown`` is set.
    """
    task_structs = (
        struct(
            lit(task.name).alias("task"),
            binary_label(task).alias("label"),
            vector(task.features).alias("features"),
            (col(task.target) != UNKNOWN).alias("known"),
        )
        for task in tasks
    )
    labeled_df = encoded_df.select(*keep_cols, inline(array(*task_structs)))
    return (labeled_df.where("known") if skip_unknown else labeled_df).drop("known")


def summarize_features(encoded_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's range, mean, population standard deviation and variance share."""
    total_variance = reduce(operator.add, (var_pop(name) for name in feature_cols))
    summary_structs = (
        struct(
            lit(name).alias("feature"),
            lit(feature_index).alias("slot"),
            F.min(name).alias("min_code"),
            F.max(name).alias("max_code"),
            try_divide(F.sum(name), count("*")).alias("mean"),
            var_pop(name).alias("variance"),
        )
        for feature_index, name in enumerate(feature_cols)
    )
    return (
        encoded_df.agg(
            array(*summary_structs).alias("summaries"),
            total_variance.alias("total_variance"),
        )
        .select(inline("summaries"), "total_variance")
        .withColumn("std_dev", sqrt("variance"))
        .withColumn("variance_share", try_divide("variance", "total_variance"))
        .drop("variance", "total_variance")
    )


def compute_label_rates(
    encoded_df: DataFrame, tasks: Sequence[ClassificationTask]
) -> DataFrame:
    """Compute the positive rate per task, feature and code, and its lift over the task's rate."""
    task_structs = (
        struct(
            lit(task.name).alias("task"),
            binary_label(task).alias("label"),
            map_from_arrays(lit(list(task.features)), array(*task.features)).alias(
                "codes"
            ),
        )
        for task in tasks
    )
    # Each window partition has only one row per code of a single feature.
    feature_window = Window.partitionBy("task", "feature")
    base_rate = F.sum("positives").over(feature_window) / F.sum("row_count").over(
        feature_window
    )
    return (
        count_distinct_rows(encoded_df, get_required_columns(tasks))
        .select("row_count", inline(array(*task_structs)))
        .select("task", "label", "row_count", explode("codes").alias("feature", "code"))
        .groupBy("task", "feature", "code")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_row_count_if(col("label") == 1).alias("positives"),
        )
        .withColumn("positive_share", col("positives") / col("row_count"))
        .withColumn("lift", try_divide("positive_share", base_rate))
    )
