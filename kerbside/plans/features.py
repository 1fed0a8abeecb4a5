"""Queries that build and summarise feature tables and labelled examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from kerbside.functions.vectors import vector
from kerbside.jobs.encoding import store_features, store_split
from kerbside.operators.encode import encode_usable_records
from kerbside.operators.features import (
    build_labeled_examples,
    compute_label_rates,
    build_sparse_features,
    stack_vectors,
    summarize_features,
    build_wide_features,
)
from kerbside.presets import (
    BASE16,
    CODEBOOK,
    DICTIONARY_FIELDS,
    FEATURE_SETS,
    SEED,
    TASKS,
    WIDE23,
)
from kerbside.sources.store import Store
from kerbside.sources.tables import read_table


def feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write three feature vectors per usable record and quarantine unusable records."""
    store = Store(spark, output, data_dir)
    records = store.read_source("stops").select("row_id", *CODEBOOK)
    vectors = {name: vector(features) for name, features in FEATURE_SETS.items()}
    store_features(store, records, [col("row_id")], vectors)
    return store.read("features")


def stacked_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's seven single-element index vectors and base16 vector in long format."""
    encoded_df = build_wide_features(read_table(spark, data_dir, "stops"), "row_id")
    vectors = {field: vector([f"{field}_index"]) for field in DICTIONARY_FIELDS}
    vectors["base16"] = when(col("usable"), vector(BASE16))
    return stack_vectors(encoded_df, ["row_id"], vectors)


def wide_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one vector per usable record, combining base16 and seven dictionary indices."""
    encoded_df = build_wide_features(read_table(spark, data_dir, "stops"), "row_id")
    vectors_df = encoded_df.where("usable").select(
        "row_id", vector(WIDE23).alias("features")
    )
    return Store(spark, output, data_dir).write("wide_features", vectors_df).frame


def sparse_one_hot_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one sparse vector per usable record: base16 plus seven one-hot encoded text fields."""
    vectors_df = build_sparse_features(
        read_table(spark, data_dir, "stops"), "row_id", BASE16
    )
    return Store(spark, output, data_dir).write("sparse_features", vectors_df).frame


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled examples for the injury and gender classifiers from each usable record."""
    encoded_df = encode_usable_records(read_table(spark, data_dir, "stops"), ["row_id"])
    return build_labeled_examples(encoded_df, TASKS, ["row_id"])


def train_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write a reproducible train/test split (about 70/30) of the usable records."""
    store = Store(spark, output, data_dir)
    encoded_df = encode_usable_records(store.read_source("stops"), ["row_id"])
    store_split(store, encoded_df, "row_id", seed=seed)
    train_df = store.read("training_set").select("row_id", lit(False).alias("held_out"))
    return train_df.union(store.read("test_set").select("row_id", lit(True)))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the clustering features to show which ones dominate unscaled distances."""
    return summarize_features(
        encode_usable_records(read_table(spark, data_dir, "stops")), BASE16
    )


def label_rates_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's positive label rate by feature value to identify predictive features."""
    return compute_label_rates(
        encode_usable_records(read_table(spark, data_dir, "stops")), TASKS
    )
