"""Queries that score records with the stored forests and evaluate those forests."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs.loading import restore_archive
from kerbside.jobs.scoring import score_files
from kerbside.operators import forest_evaluation
from kerbside.operators.encode import encode_usable_records
from kerbside.operators.forests import read_forests, score
from kerbside.plans.stored_models import load_stored_centers, load_stored_forests
from kerbside.presets import INJURY_TASK
from kerbside.sources.store import Store
from kerbside.sources.tables import read_table
from kerbside.sources.text_files import restored_file_id


def _load_encoded_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_usable_records(read_table(spark, data_dir, "stops"))


def forest_vote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable record with every stored forest, by majority vote of its trees."""
    encoded_df = encode_usable_records(read_table(spark, data_dir, "stops"), ["row_id"])
    return score(
        encoded_df,
        read_forests(read_table(spark, data_dir, "forest_nodes")),
        ["row_id"],
    )


def score_published_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the quoted CSV files and write each record's cluster and both forests' predictions."""
    store = Store(spark, output, data_dir)
    models = load_stored_centers(spark, data_dir), load_stored_forests(spark, data_dir)
    scored_df = score_files(
        store, restore_archive(store, "stop_csv_lines"), *models, strict=strict
    )
    return scored_df.select(restored_file_id(), "*").drop("source_file", "line_no")


def forest_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forest's accuracy, confusion counts and majority-class baseline."""
    forests = load_stored_forests(spark, data_dir)
    return forest_evaluation.compute_confusion_counts(
        _load_encoded_stops(spark, data_dir), forests
    )


def forest_errors_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the injury forest's error rates by race and gender, which it may use as features."""
    forests = load_stored_forests(spark, data_dir, [INJURY_TASK])
    rates = forest_evaluation.compute_error_rates_by_group(
        _load_encoded_stops(spark, data_dir), forests, ["race", "gender"]
    )
    return rates.drop("forest")


def forest_vote_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forest's precision and recall at every vote threshold."""
    forests = load_stored_forests(spark, data_dir)
    return forest_evaluation.evaluate_vote_thresholds(
        _load_encoded_stops(spark, data_dir), forests
    )


def forest_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one decision rule per leaf, with counts of matching rows and correct predictions."""
    return forest_evaluation.extract_leaf_rules(
        _load_encoded_stops(spark, data_dir), load_stored_forests(spark, data_dir)
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forest's Gini feature importance against the current labels."""
    forests = load_stored_forests(spark, data_dir)
    return forest_evaluation.compute_feature_importance(
        _load_encoded_stops(spark, data_dir), forests
    )
