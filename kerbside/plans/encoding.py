"""Queries that encode the record table and profile the encoding results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from kerbside.functions.encoders import is_state_code, out_of_state
from kerbside.operators.encode import encode, find_failures, raise_on_failures
from kerbside.operators.profiling import (
    compute_encoding_coverage,
    get_distinct_values,
    profile_encoded_values,
    summarize_outcomes_by_group,
)
from kerbside.presets import CODEBOOK, HOME_STATE
from kerbside.schema import RECORD_FIELDS
from kerbside.sources.store import Store
from kerbside.sources.tables import read_table


def encode_stops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the 17 integer codes of every record, with null for fields that can't be parsed."""
    encoded_df = encode(read_table(spark, data_dir, "stops"), ["row_id"])
    return Store(spark, output, data_dir).write("encoded_stops", encoded_df).frame


def encoding_failures(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine unparseable times, vehicle types and years; in ``strict`` mode, also raise on any."""
    failures_df = find_failures(read_table(spark, data_dir, "stops"), ["row_id"])
    quarantine_df = (
        Store(spark, output, data_dir).write("encoding_failures", failures_df).frame
    )
    if strict:
        raise_on_failures(quarantine_df)
    return quarantine_df


def encoding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recognized, defaulted and failed rows for each encoded field."""
    return compute_encoding_coverage(read_table(spark, data_dir, "stops"))


def year_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and repaired model years to show how many are imputed."""
    years_df = profile_encoded_values(
        read_table(spark, data_dir, "stops"), {"year": CODEBOOK["year"]}
    )
    return years_df.replace(
        {"recognized": "kept", "defaulted": "replaced"}, subset="outcome"
    ).select("value", col("code").alias("year"), "outcome", "row_count")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw values of every record field, before encoding or indexing."""
    return get_distinct_values(read_table(spark, data_dir, "stops"), RECORD_FIELDS)


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct raw values for each code of each encoded field."""
    return (
        profile_encoded_values(read_table(spark, data_dir, "stops"))
        .groupBy("field", "code")
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("text_count"))
    )


def out_of_state_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a two-character plate state, flagging those outside the home state."""
    return (
        read_table(spark, data_dir, "stops")
        .where(is_state_code("state"))
        .select(
            "row_id", "state", out_of_state("state", HOME_STATE).alias("out_of_state")
        )
    )


def stop_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations, warnings and injuries by time of day, race, gender and out-of-state flag."""
    return summarize_outcomes_by_group(read_table(spark, data_dir, "stops"))
