"""Data profiling for the record table's raw values and encoding outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    struct,
    try_divide,
    when,
)

from kerbside.functions.encoders import Codebook, Encoder, out_of_state
from kerbside.operators.dictionary import count_values, unpivot_fields
from kerbside.operators.encode import encode_usable_records
from kerbside.presets import CODEBOOK, HOME_STATE
from kerbside.sources.tables import create_local_dataframe

_OUTCOMES = ("recognized", "defaulted", "failed")


def get_distinct_values(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the distinct ``(field, value)`` pairs for the given fields."""
    return unpivot_fields(records, fields).distinct()


def _encode_with_outcome(encoder: Encoder) -> Column:
    outcome = (
        when(~encoder.readable("value"), "failed")
        .when(encoder.defaulted("value"), "defaulted")
        .otherwise("recognized")
    )
    return struct(encoder.code("value").alias("code"), outcome.alias("outcome"))


def profile_encoded_values(
    records: DataFrame, codebook: Codebook = CODEBOOK
) -> DataFrame:
    """Return ``(field, value, code, outcome, row_count)`` per distinct value of each encoded field.

    The outcome is ``recognized``, ``defaulted`` or ``failed``.
    """
    encoding_result = coalesce(
        *(
            when(col("field") == name, _encode_with_outcome(encoder))
            for name, encoder in codebook.items()
        )
    )
    counts_df = count_values(records, list(codebook))
    return counts_df.withColumn("judged", encoding_result).select(
        "field", "value", "judged.*", "row_count"
    )


def compute_encoding_coverage(
    records: DataFrame, codebook: Codebook = CODEBOOK
) -> DataFrame:
    """Count the rows per outcome and the distinct defaulted values for each encoded field."""
    outcome = col("outcome")
    all_fields_df = create_local_dataframe(
        records.sparkSession, [(name,) for name in codebook], "field string"
    )
    return (
        profile_encoded_values(records, codebook)
        .unionByName(all_fields_df, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            *(
                F.sum(when(outcome == name, col("row_count")).otherwise(0)).alias(name)
                for name in _OUTCOMES
            ),
            count_if(outcome == "defaulted").alias("defaulted_values"),
        )
    )


def summarize_outcomes_by_group(
    records: DataFrame, home_state: str = HOME_STATE
) -> DataFrame:
    """Count citations, warnings and injuries in usable records by time, race, gender and plate."""
    events = {
        "citations": col("violation_type") == "Citation",
        "warnings": col("violation_type") == "Warning",
        "injuries": col("personal_injury") == "Yes",
    }
    out_of_state_flag = out_of_state("state", home_state).alias("out_of_state")
    return (
        encode_usable_records(
            records,
            [out_of_state_flag, *(event.alias(name) for name, event in events.items())],
        )
        .groupBy("time_of_stop", "race", "gender", "out_of_state")
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in events),
        )
        .withColumn(
            "citation_share",
            try_divide("citations", col("citations") + col("warnings")),
        )
    )
