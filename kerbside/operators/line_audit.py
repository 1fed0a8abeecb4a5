"""Audit ingestion results for each file. Input lines must have an ``is_header`` flag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    inline_outer,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from kerbside.functions.encoders import Codebook
from kerbside.functions.parsing import EXPORT, ExportLayout, Layout
from kerbside.operators.encode import first_failure, is_usable
from kerbside.operators.ingest import parse_data_lines, record_columns, split_lines
from kerbside.presets import CODEBOOK, FLAG_CODES


def audit_files(
    marked_lines: DataFrame,
    file_col: str,
    layout: Layout = EXPORT,
    codebook: Codebook = CODEBOOK,
) -> DataFrame:
    """Count headers, records by field count, rejects, unusable records and duplicates per file."""
    valid_field_counts = range(
        len(layout.fields) - layout.optional, len(layout.fields) + 1
    )
    is_header = col("is_header")
    is_accepted = col("accepted")
    classified_df = split_lines(marked_lines, layout).select(
        file_col,
        "field_count",
        is_header,
        (~is_header & col("reason").isNull()).alias("accepted"),
        *record_columns(layout),
    )
    conditions = {
        "line_count": lit(True),
        "headers": is_header,
        **{
            f"accepted_{count}": is_accepted & (col("field_count") == count)
            for count in valid_field_counts
        },
        "rejected": ~is_header & ~is_accepted,
        "unusable": is_accepted & ~is_usable(codebook),
    }
    # Detect duplicates by SHA-256 digest to avoid shuffling the record text.
    digest = when(is_accepted, unhex(sha2(concat_ws("\n", *layout.kept), 256)))
    digest_counts_df = classified_df.groupBy(file_col, digest.alias("digest")).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    duplicate_count = when(col("digest").isNotNull(), col("line_count") - 1).otherwise(
        0
    )
    return digest_counts_df.groupBy(file_col).agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.sum(duplicate_count).alias("repeated"),
    )


def short_line_failure() -> Column:
    """Return the strict-mode failure for a line too short for its suffix.

    The struct has the same schema as the one returned by ``first_failure``.
    """
    failure = expr(
        "struct(string(NULL) AS field, line_text AS value, 'short_line' AS reason)"
    )
    return when(col("reason") == ExportLayout.unsplittable_reason, failure)


def validate_files(
    marked_lines: DataFrame, file_col: str, layout: Layout = EXPORT
) -> DataFrame:
    """Return each file's strict-mode result, failure count and first failure by ``line_no``.

    A line fails if it is too short for its suffix, or is a record that can't be encoded.
    """
    encoding_failure = when(col("reason").isNull(), first_failure())
    failure = when(~col("is_header"), coalesce(short_line_failure(), encoding_failure))
    validated_df = (
        split_lines(marked_lines, layout)
        .select(
            file_col,
            "line_no",
            "line_text",
            "is_header",
            "reason",
            *record_columns(layout),
        )
        .select(file_col, "line_no", inline_outer(array(failure)))
    )
    failed_line_no = when(col("reason").isNotNull(), col("line_no"))
    earliest_failure = min_by(
        struct("line_no", "field", "value", "reason"), failed_line_no
    ).alias("first")
    summary_df = validated_df.groupBy(file_col).agg(
        F.count(failed_line_no).alias("failures"), earliest_failure
    )
    return summary_df.select(
        file_col, (col("failures") == 0).alias("passed"), "failures", "first.*"
    )


def find_shifted_records(
    marked_lines: DataFrame,
    keep_cols: Sequence[str],
    fields_to_realign: Sequence[str],
    layout: Layout = EXPORT,
) -> DataFrame:
    """Return records shifted by an extra delimiter, with ``fields_to_realign`` corrected.

    A record missing its optional last field still has a valid field count after such a shift. It
    is detected by flag values appearing in state and race, each of which follows a flag field.
    """

    def get_field(name: str, offset: int = 0) -> Column:
        return get("fields", layout.fields.index(name) + offset)

    is_shifted = (
        (col("field_count") == len(layout.fields))
        & get_field("state").isin(*FLAG_CODES)
        & get_field("race").isin(*FLAG_CODES)
    )
    corrected_cols = (
        get_field(name, offset=1).alias(name) for name in fields_to_realign
    )
    shifted_df = parse_data_lines(marked_lines, layout).where(is_shifted)
    return shifted_df.select(
        *keep_cols, get_field("race").alias("loaded_race"), *corrected_cols
    )
