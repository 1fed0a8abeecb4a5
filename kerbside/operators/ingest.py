"""Parse source file lines into accepted records and rejected lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    xxhash64,
)

from kerbside.functions.parsing import EXPORT, Layout
from kerbside.functions.sql_text import identifier
from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured
from kerbside.sources.text_files import (
    original_file_name,
    filter_header_candidates,
    volume_number,
)


def line_digest() -> Column:
    """Hash each line so it can be compared with its file's header without shuffling the text."""
    return xxhash64("line_text").alias("line_digest")


def mark_headers(
    lines: DataFrame, digest: Column, headers: Measured, file: str
) -> DataFrame:
    """Add ``is_header``, which is true when a line's ``digest`` matches its file's ``header``.

    If the headers table is too large to broadcast, only lines matching some file's header are
    shuffled for the comparison with their own file's header.
    """

    def flag_header_matches(df: DataFrame) -> DataFrame:
        is_header = digest.eqNullSafe(col("header")).alias("is_header")
        return df.join(headers.for_join(), file, "left").select(
            *lines.columns, is_header
        )

    if headers.fits_broadcast:
        return flag_header_matches(lines)

    distinct_headers = materialize(
        headers.frame.select(col("header").alias("spelling")).distinct()
    )
    candidates_df = lines.join(
        distinct_headers.for_join(), digest == col("spelling"), "left_semi"
    )
    unmatched_df = lines.join(
        distinct_headers.for_join(), digest == col("spelling"), "left_anti"
    )
    return flag_header_matches(candidates_df).unionByName(
        unmatched_df.withColumn("is_header", lit(False))
    )


def mark_table_headers(lines: DataFrame) -> DataFrame:
    """Flag each file's lowest-numbered line and its duplicates as headers in a line table."""
    header = min_by(line_digest(), "line_no").alias("header")
    headers = materialize(
        filter_header_candidates(lines).groupBy("file_id").agg(header)
    )
    return mark_headers(lines, line_digest(), headers, "file_id")


def with_line_ids(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Add ``line_digest`` and a monotonically increasing ``line_id`` to ``read_lines`` output.

    The IDs depend on how the scan is partitioned, so they are stable only once materialized.
    """
    line_id = (monotonically_increasing_id() + first_id).alias("line_id")
    return lines.select("*", line_id, line_digest())


def summarize_blocks(lines_with_ids: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each block's ``first_id``, ``line_count`` and first-line digest (``opening``)."""
    return lines_with_ids.groupBy("source_file", "block_start").agg(
        F.min("line_id").alias("first_id"),
        count("*").alias("line_count"),
        min_by("line_digest", "line_id").alias("opening"),
        *extra_aggs,
    )


def mark_block_headers(lines_with_ids: DataFrame, blocks: Measured) -> DataFrame:
    """Flag each file's first line and its duplicates in materialized lines, using ``blocks``."""
    headers_df = blocks.frame.where("block_start = 0").selectExpr(
        "source_file", "opening AS header"
    )
    return mark_headers(
        lines_with_ids, col("line_digest"), blocks.bounding(headers_df), "source_file"
    )


def mark_file_headers(lines: DataFrame, *keep: str | Column) -> DataFrame:
    """Return ``(source_file, *keep, is_header)`` for ``read_lines`` output, scanning it once."""
    helper_cols = ["block_start", "line_id", "line_digest"]
    materialized_df = materialize(
        with_line_ids(lines).select("source_file", *helper_cols, *keep)
    ).frame
    return mark_block_headers(
        materialized_df, materialize(summarize_blocks(materialized_df))
    ).drop(*helper_cols)


def with_line_numbers(rows: DataFrame, blocks: Measured) -> DataFrame:
    """Add a 1-based ``line_no`` per file and ``line_key``, a hash of the file and line number.

    Neither depends on how the files were split into blocks or volumes.
    """
    added_header_count = ((volume_number() > 0) & (col("block_start") == 0)).cast(
        "long"
    )
    file_window = Window.partitionBy(original_file_name()).orderBy(
        volume_number(), "block_start"
    )
    last_line_no = F.sum(col("line_count") - added_header_count).over(file_window)
    offsets_df = blocks.frame.select(
        "source_file",
        "block_start",
        xxhash64(original_file_name()).alias("file_key"),
        (last_line_no - col("line_count") + 1 - col("first_id")).alias("shift"),
    )
    line_no = col("line_id") + col("shift")
    return (
        rows.join(
            blocks.bounding(offsets_df).for_join(), ["source_file", "block_start"]
        )
        .withColumns({"line_no": line_no, "line_key": xxhash64("file_key", line_no)})
        .drop("block_start", "file_key", "shift")
    )


def split_lines(lines: DataFrame, layout: Layout = EXPORT) -> DataFrame:
    """Add each line's ``fields``, ``field_count`` and rejection ``reason``, if any."""
    # The explode blocks predicate pushdown, so each line is split only once.
    fields_col = explode(array(layout.split(col("line_text"))))
    return (
        lines.withColumn("fields", fields_col)
        .withColumn("field_count", layout.field_count(col("line_text"), col("fields")))
        .withColumn("reason", layout.reject_reason(col("field_count")))
    )


def record_columns(layout: Layout = EXPORT) -> list[Column]:
    """Return the record's named columns, extracted from the ``fields`` array by position."""
    return [
        expr(f"get(fields, {layout.fields.index(name)}) AS {identifier(name)}")
        for name in layout.kept
    ]


def parse_data_lines(marked_lines: DataFrame, layout: Layout = EXPORT) -> DataFrame:
    """Drop header lines and split the remaining lines into fields."""
    return split_lines(marked_lines.where(~col("is_header")).drop("is_header"), layout)


def get_accepted_records(marked_lines: DataFrame, layout: Layout = EXPORT) -> DataFrame:
    """Return the record columns for data lines with a valid field count."""
    return (
        parse_data_lines(marked_lines, layout)
        .where(col("reason").isNull())
        .select(record_columns(layout))
    )


def get_rejected_lines(marked_lines: DataFrame, layout: Layout = EXPORT) -> DataFrame:
    """Return malformed data lines with their ``field_count`` and rejection ``reason``."""
    return (
        parse_data_lines(marked_lines, layout)
        .where(col("reason").isNotNull())
        .drop("fields")
    )
