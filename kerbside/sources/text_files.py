"""Utilities for reading raw text files and restoring them from archived line tables."""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    row_number,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from kerbside.limits import ROWS_PER_TASK
from kerbside.sources.scratch import materialize

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the lines of all files under a folder using ``spark.read`` or ``spark.readStream``.

    Large files are read in parallel blocks; ``block_start`` is the offset of a line's block.
    """
    return (
        reader.option("recursiveFileLookup", True)
        .text(str(folder))
        .select(
            col("_metadata.file_path").alias("source_file"),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("line_text"),
        )
    )


def filter_header_candidates(lines: DataFrame) -> DataFrame:
    """Filter a line table to a subset containing every file's first line, without reading text.

    The predicate is pushed down to the Parquet scan, which skips the rest of each long file.
    """
    first_lines_df = lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    return lines.where(
        col("line_no") <= first_lines_df.agg(F.max("line_no")).first()[0]
    )


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write a line table ``(file_id, line_no, line_text)`` back to one text file per file_id.

    A file too large for one task is split into volumes, each starting with the file's header.
    The loader treats the volumes as one file and excludes the repeated headers from its counts.
    """
    window = Window.partitionBy("file_id", "volume").orderBy("line_no")
    # Readers strip one leading byte order mark (BOM), so prepend another to preserve the original.
    has_bom = (row_number().over(window) == 1) & col("line_text").startswith(
        _BYTE_ORDER_MARK
    )
    line_text = concat(when(has_bom, _BYTE_ORDER_MARK).otherwise(""), "line_text")
    sorted_df = (
        _split_into_volumes(lines)
        .withColumn("line_text", line_text)
        .sortWithinPartitions("file_id", "volume", "line_no")
        .drop("line_no")
    )
    # A session-wide limit on records per file would start new files without a header.
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(
        "file_id", "volume"
    ).text(folder)


def _split_into_volumes(lines: DataFrame) -> DataFrame:
    """Assign each line a ``volume`` and copy the header into every volume after volume 0."""
    rows_per_task = ROWS_PER_TASK.get(lines.sparkSession)
    min_line_no, max_line_no = lines.agg(F.min("line_no"), F.max("line_no")).first()
    if min_line_no is None or max_line_no - min_line_no < rows_per_task:
        return lines.withColumn("volume", lit(0))

    chunked_df = lines.withColumn("stretch", expr(f"line_no div {rows_per_task}"))
    volume_index = (
        row_number().over(Window.partitionBy("file_id").orderBy("stretch")) - 1
    )
    starts_df = chunked_df.groupBy("file_id", "stretch").agg(
        F.min("line_no").alias("line_no")
    )
    volumes_df = materialize(starts_df.withColumn("volume", volume_index)).for_join()
    headers_df = filter_header_candidates(lines).join(
        volumes_df.where("volume = 0"), ["file_id", "line_no"], "semi"
    )
    header_copies_df = headers_df.join(
        volumes_df.where("volume > 0").select("file_id", "volume"), "file_id"
    )
    volume_lines_df = chunked_df.join(
        volumes_df.drop("line_no"), ["file_id", "stretch"]
    )
    return volume_lines_df.drop("stretch").unionByName(header_copies_df)


def _extract_partition_value(group: int) -> Column:
    path_suffix = substring_index("source_file", "/", -3)
    return regexp_extract(
        path_suffix, r"^file_id=(-?\d+)/volume=(\d+)/", group
    ).try_cast("long")


def restored_file_id() -> Column:
    """Extract ``file_id`` from a ``source_file`` written by ``restore_files``; null otherwise."""
    return _extract_partition_value(1).alias("file_id")


def volume_number() -> Column:
    """Extract the volume number from a restored ``source_file``; 0 for any other file."""
    return coalesce(_extract_partition_value(2), lit(0))


def original_file_name() -> Column:
    """Return the archived ``file_id`` of a restored file, falling back to ``source_file``."""
    return coalesce(restored_file_id().cast("string"), "source_file")
