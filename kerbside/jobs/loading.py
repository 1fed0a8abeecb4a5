"""Ingest input files into a store and upsert corrections into a stored record table."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, when

from kerbside.errors import StoreConflictError
from kerbside.functions.parsing import EXPORT, Layout
from kerbside.operators.encode import first_failure, raise_on_failures
from kerbside.operators.ingest import (
    summarize_blocks,
    with_line_ids,
    mark_block_headers,
    record_columns,
    split_lines,
    with_line_numbers,
)
from kerbside.operators.line_audit import short_line_failure
from kerbside.operators.versions import (
    VERSION_COLUMNS,
    VersionedTable,
    with_initial_version,
)
from kerbside.schema import RECORD_FIELDS
from kerbside.sources.scratch import materialize, scratch_scope
from kerbside.sources.store import Commit, Store
from kerbside.sources.tables import read_table
from kerbside.sources.text_files import (
    original_file_name,
    read_lines,
    restore_files,
    volume_number,
)

LINE_LOCATION_SCHEMA = (
    "source_file string, block_start bigint, line_id bigint, line_digest bigint"
)
_LINE_LOCATION_COLUMNS = [
    column.split()[0] for column in LINE_LOCATION_SCHEMA.split(", ")
]

# Heuristic: headers contain names, while records start with a date. A miss only costs time.
_RECORD_PREFIX_PATTERN = "^.{0,9}[0-9]"

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def load_lines(commit: Commit, lines: DataFrame, layout: Layout = EXPORT) -> None:
    """Append the lines of complete files to ``records`` and ``rejected_lines`` in a single scan.

    A task reading the middle of a file can't see its header, so the scan stages the few lines that
    don't look like records and classifies them afterwards. The remaining lines are filtered too,
    from the Parquet just written, only if a header was misclassified as a record.

    ``line_id`` is unique within the store, and ``line_blocks`` maps it to the line's position in
    its file. The ``lines`` note tracks total line and header counts for reconciliation.
    """
    store = commit.store
    reject_cols = ["reason", "field_count", "line_text"]
    cols_by_table = {
        "records": [*_LINE_LOCATION_COLUMNS, *layout.kept],
        "rejected_lines": [*_LINE_LOCATION_COLUMNS, *reject_cols],
    }
    target_table = when(col("reason").isNull(), "records").otherwise("rejected_lines")
    lines_with_ids_df = with_line_ids(lines, store.note("next_line_id", 0))
    parsed_df = split_lines(lines_with_ids_df, layout).select(
        *_LINE_LOCATION_COLUMNS, *reject_cols, *record_columns(layout)
    )
    initial_route = when(
        col("line_text").rlike(_RECORD_PREFIX_PATTERN), target_table
    ).otherwise("aside")
    staged_segments = commit.write_routed(
        parsed_df, initial_route, cols_by_table | {"aside": parsed_df.columns}
    )
    staged_dfs = {
        name: store.read_segments([segment], schema).frame.withColumn("part", lit(name))
        for name, (schema, segment) in staged_segments.items()
    }

    all_lines_df = reduce(_union, staged_dfs.values())
    starts_with_header_candidate = min_by(col("part") == "aside", "line_id").alias(
        "opens_aside"
    )
    blocks = commit.append(
        "line_blocks", summarize_blocks(all_lines_df, starts_with_header_candidate)
    )
    is_first_block = col("block_start") == 0
    missed_header_count, added_header_count, next_line_id = blocks.frame.agg(
        count_if(is_first_block & ~col("opens_aside")),
        count_if(is_first_block & (volume_number() > 0)),
        F.max(col("first_id") + col("line_count")),
    ).first()

    candidates_df = mark_block_headers(
        all_lines_df if missed_header_count else staged_dfs["aside"], blocks
    )
    final_segments = (
        []
        if missed_header_count
        else [(name, staged_segments[name]) for name in cols_by_table]
    )
    final_segments += commit.write_routed(
        candidates_df.where("NOT is_header"), target_table, cols_by_table
    ).items()
    for name, (schema, segment) in final_segments:
        commit.extend(name, schema, segment)

    line_count = (
        sum(segment.rows for _, segment in staged_segments.values())
        - added_header_count
    )
    header_count = line_count - sum(segment.rows for _, (_, segment) in final_segments)
    previous_counts = store.note("lines", {"all": 0, "headers": 0})
    commit.note(
        "lines",
        {
            "all": previous_counts["all"] + line_count,
            "headers": previous_counts["headers"] + header_count,
        },
    )
    commit.note("next_line_id", next_line_id or store.note("next_line_id", 0))


def load_files(
    store: Store, input_dir: str, layout: Layout = EXPORT, strict: bool = False
) -> None:
    """Stage: load every file under ``input_dir`` into ``records`` and ``rejected_lines``.

    If ``strict`` is set, run ``check_loaded`` to fail fast before any downstream processing.
    """

    def load(commit: Commit) -> None:
        load_lines(commit, read_lines(store.spark.read, input_dir), layout)

    store.pin_input(input_dir)
    store.once("load", load, str(input_dir), layout)
    if strict:
        check_loaded(store)


def check_loaded(store: Store) -> None:
    """Raise ``UnreadableValueError`` for the first line that is too short or can't be encoded."""
    if not store.segments("line_blocks"):
        return
    short_lines_df = store.read("rejected_lines").select(
        *_LINE_LOCATION_COLUMNS, short_line_failure().alias("failure")
    )
    checked_records_df = store.read("records").select(
        *_LINE_LOCATION_COLUMNS, first_failure().alias("failure")
    )
    failures_df = short_lines_df.union(checked_records_df).where("failure IS NOT NULL")
    numbered_df = with_line_numbers(failures_df, store.measured("line_blocks"))
    report_df = numbered_df.select(
        original_file_name().alias("file"), "line_no", "failure.*"
    )
    raise_on_failures(report_df.orderBy("file", "line_no"))


def restore_archive(store: Store, table: str = "stop_lines") -> str:
    """Stage: restore text files from a source line table and return their directory."""
    lines_df = store.read_source(table)
    store.once(
        "restore",
        lambda commit: restore_files(lines_df, commit.attach("restored")),
        table,
    )
    return store.attachment("restored")


def restore_arrivals(store: Store, table: str = "stop_lines") -> list[str]:
    """Incrementally restore new files from a growing line table into ``arrivals``.

    Returns the names of all completed directories there. Files are expected to arrive complete, so
    ``StoreConflictError`` is raised if a file's line count has changed since it was restored.
    """
    lines_df = read_table(store.spark, store.note("source"), table)
    store.declare(
        "arrivals", {"arrived_files": "file_id bigint, line_count bigint"}, table
    )
    known_files_df = store.read("arrived_files").withColumnRenamed(
        "line_count", "known_count"
    )
    line_counts_df = lines_df.groupBy("file_id").agg(count("*").alias("line_count"))
    with scratch_scope(store.spark):
        joined_df = line_counts_df.join(known_files_df, "file_id", "left")
        pending_files = materialize(
            joined_df.where("line_count IS DISTINCT FROM known_count")
        )
        if changed_file := pending_files.frame.where("known_count IS NOT NULL").first():
            raise StoreConflictError(
                f"file {changed_file.file_id} has changed since it was loaded"
            )
        if pending_files.rows or not store.note("arrivals"):
            with store.commit() as commit:
                output_dir = commit.attach("arrivals")
                restore_files(
                    lines_df.join(pending_files.for_join(), "file_id", "left_semi"),
                    output_dir,
                )
                commit.append("arrived_files", pending_files.frame.drop("known_count"))
                commit.note(
                    "arrivals",
                    [*store.note("arrivals", []), output_dir.rpartition("/")[2]],
                )
    return store.note("arrivals")


def merge_updates(
    store: Store, records: DataFrame, updates_df: DataFrame
) -> VersionedTable:
    """Upsert a batch of updates into ``merged_records``, which is initialized from ``records``."""
    columns = [*VERSION_COLUMNS, *RECORD_FIELDS]
    table = VersionedTable(store, "merged_records")
    table.create(with_initial_version(records).select(columns))
    with store.commit() as commit:
        table.upsert(commit, updates_df.select(columns))
    table.compact_if_due()
    return table
