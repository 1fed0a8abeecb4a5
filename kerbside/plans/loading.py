"""Queries that ingest and audit source files, union record tables and apply updates."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.functions.parsing import EXPORT, QUOTED_CSV, Layout
from kerbside.jobs.analysis import analyze_files
from kerbside.jobs.loading import load_files, merge_updates, restore_archive
from kerbside.operators.ingest import (
    get_accepted_records,
    mark_table_headers,
    get_rejected_lines,
)
from kerbside.operators.line_audit import (
    audit_files,
    validate_files,
    find_shifted_records,
)
from kerbside.schema import RECORD_FIELDS
from kerbside.sources.store import Store
from kerbside.sources.tables import read_table
from kerbside.sources.text_files import restored_file_id


def _ingest(store: Store, input_dir: str, layout: Layout, strict: bool) -> DataFrame:
    load_files(store, input_dir, layout, strict)
    return store.read("records").select(restored_file_id(), *RECORD_FIELDS)


def _read_marked_lines(
    spark: SparkSession, data_dir: str, table: str = "stop_lines"
) -> DataFrame:
    return mark_table_headers(read_table(spark, data_dir, table))


def ingest_stop_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the semicolon-delimited exports into the record table, quarantining malformed lines."""
    store = Store(spark, output, data_dir)
    return _ingest(store, restore_archive(store), EXPORT, strict)


def ingest_quoted_csv(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the quoted CSV files into the record table, quarantining malformed lines."""
    store = Store(spark, output, data_dir)
    return _ingest(store, restore_archive(store, "stop_csv_lines"), QUOTED_CSV, strict)


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each rejected export line with its location and reason so it can be corrected."""
    rejected_df = get_rejected_lines(_read_marked_lines(spark, data_dir))
    columns = ["file_id", "line_no", "reason", "field_count", "line_text"]
    return (
        Store(spark, output, data_dir)
        .write("rejected_lines", rejected_df.select(columns))
        .frame
    )


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headers, accepted records, rejected lines and duplicates in each export file."""
    return audit_files(_read_marked_lines(spark, data_dir), "file_id")


def strict_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export file would fail a strict run, and at which line and field."""
    return validate_files(_read_marked_lines(spark, data_dir), "file_id")


def shifted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted records with fields shifted by an extra semicolon, and recover their values."""
    output_fields = ["state", "vehicle_type", "year", "race", "gender"]
    return find_shifted_records(
        _read_marked_lines(spark, data_dir), ["file_id", "line_no"], output_fields
    )


def union_record_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the stored records and both file formats into one table, keeping duplicates.

    Missing values are represented as empty strings for every source.
    """
    sources = {
        "stops": read_table(spark, data_dir, "stops").fillna(""),
        "stop_lines": get_accepted_records(_read_marked_lines(spark, data_dir), EXPORT),
        "stop_csv_lines": get_accepted_records(
            _read_marked_lines(spark, data_dir, "stop_csv_lines"), QUOTED_CSV
        ),
    }
    tagged_dfs = (
        records.select(lit(name).alias("source_table"), *RECORD_FIELDS)
        for name, records in sources.items()
    )
    combined_df = reduce(DataFrame.unionByName, tagged_dfs)
    return Store(spark, output, data_dir).write("all_records", combined_df).frame


def merge_stop_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected records into the stored records and return the current table."""
    store = Store(spark, output, data_dir)
    updates = read_table(spark, data_dir, "stop_updates")
    return (
        merge_updates(store, store.read_source("stops"), updates)
        .current()
        .drop("changed_at")
    )


def full_analysis_run(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run or resume the full analysis of the export files and return each output's row count."""
    store = Store(spark, output, data_dir)
    return analyze_files(store, restore_archive(store), strict=strict)
