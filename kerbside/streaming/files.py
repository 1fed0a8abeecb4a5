"""Streaming jobs that process new files in a landing folder. ``lines`` is from ``watch_files``."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.parsing import EXPORT, Layout
from kerbside.jobs.loading import LINE_LOCATION_SCHEMA, load_lines
from kerbside.operators.dictionary import count_values, rank_by_frequency
from kerbside.operators.ingest import mark_file_headers, record_columns, split_lines
from kerbside.presets import DICTIONARY_FIELDS
from kerbside.sources.store import Commit, Store
from kerbside.streaming.runner import process_available_batches


def ingest_arrivals(
    store: Store, lines: DataFrame, layout: Layout = EXPORT
) -> DataFrame:
    """Append the new files to ``records`` and ``rejected_lines``, and return all records."""
    fields_ddl = ", ".join(f"{name} string" for name in layout.kept)
    schemas = {"records": f"{LINE_LOCATION_SCHEMA}, {fields_ddl}"}
    # Registering as the "load" stage prevents a batch load from ingesting the same files again.
    store.declare("load", schemas, "a stream", layout)
    process_available_batches(
        "ingest", lines, store, partial(load_lines, layout=layout)
    )
    return store.read("records")


def refresh_dictionaries(
    store: Store, lines: DataFrame, layout: Layout = EXPORT
) -> DataFrame:
    """Count the values in the new files and return the updated ``dictionaries`` for all files.

    Each batch only appends its own counts. Any count can change every index, so the dictionaries
    are re-ranked only once, after the stream is drained.
    """
    schemas = {
        "dictionaries": "field string, value string, idx bigint, row_count bigint",
        "new_counts": "field string, value string, row_count bigint",
    }
    store.declare("dictionaries", schemas, "a stream", layout)

    def append_counts(commit: Commit, batch_df: DataFrame) -> None:
        parsed_df = split_lines(batch_df, layout).select("*", *record_columns(layout))
        flagged_df = mark_file_headers(parsed_df, "reason", *DICTIONARY_FIELDS)
        commit.append(
            "new_counts",
            count_values(flagged_df.where("reason IS NULL AND NOT is_header")),
        )

    process_available_batches("dictionaries", lines, store, append_counts)
    if store.segments("new_counts"):
        counts_df = (
            store.read("dictionaries")
            .drop("idx")
            .unionByName(store.read("new_counts"))
            .groupBy("field", "value")
            .agg(F.sum("row_count").alias("row_count"))
        )
        with store.commit() as commit:
            commit.write("dictionaries", rank_by_frequency(counts_df))
            commit.clear("new_counts")
    return store.read("dictionaries")
