"""Persist and extend dictionaries, and write dictionary-encoded records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from kerbside.errors import ReconciliationError
from kerbside.operators.dictionary import (
    count_values,
    extend_dictionaries,
    fit_dictionaries,
    index_records,
)
from kerbside.operators.versions import deduplicate_messages, with_sent_day
from kerbside.presets import DICTIONARY_FIELDS
from kerbside.sources.scratch import scratch_scope
from kerbside.sources.sizing import Measured
from kerbside.sources.store import Commit, Store


def store_dictionaries(
    store: Store, records_df: DataFrame, origin: str = "record table"
) -> Measured:
    """Stage: fit and write ``dictionaries``, and return them as loaded from the store.

    ``origin`` identifies the input dataset; stored dictionaries from another origin are rejected.
    """

    def fit_and_write(commit: Commit) -> None:
        commit.write("dictionaries", fit_dictionaries(records_df))

    store.once("dictionaries", fit_and_write, origin)
    return store.measured("dictionaries")


def store_loaded_dictionaries(store: Store) -> Measured:
    """Stage: fit and write ``dictionaries`` for the loaded ``records``."""
    return store_dictionaries(store, store.read("records"), origin="loaded files")


def check_indices(indexed_df: DataFrame, dictionaries: Measured) -> None:
    """Raise ``ReconciliationError`` if any index does not decode to its original value."""
    entry_structs = (
        struct(
            lit(field).alias("field"),
            col(field).alias("value"),
            col(f"{field}_index").cast("long").alias("idx"),
        )
        for field in DICTIONARY_FIELDS
    )
    used_entries_df = indexed_df.select(inline(array(*entry_structs))).distinct()
    if mismatch := used_entries_df.join(
        dictionaries.for_join(), used_entries_df.columns, "left_anti"
    ).first():
        raise ReconciliationError(
            f"an index doesn't decode to its text: {mismatch.asDict()}"
        )


def index_loaded(store: Store) -> None:
    """Stages: fit dictionaries to the loaded ``records``, and write ``indexed_records``.

    The indexed records are validated against the dictionaries before they are committed.
    """
    records_df = store.read("records")
    dictionaries = store_loaded_dictionaries(store)

    def index_and_validate(commit: Commit) -> None:
        values_df = records_df.select("source_file", "line_id", *DICTIONARY_FIELDS)
        indexed = commit.write(
            "indexed_records", index_records(values_df, dictionaries, "line_id")
        )
        check_indices(indexed.frame, dictionaries)

    store.once("index", index_and_validate)


def extend_stored_dictionaries(store: Store, updates_df: DataFrame) -> Measured:
    """Merge the values from a batch of updates into ``extended_dictionaries``.

    The table is initialized from the fitted ``dictionaries``, which are left unchanged for the jobs
    that use them. ``counted_updates`` tracks already merged messages to prevent double counting.
    """
    extended_table = "extended_dictionaries"
    current_df = store.read(
        extended_table if extended_table in store.tables else "dictionaries"
    )
    messages_df = with_sent_day(updates_df).select(
        "update_id", "sent_day", *DICTIONARY_FIELDS
    )
    with scratch_scope(store.spark), store.commit() as commit:
        new_messages_df = deduplicate_messages(store, "counted_updates", messages_df)
        value_counts = count_values(
            commit.append("counted_updates", new_messages_df).frame
        )
        return commit.write(
            extended_table, extend_dictionaries(current_df, value_counts)
        )
