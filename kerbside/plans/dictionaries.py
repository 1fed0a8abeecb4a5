"""Queries that build dictionaries for the free-text fields and use them to encode records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.functions.vectors import one_hot
from kerbside.jobs.indexing import (
    extend_stored_dictionaries,
    index_loaded,
    store_dictionaries,
)
from kerbside.jobs.loading import load_files, restore_archive
from kerbside.operators.dictionary import (
    decode_indices,
    fit_dictionaries,
    index_new_records,
    index_records,
    with_list_positions,
    with_sorted_positions,
)
from kerbside.operators.sketches import estimate_distinct, estimate_frequent
from kerbside.presets import DICTIONARY_FIELDS
from kerbside.sources.scratch import materialize
from kerbside.sources.store import Store
from kerbside.sources.tables import read_table
from kerbside.sources.text_files import restored_file_id


def _field_columns(*suffixes: str) -> list[str]:
    return [field + suffix for field in DICTIONARY_FIELDS for suffix in suffixes]


def dictionary_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store the frequency dictionaries of the seven free-text fields."""
    store = Store(spark, output, data_dir)
    return store_dictionaries(store, store.read_source("stops")).frame


def index_stop_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the export files, fit dictionaries to them, and index every record."""
    store = Store(spark, output, data_dir)
    load_files(store, restore_archive(store), strict=strict)
    index_loaded(store)
    return store.read("indexed_records").select(
        restored_file_id(), *_field_columns("", "_index")
    )


def dictionary_apply(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Index each update message with the stored dictionaries.

    An unseen value gets a null index, or fails the run if ``strict`` is set.
    """
    store = Store(spark, output, data_dir)
    dictionaries = store_dictionaries(store, store.read_source("stops"))
    updates_df = read_table(spark, data_dir, "stop_updates")
    messages = updates_df.select("update_id", "row_id", *DICTIONARY_FIELDS).distinct()
    indexed_df = index_new_records(messages, dictionaries, "update_id", strict=strict)
    return indexed_df.drop(*DICTIONARY_FIELDS)


def dictionary_invert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store only the records' indices, then decode them back to text with the dictionaries."""
    store = Store(spark, output, data_dir)
    raw_df = store.read_source("stops").select("row_id", *DICTIONARY_FIELDS)
    dictionaries = store_dictionaries(store, raw_df)
    indexed_df = index_records(raw_df, dictionaries, "row_id").drop(*DICTIONARY_FIELDS)
    decoded_df = decode_indices(
        store.write("indices", indexed_df).frame, dictionaries, "row_id"
    )
    return decoded_df.select("row_id", *_field_columns("_index", "_decoded"))


def dictionary_extend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the update batch's values into the stored dictionaries, preserving existing indices."""
    store = Store(spark, output, data_dir)
    store_dictionaries(store, store.read_source("stops"))
    extended = extend_stored_dictionaries(
        store, read_table(spark, data_dir, "stop_updates")
    )
    return extended.frame.withColumnRenamed("row_count", "old_count")


def one_hot_dl_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each record's licence state, most frequent first, dropping the last category."""
    states_df = read_table(spark, data_dir, "stops").select("row_id", "dl_state")
    dictionary = materialize(fit_dictionaries(states_df, ["dl_state"]))
    one_hot_vector = one_hot(col("dl_state_index"), dictionary.rows).alias("one_hot")
    indexed_df = index_records(states_df, dictionary, "row_id", ["dl_state"])
    return indexed_df.select("row_id", "dl_state_index", one_hot_vector)


def state_list_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the three state fields as indices into the sorted state list, or -1 if unknown."""
    fields = ["state", "driver_state", "dl_state"]
    states_df = read_table(spark, data_dir, "stops").select("row_id", *fields)
    known_states_df = read_table(spark, data_dir, "state_list")
    return with_list_positions(states_df, fields, known_states_df, "row_id").drop(
        *fields
    )


def sorted_position_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode state and location as the index of the value's first occurrence in the sorted column."""
    fields = ["state", "location"]
    raw_df = read_table(spark, data_dir, "stops").select("row_id", *fields)
    return with_sorted_positions(raw_df, fields, "row_id").drop(*fields)


def approx_dictionary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dictionary's cardinality without fitting it."""
    return estimate_distinct(read_table(spark, data_dir, "stops"), DICTIONARY_FIELDS)


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Estimate each dictionary field's most frequent values without counting the long tail."""
    return estimate_frequent(
        read_table(spark, data_dir, "stops"), DICTIONARY_FIELDS, share
    )
