"""Dictionary encoding: map each distinct string value of a field to an index.

A set of dictionaries is stored as one table ``(field, value, idx, row_count)``. It is never
collected, because free-text fields such as location have unbounded cardinality. Nulls are treated
as empty strings, and strings are compared and sorted by code point.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, broadcast, coalesce, col, count, desc, lit

from kerbside.errors import UnseenValueError
from kerbside.functions.encoders import UNKNOWN, text_or_empty
from kerbside.operators.lookup import join_small_to_large, join_lookup
from kerbside.operators.ranking import with_position
from kerbside.presets import DICTIONARY_FIELDS
from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row ``(*keep, field, value)`` per record and field."""
    unpivoted_df = df.unpivot(list(keep), list(fields), "field", "value")
    return unpivoted_df.withColumn("value", text_or_empty("value"))


def count_values(df: DataFrame, fields: Sequence[str] = DICTIONARY_FIELDS) -> DataFrame:
    """Compute the ``row_count`` per ``field`` and ``value`` in a single pass."""
    values_df = unpivot_fields(df, fields)
    return values_df.groupBy("field", "value").agg(count("*").alias("row_count"))


def rank_by_frequency(counts_df: DataFrame) -> DataFrame:
    """Index each field's values from 0 by descending frequency, breaking ties by value."""
    order_by = [desc("row_count"), asc("value")]
    ranked_df = with_position(materialize(counts_df), "field", order_by, "idx")
    return ranked_df.select("field", "value", "idx", "row_count")


def fit_dictionaries(
    df: DataFrame, fields: Sequence[str] = DICTIONARY_FIELDS
) -> DataFrame:
    """Fit frequency-ordered dictionaries for all fields at once."""
    return rank_by_frequency(count_values(df, fields))


def _get_field_entries(
    dictionaries: Measured, field: str, key: Column, result: Column
) -> Measured:
    entries_df = dictionaries.frame.where(col("field") == field)
    return dictionaries.bounding(entries_df.select(key, result, "row_count"))


def _build_lookup_dictionaries(
    df: DataFrame, fields: Sequence[str], indices_df: DataFrame
) -> Measured:
    """Build dictionaries of only the values in ``df``, with ``idx`` from ``indices_df`` or null.

    Counts are recomputed because a value may be frequent only in ``df``.
    """
    join_keys = ["field", "value"]
    counts = materialize(count_values(df, fields))
    return materialize(
        join_small_to_large(
            counts, indices_df.select(*join_keys, "idx"), join_keys, "left"
        )
    )


def index_records(
    df: DataFrame,
    dictionaries: Measured,
    row_key: str,
    fields: Sequence[str] = DICTIONARY_FIELDS,
) -> DataFrame:
    """Add ``<field>_index`` to the records that the dictionaries were fitted on."""
    for field in fields:
        entries = _get_field_entries(
            dictionaries, field, col("value"), col("idx").cast("double")
        )
        df = join_lookup(df, text_or_empty(field), entries, f"{field}_index", row_key)
    return df


def fit_and_index(
    df: DataFrame, row_key: str, fields: Sequence[str] = DICTIONARY_FIELDS
) -> DataFrame:
    """Fit single-use dictionaries on ``df`` and apply them to add ``<field>_index``."""
    return index_records(df, materialize(fit_dictionaries(df, fields)), row_key, fields)


def index_new_records(
    df: DataFrame,
    dictionaries: Measured,
    row_key: str,
    fields: Sequence[str] = DICTIONARY_FIELDS,
    strict: bool = False,
) -> DataFrame:
    """Add ``<field>_index`` to new records, counting each row's null indices in ``unseen_fields``.

    If ``strict``, a value missing from the dictionaries raises ``UnseenValueError`` instead.
    """
    if strict or not dictionaries.fits_broadcast:
        dictionaries = _build_lookup_dictionaries(df, fields, dictionaries.frame)
    if strict and (unseen := dictionaries.frame.where(col("idx").isNull()).first()):
        raise UnseenValueError(
            f"the {unseen['field']} dictionary lacks {unseen['value']!r}"
        )

    unseen_flags = (col(f"{field}_index").isNull().cast("int") for field in fields)
    indexed_df = index_records(df, dictionaries, row_key, fields)
    return indexed_df.withColumn("unseen_fields", reduce(operator.add, unseen_flags))


def decode_indices(
    indexed_df: DataFrame,
    dictionaries: Measured,
    row_key: str,
    fields: Sequence[str] = DICTIONARY_FIELDS,
) -> DataFrame:
    """Add ``<field>_decoded`` by mapping each ``<field>_index`` back to its string value."""
    for field in fields:
        entries = _get_field_entries(dictionaries, field, col("idx"), col("value"))
        index = col(f"{field}_index").cast("long")
        indexed_df = join_lookup(
            indexed_df, index, entries, f"{field}_decoded", row_key
        )
    return indexed_df


def extend_dictionaries(dictionaries_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Merge value counts into the dictionaries, preserving existing indices.

    Incoming counts accumulate in ``new_count``; ``row_count`` keeps its value from the original
    fit. Unseen values get their field's next indices in descending order of frequency.
    """
    if "new_count" not in dictionaries_df.columns:
        dictionaries_df = dictionaries_df.withColumn("new_count", lit(0).cast("long"))
    incoming = materialize(counts_df.withColumnRenamed("row_count", "delivered"))
    join_keys = ["field", "value"]
    existing_df = dictionaries_df.join(incoming.for_join(), join_keys, "left").select(
        *join_keys,
        "idx",
        "row_count",
        (col("new_count") + coalesce("delivered", lit(0))).alias("new_count"),
    )

    unseen = incoming.bounding(
        join_small_to_large(incoming, dictionaries_df, join_keys, "left_anti")
    )
    # Safe to broadcast: one row per field.
    sizes_df = broadcast(dictionaries_df.groupBy("field").agg(count("*").alias("size")))
    new_entries_df = (
        with_position(unseen, "field", [desc("delivered"), asc("value")], "place")
        .join(sizes_df, "field", "left")
        .select(
            *join_keys,
            (coalesce("size", lit(0)) + col("place")).alias("idx"),
            lit(0).cast("long").alias("row_count"),
            col("delivered").alias("new_count"),
        )
    )
    return existing_df.unionByName(new_entries_df)


def with_sorted_positions(
    df: DataFrame, fields: Sequence[str], row_key: str
) -> DataFrame:
    """Add ``<field>_code``: the number of records whose value sorts before this record's.

    Only the distinct values are sorted, each weighted by its row count.
    """
    counts = materialize(count_values(df, fields))
    positions = materialize(
        with_position(counts, "field", [asc("value")], "idx", weight=col("row_count"))
    )
    for field in fields:
        entries = _get_field_entries(positions, field, col("value"), col("idx"))
        df = join_lookup(df, text_or_empty(field), entries, f"{field}_code", row_key)
    return df


def with_list_positions(
    df: DataFrame, fields: Sequence[str], vocabulary_df: DataFrame, row_key: str
) -> DataFrame:
    """Add ``<field>_position``: the value's index in the sorted vocabulary, or -1 if absent.

    ``vocabulary_df`` must have one column. Duplicates, nulls and single-space values are dropped.
    """
    value = col("value")
    position = col("idx").cast("int")
    distinct_df = vocabulary_df.toDF("value").where(value != " ").distinct()
    vocabulary = materialize(distinct_df.withColumn("field", lit("")))
    ranked_df = with_position(vocabulary, "field", [value], "idx")
    for field in fields:
        if vocabulary.fits_broadcast:
            entries = vocabulary.bounding(ranked_df.select(value, position, lit(0)))
        else:
            lookup = _build_lookup_dictionaries(
                df, [field], ranked_df.withColumn("field", lit(field))
            )
            entries = _get_field_entries(lookup, field, value, position)
        df = join_lookup(df, col(field), entries, f"{field}_position", row_key)
    return df.fillna(UNKNOWN, [f"{field}_position" for field in fields])
