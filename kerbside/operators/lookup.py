"""Skew-resistant joins between a large table and a lookup table of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when, xxhash64

from kerbside.limits import BROADCAST_BYTES
from kerbside.sources.sizing import Measured, row_bytes_sql


def join_lookup(
    df: DataFrame, key: Column, lookup: Measured, output_col: str, id_col: str
) -> DataFrame:
    """Add ``output_col`` with the lookup result for each row's ``key``, or null if unmatched.

    ``lookup`` has the columns ``(key, result, row_count)``, where keys are unique and row_count
    is the key's frequency in ``df``. ``id_col`` uniquely identifies each row of ``df``.

    A lookup table within the broadcast limit is broadcast, so ``df`` is not shuffled. Otherwise
    only the hot keys are broadcast, and the remaining keys use a shuffle join.
    """
    lookup_df = lookup.frame.toDF("entry_key", output_col, "entry_rows")

    def left_join(left: DataFrame, right: DataFrame, *conditions: Column) -> DataFrame:
        return left.join(
            right.drop("entry_rows"), [key == col("entry_key"), *conditions], "left"
        )

    threshold = (
        0 if lookup.fits_broadcast else _get_broadcast_frequency_threshold(lookup_df)
    )
    if not threshold:
        return left_join(df, broadcast(lookup_df)).drop("entry_key")

    is_hot_key = col("entry_rows") >= threshold
    is_resolved = col("settled")
    broadcast_joined_df = (
        left_join(df, broadcast(lookup_df.where(is_hot_key)))
        .withColumn("settled", col("entry_key").isNotNull() | key.isNull())
        .withColumnRenamed(output_col, "frequent_result")
        .drop("entry_key")
    )
    # Salt the join to spread already resolved rows evenly; their matches in this join are ignored.
    salt = when(is_resolved, xxhash64(id_col)).otherwise(xxhash64(key))
    return (
        left_join(
            broadcast_joined_df,
            lookup_df.where(~is_hot_key),
            salt == xxhash64("entry_key"),
        )
        .withColumn(
            output_col,
            when(is_resolved, col("frequent_result")).otherwise(col(output_col)),
        )
        .drop("entry_key", "settled", "frequent_result")
    )


def _get_broadcast_frequency_threshold(lookup_df: DataFrame) -> int:
    """Return the minimum key frequency for an entry to be broadcast, or 0 if all entries fit.

    At most n keys can each account for more than 1/n of all rows. Setting n to the broadcast
    limit divided by the largest entry size therefore bounds the size of the broadcast.
    """
    limit_bytes = BROADCAST_BYTES.get(lookup_df.sparkSession)
    entry_bytes = expr(row_bytes_sql(lookup_df.schema))
    total_bytes, max_entry_bytes, total_rows = lookup_df.agg(
        F.sum(entry_bytes), F.max(entry_bytes), F.sum("entry_rows")
    ).first()
    if total_bytes is None or total_bytes <= limit_bytes:
        return 0
    return total_rows // max(limit_bytes // max_entry_bytes, 1) + 1


def join_small_to_large(
    small_table: Measured, large_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join whose right side may be far larger than its left.

    These joins can't broadcast the left side, so they would shuffle all of ``large_df``. If
    ``small_table`` fits the broadcast limit, a broadcast semi join prefilters ``large_df``.
    """
    if small_table.fits_broadcast:
        large_df = large_df.join(small_table.for_join(), join_keys, "left_semi")
    return small_table.frame.join(large_df, join_keys, how)
