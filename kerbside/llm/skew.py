"""Partitioning and join helpers for handling data skew."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kerbside.limits import BROADCAST_BYTES, ROWS_PER_TASK
from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured

# Salt at most the N most frequent keys. Any key beyond those has less than 1/N of the rows.
_MAX_SALTED_KEYS = 100_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise run in a few tasks."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def coalesce_by_row_count(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce partitions to reduce task overhead for cheap operations on small tables."""
    return df.coalesce(
        max(1, math.ceil(10 * max_rows / ROWS_PER_TASK.get(df.sparkSession)))
    )


def join_skewed(
    df: DataFrame, lookup: Measured, key: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` join that tolerates any key skew among distinct rows of ``df``.

    Broadcasts ``lookup`` if it fits. Otherwise uses a salted join, which needs an extra scan of the
    join keys in ``df``.
    """
    if lookup.fits_broadcast:
        return df.join(broadcast(lookup.frame), key, how)
    return join_salted(df, lookup, key, how)


def join_salted(
    df: DataFrame,
    lookup: Measured,
    key: str,
    how: str = "inner",
    keys: Measured | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their ``lookup`` rows for each salt.

    ``keys``, if given, must have the same join keys as ``df`` and should be cheaper to count.
    """
    spark = df.sparkSession
    broadcast_row_limit = (
        BROADCAST_BYTES.get(spark) * lookup.rows // max(lookup.size, 1)
    )
    rows_per_salt = max(1, min(ROWS_PER_TASK.get(spark), broadcast_row_limit))
    if keys and keys.rows <= rows_per_salt:
        return df.join(lookup.frame, key, how)
    hot_keys = materialize(
        (keys.frame if keys else df)
        .groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias("lanes"))
        .where(col("lanes") > 1)
        .orderBy(desc("lanes"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    if not hot_keys.rows:
        return df.join(lookup.frame, key, how)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(broadcast(hot_keys.frame), key, "left")
        return with_salt_counts.withColumn("lane", salt).drop("lanes")

    num_salts = coalesce("lanes", lit(1))
    salted = with_salt(df, pmod(xxhash64(*df.columns), num_salts))
    replicated = with_salt(lookup.frame, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "lane"], how).drop("lane")


def attach(df: DataFrame, key: str, lookup: Measured, output_column: str) -> DataFrame:
    """Add ``output_column`` from a (key, value) lookup table, with null for unmatched keys."""
    return join_skewed(
        df, lookup.bounding(lookup.frame.toDF(key, output_column)), key, "left"
    )
