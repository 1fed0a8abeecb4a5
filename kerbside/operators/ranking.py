"""Ranking within groups that may be too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from kerbside.limits import ROWS_PER_TASK
from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured

_NUM_SALT_BUCKETS = 256


def salt_key() -> Column:
    """Return a salt column that spreads per-task partial results across reducers."""
    return (spark_partition_id() % _NUM_SALT_BUCKETS).alias("lane")


def _exclusive_running_sum(weight: Column, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(cumulative_window) - weight


def with_position(
    table: Measured,
    group_col: str,
    order_by: Sequence[Column],
    output_col: str,
    weight: Column | None = None,
    fewest_slices: int = 1,
) -> DataFrame:
    """Add each row's zero-based position in its group; ``order_by`` must leave no ties.

    With a ``weight``, each row occupies that many positions. ``fewest_slices`` is the minimum
    partition count, which spreads a skewed group across tasks even if the table would fit in one.

    A large table is range-partitioned. Each partition is numbered independently and then offset
    by the total weight of the preceding partitions. The partitions are materialized first,
    because their boundaries are sampled and both steps must see the same ones.
    """
    weight = lit(1) if weight is None else weight
    rows_per_task = ROWS_PER_TASK.get(table.frame.sparkSession)
    num_partitions = max(fewest_slices, math.ceil(table.rows / rows_per_task))
    if num_partitions <= 1:
        group_window = Window.partitionBy(group_col).orderBy(*order_by)
        return table.frame.withColumn(
            output_col, _exclusive_running_sum(weight, group_window)
        )

    partitioned_df = table.frame.repartitionByRange(
        num_partitions, col(group_col), *order_by
    )
    materialized_df = materialize(
        partitioned_df.withColumn("slice", spark_partition_id())
    ).frame
    offset_window = Window.partitionBy(group_col).orderBy("slice")
    offsets_df = (
        materialized_df.groupBy(group_col, "slice")
        .agg(F.sum(weight).alias("total"))
        .select(
            group_col,
            "slice",
            _exclusive_running_sum(col("total"), offset_window).alias("slice_start"),
        )
    )
    partition_window = Window.partitionBy(group_col, "slice").orderBy(*order_by)
    position = col("slice_start") + _exclusive_running_sum(weight, partition_window)
    return materialized_df.join(offsets_df, [group_col, "slice"]).select(
        *table.frame.columns, position.alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a one-based rank in ``place``.

    Spark keeps only each task's top rows before the shuffle. These are merged in two stages,
    so that no reducer receives the candidates from every task.
    """

    def take_top_n(candidates_df: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates_df.withColumn("place", rank).where(col("place") <= n)

    return take_top_n(
        take_top_n(df.select("*", salt_key()), group_col, "lane").drop("lane", "place"),
        group_col,
    )
