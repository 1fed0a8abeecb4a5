"""Approximate aggregations using mergeable sketches.

Each runs in a single pass with fixed memory and does not shuffle the raw values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
)

from kerbside.functions.encoders import text_or_empty
from kerbside.functions.sql_text import identifier
from kerbside.operators.ranking import salt_key

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch tracking n values has a count error of at most 3.5 / n of the rows.
_FREQUENT_ITEMS_ERROR = 3.5

# A KLL sketch of size k has a normalized rank error below 3 / k with 99% confidence.
_QUANTILE_ERROR = 3


def estimate_distinct(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each ``field``'s ``distinct_estimate`` and its exact count of ``empty_rows``."""
    partial_sketches_df = (
        records.select(salt_key(), *fields)
        .groupBy("lane")
        .agg(
            *(hll_sketch_agg(name, _HLL_PRECISION).alias(name) for name in fields),
            *(
                count_if(text_or_empty(name) == "").alias(f"{name}_empty")
                for name in fields
            ),
        )
    )

    def summarize_field(name: str):
        empty_rows = coalesce(F.sum(f"{name}_empty"), lit(0))
        # The sketch ignores the empty string, which counts as a distinct value here.
        estimate = hll_sketch_estimate(hll_union_agg(name)) + (empty_rows > 0).cast(
            "long"
        )
        return struct(
            lit(name).alias("field"),
            estimate.alias("distinct_estimate"),
            empty_rows.alias("empty_rows"),
        )

    return partial_sketches_df.agg(
        array(*map(summarize_field, fields)).alias("fields")
    ).select(inline("fields"))


def estimate_frequent(
    records: DataFrame, fields: Sequence[str], min_support: float
) -> DataFrame:
    """Return the frequent values of each field as ``(field, value, count_estimate)``.

    Includes every value with a relative frequency of at least ``min_support``, and none below
    half of that.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_support / 4))
    top_k = math.ceil(2 / min_support)
    partial_sketches_df = (
        records.select(
            salt_key(), *(text_or_empty(name).alias(name) for name in fields)
        )
        .groupBy("lane")
        .agg(
            count("*").alias("total_rows"),
            *(
                expr(
                    f"approx_top_k_accumulate({identifier(name)}, {max_items_tracked})"
                ).alias(name)
                for name in fields
            ),
        )
    )
    candidates_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        partial_sketches_df.unpivot(["total_rows"], list(fields), "field", "sketch")
        .groupBy("field")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            expr(candidates_sql).alias("candidates"),
        )
        .select(
            "field", "total_rows", inline("candidates").alias("value", "count_estimate")
        )
        .where(col("count_estimate") >= 0.75 * min_support * col("total_rows"))
        .drop("total_rows")
    )


def estimate_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return each group's exact ``row_count`` and approximate ``value_col`` per ``percentile``.

    With high probability, each value's rank is off by at most ``rank_error`` times the group size.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    sketch_size = math.ceil(_QUANTILE_ERROR / rank_error)
    partial_sketches_df = (
        df.select(salt_key(), group_col, value_col)
        .groupBy("lane", group_col)
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_double(value_col, sketch_size).alias("sketch"),
        )
    )
    values = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", sketch_size), lit(quantiles)
    )
    summary_df = partial_sketches_df.groupBy(group_col).agg(
        F.sum("rows").alias("row_count"), values.alias(value_col)
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percentile"), value_col)
    return summary_df.select(group_col, "row_count", inline(pairs)).select(
        group_col, "percentile", "row_count", value_col
    )
