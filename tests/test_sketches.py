"""Sketch estimates match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from kerbside.operators.sketches import estimate_distinct, estimate_frequent
from kerbside.plans.clusters import approx_distance_quantiles
from kerbside.plans.clusters_sql import NEAREST_CENTERS
from kerbside.plans.dictionaries import approx_dictionary_sizes, approx_frequent_values
from kerbside.plans.dictionaries_sql import DICTIONARIES
from kerbside.presets import DICTIONARY_FIELDS
from tests.compare import sql_rows

with_all_datasets = pytest.mark.parametrize(
    "data_dir", ["larger_sample", "awkward", "empty"], indirect=True
)


def get_exact_counts(data_dir: str) -> Counter:
    rows = sql_rows(data_dir, DICTIONARIES)
    return Counter({(row["field"], row["value"]): row["row_count"] for row in rows})


@with_all_datasets
def test_dictionary_sizes(spark, data_dir):
    exact_counts = get_exact_counts(data_dir)
    result = approx_dictionary_sizes(spark, data_dir).collect()
    cardinalities = Counter(field for field, _ in exact_counts)
    assert sorted(row.field for row in result) == sorted(DICTIONARY_FIELDS)
    for row in result:
        assert row.distinct_estimate == pytest.approx(
            cardinalities[row.field], rel=0.05, abs=2
        )
        assert row.empty_rows == exact_counts[row.field, ""]


@with_all_datasets
def test_frequent_values(spark, data_dir):
    exact_counts = get_exact_counts(data_dir)
    result = approx_frequent_values(spark, data_dir).collect()
    row_count = exact_counts.total() / len(DICTIONARY_FIELDS)
    estimates = {(row.field, row.value): row.count_estimate for row in result}
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * row_count
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * row_count
        assert abs(estimate - exact_counts[key]) <= 0.001 * row_count


@with_all_datasets
def test_distance_quantiles(spark, data_dir):
    distances = defaultdict(list)
    for row in sql_rows(data_dir, f"{NEAREST_CENTERS} ORDER BY squared_distance"):
        distances[row["cluster_id"]].append(row["squared_distance"])
    result = approx_distance_quantiles(spark, data_dir).collect()
    expected_keys = [
        (cluster_id, percentile)
        for cluster_id in distances
        for percentile in (50, 90, 99)
    ]
    assert sorted(row[:2] for row in result) == sorted(expected_keys)
    for cluster_id, percentile, row_count, distance in result:
        sorted_distances = distances[cluster_id]
        ranks = range(
            bisect_left(sorted_distances, distance) + 1,
            bisect_right(sorted_distances, distance) + 1,
        )
        assert row_count == len(sorted_distances)
        assert (
            min(abs(rank - row_count * percentile / 100) for rank in ranks)
            <= 0.002 * row_count + 1
        )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    row_count, bucket = 400_000, col("id") % 10_000
    word = (
        when(bucket < 3000, "hot")
        .when(bucket < 3020, "just frequent")
        .when(bucket < 3029, "just rare")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(row_count, numPartitions=11).select(word.alias("word"))
    frequent_counts = dict(
        estimate_frequent(df, ["word"], 0.002).drop("field").collect()
    )
    assert frequent_counts == pytest.approx(
        {"hot": 120_000, "just frequent": 800}, abs=0.001 * row_count
    )
    estimate = estimate_distinct(df, ["word"]).first().distinct_estimate
    assert estimate == pytest.approx(df.distinct().count(), rel=0.05)
