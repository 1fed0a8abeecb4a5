"""Tests for dictionary encoding and the underlying ranking and lookup operators."""

import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    spark_partition_id,
    upper,
    when,
)

from kerbside.errors import ReconciliationError, UnseenValueError
from kerbside.functions.vectors import one_hot
from kerbside.jobs.indexing import (
    check_indices,
    extend_stored_dictionaries,
    store_dictionaries,
)
from kerbside.operators.dictionary import (
    fit_and_index,
    index_records,
    with_list_positions,
    with_sorted_positions,
)
from kerbside.operators.lookup import join_lookup
from kerbside.operators.ranking import with_position
from kerbside.plans.dictionaries import dictionary_apply
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import create_local_dataframe, read_table
from tests import made_up


def words(spark, values):
    return create_local_dataframe(spark, enumerate(values), "id bigint, word string")


def column(df, name: str) -> list:
    return [row[name] for row in df.orderBy("id").collect()]


def test_indices_and_one_hot_vectors_match_spark_ml(spark):
    words_df = words(spark, ["RED", "RED", "RED", "TAN", "BLUE"])
    actual_df = fit_and_index(words_df, "id", ["word"]).withColumn(
        "hot", one_hot(col("word_index"), 3)
    )
    indexed_df = (
        StringIndexer(inputCol="word", outputCol="word_index")
        .fit(words_df)
        .transform(words_df)
    )
    expected_df = (
        OneHotEncoder(inputCol="word_index", outputCol="hot")
        .fit(indexed_df)
        .transform(indexed_df)
    )
    assert (
        column(actual_df, "word_index")
        == column(expected_df, "word_index")
        == [0, 0, 0, 2, 1]
    )
    assert column(actual_df, "hot") == [
        vector.toArray().tolist() for vector in column(expected_df, "hot")
    ]


def test_one_hot_of_a_single_category(spark):
    vectors_df = spark.range(1).select(
        one_hot(col("id"), 1), one_hot(col("id"), 1, False)
    )
    assert vectors_df.first() == ([], [1.0])


def test_sorted_positions_count_duplicates(spark):
    encoded_df = with_sorted_positions(
        words(spark, ["QK", "MD", "MD", "BA"]), ["word"], "id"
    )
    assert column(encoded_df, "word_code") == [3, 1, 1, 0]


def test_list_positions_skip_blank_and_duplicate_entries(spark):
    vocabulary_df = words(spark, ["QK", " ", "BA", None, "MD", "BA"]).select("word")
    encoded_df = with_list_positions(
        words(spark, ["MD", "QK", "ZZ", " ", None]), ["word"], vocabulary_df, "id"
    )
    assert column(encoded_df, "word_position") == [1, 2, -1, -1, -1]


@pytest.mark.usefixtures("tight_limits")
def test_positions_are_contiguous_across_partitions(spark):
    table = materialize(spark.range(500).withColumn("odd", col("id") % 2))
    ranked_df = with_position(table, "odd", [desc("id")], "position")
    assert column(ranked_df, "position") == [(499 - n) // 2 for n in range(500)]


@pytest.mark.usefixtures("tight_limits", "plain_shuffles")
def test_lookup_join_spreads_skewed_key_across_partitions(spark):
    join_key = when(col("id") % 2 == 0, "hot").otherwise(col("id").cast("string"))
    skewed_df = spark.range(4000).withColumn("word", join_key)
    lookup_df = skewed_df.groupBy("word").agg(
        upper("word").alias("upper"), count("*").alias("rows")
    )
    joined_df = join_lookup(
        skewed_df, col("word"), materialize(lookup_df), "found", "id"
    )
    counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(upper("word") == col("found"))
    )
    partition_counts = [row_count for _, row_count in counts_df.collect()]
    assert sum(partition_counts) == 4000
    assert len(partition_counts) == 8 and max(partition_counts) < 700


def test_strict_indexing_fails_on_an_unseen_value(spark, awkward):
    with pytest.raises(UnseenValueError):
        dictionary_apply(spark, awkward, strict=True)


def test_strict_indexing_accepts_known_values(spark, tmp_path):
    tables = {
        "stops": [made_up.make_record(row_id=1)],
        "stop_updates": [made_up.make_message(1, 2, 0)],
    }
    result = dictionary_apply(
        spark, made_up.write_tables(tmp_path, tables), strict=True
    )
    assert result.collect() == [(1, 2, *[0.0] * 7, 0)]


def test_extending_preserves_indices_and_deduplicates_overlapping_batches(
    spark, store, tmp_path
):
    colors = ["TAN", "MINT", "MINT", "MINT", "BLACK"]
    messages = [
        made_up.make_message(n, 1, 0, color=color) for n, color in enumerate(colors)
    ]
    tables = {"stops": [made_up.make_record(row_id=1)], "stop_updates": messages}
    data_dir = made_up.write_tables(tmp_path, tables)
    updates_df = read_table(spark, data_dir, "stop_updates")
    store_dictionaries(store, read_table(spark, data_dir, "stops"))

    def apply_batch(condition: str) -> list:
        extended_df = extend_stored_dictionaries(
            store, updates_df.where(condition)
        ).frame
        return (
            extended_df.where("field = 'color'").drop("field").orderBy("idx").collect()
        )

    assert apply_batch("update_id = 0") == [("BLACK", 0, 1, 0), ("TAN", 1, 0, 1)]
    expected = [("BLACK", 0, 1, 1), ("TAN", 1, 0, 1), ("MINT", 2, 0, 3)]
    assert apply_batch("true") == expected
    assert apply_batch("true") == expected


def test_incorrect_index_fails_reconciliation(spark, store, awkward):
    records_df = read_table(spark, awkward, "stops").fillna("")
    dictionaries = store_dictionaries(store, records_df)
    indexed_df = index_records(records_df, dictionaries, "row_id")
    check_indices(indexed_df, dictionaries)
    corrupted_index = col("make_index") + (col("row_id") == 7).cast("int")
    with pytest.raises(ReconciliationError):
        check_indices(
            indexed_df.withColumn("make_index", corrupted_index), dictionaries
        )
