"""Test union-find, skewed joins and bucket linking against pure Python references."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbside.llm.expressions import words
from kerbside.llm.linking import (
    LinkRule,
    find_connected_components,
    find_shared_buckets,
)
from kerbside.llm.skew import join_skewed
from kerbside.llm.union_find import union_find
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import create_local_dataframe
from tests.llm.corpus import components, is_jaccard_similar


def test_union_find_merges_long_paths_stars_and_incremental_edges(spark, rng):
    shuffled_nodes = rng.sample(range(200, 300), 100)
    edges = [(n, n + 1) for n in range(-5, 60)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2**40, n) for n in range(400, 450)] + [(7, 7), (500, 500), (1, 2)]
    new_edges = [(449, 250), (600, 601)]

    def materialize_edges(pairs):
        return materialize(create_local_dataframe(spark, pairs, "x long, y long"))

    forest = union_find(
        materialize_edges(new_edges), union_find(materialize_edges(edges))
    )
    pairs = {frozenset(edge) for edge in edges + new_edges}
    expected = components(set().union(*pairs), lambda a, b: {a, b} in pairs)
    assert sorted(forest.frame.collect()) == sorted(
        (n, r) for n, r in expected.items() if n != r
    )


@pytest.mark.usefixtures("tight_limits", "plain_shuffles")
def test_skewed_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup = materialize(spark.range(3000).selectExpr("id AS key", "-id AS value"))
    joined_rows = (
        join_skewed(skewed_df, lookup, "key", "left")
        .select("*", spark_partition_id())
        .collect()
    )
    assert sorted(row[:3] for row in joined_rows) == sorted(
        (row.key, row.id, -row.key if row.key < 3000 else None)
        for row in skewed_df.collect()
    )
    assert max(Counter(row[3] for row in joined_rows).values()) < 1000


@pytest.mark.usefixtures("any_size")
def test_finds_edges_between_non_hub_nodes_in_bucket(spark, rng):
    starts = dict(enumerate(rng.sample(range(130), 45)))
    shingle_sets = {
        node: {f"w{start + n}" for n in range(30)} for node, start in starts.items()
    }
    shingle_sets[99] = {"the", "much", "copied", "hub"}
    rows = [
        (node, 1 + (node == 99), [7, 8], " ".join(shingles))
        for node, shingles in shingle_sets.items()
    ]
    nodes_df = create_local_dataframe(
        spark, rows, "node long, copies long, signature array<long>, text string"
    )
    rule = LinkRule(buckets=lambda signature: signature, shingles=words, percent=80)

    texts = materialize(nodes_df.select("node", "text"))
    forest = find_connected_components(
        nodes_df, find_shared_buckets(nodes_df, rule), texts, rule
    )
    expected = components(
        shingle_sets, lambda a, b: is_jaccard_similar(shingle_sets[a], shingle_sets[b])
    )
    assert 5 < len(set(expected.values())) < 30
    assert dict(forest.frame.collect()) == {
        n: root for n, root in expected.items() if n != root
    }
