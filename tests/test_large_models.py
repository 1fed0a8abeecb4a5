"""Tests for scoring large models against reference results and training on heavily weighted rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from kerbside.errors import ConvergenceError
from kerbside.functions.sampling import poisson_draw
from kerbside.functions.trees import Forest, Node, prediction
from kerbside.operators import kmeans
from kerbside.operators.forest_training import ForestSettings, train_forest
from kerbside.operators.forests import build_node_table
from kerbside.plans import clusters, forests
from kerbside.presets import BASE16, INJURY_TASK
from kerbside.session import map_concurrently
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import create_local_dataframe
from tests import brute_force, made_up
from tests.compare import assert_matches_sql
from tests.test_results_match_sql import SQL_BY_QUERY


def test_scoring_with_over_a_thousand_centers_matches_sql(spark, tmp_path):
    rng = random.Random(3)
    centers = [
        {
            "cluster_id": 5 - n,
            "center": [2.0, n % 30, 1940 + n % 77, *rng.choices([0, 0.5], k=13)],
        }
        for n in range(1000)
    ]
    centers.append(centers[0] | {"cluster_id": 9})
    data_dir = made_up.write_tables(
        tmp_path, made_up.make_edge_case_tables() | {"given_centers": centers}
    )
    for query in (
        clusters.nearest_center,
        clusters.cluster_sizes,
        clusters.cluster_outliers,
    ):
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


def test_large_forest_predictions_match_brute_force(spark, tmp_path):
    rng = random.Random(4)

    def build_tree(node_id: int) -> Node:
        if node_id >= 2**14:
            return Node(node_id, rng.randrange(2))
        children = build_tree(2 * node_id), build_tree(2 * node_id + 1)
        return Node(
            node_id,
            0,
            rng.choice(BASE16),
            rng.choice([-1.0, 0.0, 1.5, 2005.0]),
            children,
        )

    nodes = build_node_table(
        spark, [Forest("injury", {n: build_tree(1) for n in range(7)})]
    ).collect()
    stops = made_up.make_edge_case_tables()["stops"]
    tables = {"stops": stops, "forest_nodes": [node.asDict() for node in nodes]}
    data_dir = made_up.write_tables(tmp_path, tables)
    rows, points = brute_force.load_usable_rows(data_dir)
    expected = brute_force.forest_predictions(nodes, BASE16, points)
    scores_df = forests.forest_vote_scores(spark, data_dir).select(
        "row_id", "prediction"
    )
    assert dict(scores_df.collect()) == {
        row["row_id"]: vote for row, vote in zip(rows, expected)
    }


@pytest.mark.parametrize("mean", [1, 7, 200, 201, 10**10])
def test_poisson_draws_match_expected_distribution(spark, mean):
    draws_df = spark.range(20_000).select(
        poisson_draw(lit(mean), col("id"), 1).alias("x")
    )
    sample_mean, variance, zero_fraction = draws_df.selectExpr(
        "avg(x)", "variance(x)", "avg(int(x = 0))"
    ).first()
    assert sample_mean == pytest.approx(mean, abs=0.03 * mean**0.5)
    assert variance == pytest.approx(mean, rel=0.05)
    assert zero_fraction == pytest.approx(np.exp(-mean), abs=0.015)


@pytest.mark.parametrize("varying", [len(BASE16), 6])
def test_forest_learns_weak_signal_from_heavily_weighted_rows(spark, varying):
    def compute_normalized_excess_error(seed: int) -> float:
        rng, rows = random.Random(seed), []
        for _ in range(64):
            codes = [
                rng.randrange(2 if feature_index == seed else 6)
                for feature_index in range(varying)
            ]
            codes += [0] * (len(BASE16) - varying)
            weight = rng.randrange(5000, 10_000)
            positive_pct = 55 if codes[seed] else 47
            rows += [
                (*codes, 1, weight * positive_pct),
                (*codes, 0, weight * (100 - positive_pct)),
            ]
        columns_ddl = ", ".join(f"{name} int" for name in (*BASE16, INJURY_TASK.target))
        examples_df = materialize(
            create_local_dataframe(spark, rows, f"{columns_ddl}, row_count long")
        ).frame
        forest = train_forest(examples_df, INJURY_TASK, ForestSettings(seed=seed))
        misclassified_df = examples_df.where(
            prediction(forest) != col(INJURY_TASK.target)
        )
        bayes_errors = sum(row[-1] for row in rows if row[seed] != row[-2])
        return (
            misclassified_df.agg(F.sum("row_count")).first()[0] - bayes_errors - 15
        ) / bayes_errors**0.5

    assert max(map_concurrently(spark, compute_normalized_excess_error, range(4))) <= 4


@pytest.fixture
def lopsided_points(spark):
    return materialize(
        spark.range(300).selectExpr("id AS x", "if(id = 0, 1e12, 1) AS row_count")
    )


@pytest.mark.usefixtures("tight_limits")
def test_rebalance_splits_heavy_point_across_partitions_and_preserves_weight(
    lopsided_points,
):
    rebalanced_df = kmeans._rebalance_weights(lopsided_points, ["x"]).select(
        "*", spark_partition_id()
    )
    heavy_point_rows = [row for row in rebalanced_df.collect() if row.features[0] == 0]
    assert (len(heavy_point_rows), sum(row.weight for row in heavy_point_rows)) == (
        300,
        pytest.approx(1e12),
    )
    assert len({row[-1] for row in heavy_point_rows}) > 1


def test_fit_requiring_convergence_raises_at_iteration_limit(
    lopsided_points, monkeypatch
):
    monkeypatch.setattr(kmeans, "_UNTIL_SETTLED", 1)
    with pytest.raises(ConvergenceError):
        kmeans.compare_cluster_counts(lopsided_points, ["x"], [3])
