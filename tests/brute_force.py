"""Brute-force reference implementations used to validate the distributed models."""

import math
from fractions import Fraction

import numpy as np
import pytest

from kerbside.plans.encoding_sql import usable_codes_sql, vector_sql
from kerbside.presets import BASE16
from tests.compare import sql_rows


def load_usable_rows(
    data_dir: str, features=BASE16, table: str = "stops", ctes: str = ""
):
    """Return a table's usable raw rows and their encoded feature matrix."""
    sql = f"{ctes} SELECT raw, {vector_sql(features)} AS features FROM ({usable_codes_sql(table)})"
    rows = sql_rows(data_dir, sql)
    return [row["raw"] for row in rows], to_matrix(row["features"] for row in rows)


def to_matrix(vectors) -> np.ndarray:
    return np.array(list(vectors), dtype=float)


def given_centers(data_dir: str) -> tuple[list[int], np.ndarray]:
    rows = sql_rows(data_dir, "SELECT * FROM given_centers ORDER BY cluster_id")
    return [row["cluster_id"] for row in rows], to_matrix(row["center"] for row in rows)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def update_centers(
    points: np.ndarray, assignments: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    return to_matrix(
        points[assignments == idx].mean(axis=0) if idx in assignments else center
        for idx, center in enumerate(centers)
    )


def run_lloyd(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    for _ in range(20):
        new_centers = update_centers(
            points, squared_distances(points, centers).argmin(axis=1), centers
        )
        max_shift = np.linalg.norm(new_centers - centers, axis=1).max()
        centers = new_centers
        if max_shift <= 1e-4:
            break
    return centers


def summarize_clusters(
    points: np.ndarray, cluster_ids, centers: np.ndarray
) -> list[tuple]:
    """Return a (cluster_id, center, row_count, cost) row for each cluster."""
    distances = squared_distances(points, centers)
    cluster_masks = [distances.argmin(axis=1) == idx for idx in range(len(centers))]
    return [
        (
            cluster_id,
            center.tolist(),
            int(mask.sum()),
            float(distances.min(axis=1)[mask].sum()),
        )
        for cluster_id, center, mask in zip(cluster_ids, centers, cluster_masks)
    ]


def assert_local_optimum(points: np.ndarray, clusters: list) -> None:
    """Assert that counts and costs are correct and another iteration cuts cost by at most 2%."""
    clusters = sorted(clusters, key=lambda row: row.cluster_id)
    assert [row.cluster_id for row in clusters] == list(range(len(clusters)))
    centers = to_matrix(row.center for row in clusters)
    for row, (_, _, row_count, cost) in zip(
        clusters, summarize_clusters(points, range(len(centers)), centers)
    ):
        assert (row.row_count, row.cost) == (row_count, pytest.approx(cost))
    assignments = squared_distances(points, centers).argmin(axis=1)
    next_cost = (
        (points - update_centers(points, assignments, centers)[assignments]) ** 2
    ).sum()
    assert next_cost >= 0.98 * sum(row.cost for row in clusters) - 1e-9


def silhouette_scores(points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise squared distances."""
    scores = []
    for distances, cluster in zip(squared_distances(points, points), assignments):
        peer_count = (assignments == cluster).sum() - 1
        within = distances[assignments == cluster].sum() / max(peer_count, 1)
        between = min(
            distances[assignments == other].mean()
            for other in set(assignments) - {cluster}
        )
        scores.append((between - within) / max(within, between) if peer_count else 0.0)
    return np.array(scores)


def max_allowed_errors(points: np.ndarray, labels) -> float:
    """Return the error count of the best decision stump, plus a tolerance."""
    labels = np.array(labels, dtype=bool)
    error_counts = [
        ((x <= code) != labels).sum() for x in points.T for code in np.unique(x)
    ]
    min_errors = min(min(error_counts), len(labels) - max(error_counts))
    return min_errors + 4 * math.sqrt(min_errors) + 15


def fit_decision_tree(
    points: np.ndarray, labels: np.ndarray, depth: int, node_no: int = 1
) -> list:
    """Fit a tree and return (node_no, feature, threshold, row_count, positives, vote) rows."""

    def weighted_gini(subset: np.ndarray) -> Fraction:
        return Fraction(2 * int(subset.sum()) * int((~subset).sum()), len(subset))

    node_stats = (len(labels), int(labels.sum()), int(labels.mean() > 0.5))
    candidates = [
        (
            weighted_gini(labels[x <= code]) + weighted_gini(labels[x > code]),
            feature_idx,
            float(code),
        )
        for feature_idx, x in enumerate(points.T)
        for code in np.unique(x)[:-1]
    ]
    if depth == 0 or not candidates or min(candidates)[0] >= weighted_gini(labels):
        return [(node_no, None, None, *node_stats)]
    _, feature_idx, threshold = min(candidates)
    left_mask = points[:, feature_idx] <= threshold
    return [
        (node_no, BASE16[feature_idx], threshold, *node_stats),
        *fit_decision_tree(
            points[left_mask], labels[left_mask], depth - 1, 2 * node_no
        ),
        *fit_decision_tree(
            points[~left_mask], labels[~left_mask], depth - 1, 2 * node_no + 1
        ),
    ]


def forest_predictions(nodes: list, features, points: np.ndarray) -> np.ndarray:
    """Predict each point's label by majority vote, given the node rows of one forest."""
    node_lookup = {(node.tree_no, node.node_no): node for node in nodes}
    trees = {node.tree_no for node in nodes}

    def predict_tree(tree_no: int, point: np.ndarray) -> int:
        node = node_lookup[tree_no, 1]
        while node.feature is not None:
            go_right = point[features.index(node.feature)] > node.threshold
            node = node_lookup[tree_no, 2 * node.node_no + int(go_right)]
        return node.vote

    return np.array(
        [
            2 * sum(predict_tree(tree, point) for tree in trees) > len(trees)
            for point in points
        ]
    )


def compute_daily_centers(data_dir: str) -> list[tuple]:
    """Return (cluster_id, center, row_count) rows after processing the feed in daily batches."""
    messages, points = load_usable_rows(
        data_dir, table="(SELECT DISTINCT * FROM stop_updates)"
    )
    days = np.array([message["sent_at"].date() for message in messages])
    cluster_ids, centers = given_centers(data_dir)
    assignments = np.full(len(points), -1)
    for day in sorted(set(days)):
        assignments[days == day] = squared_distances(
            points[days == day], centers
        ).argmin(axis=1)
        centers = update_centers(points, assignments, centers)
    return [
        (cluster_id, centers[idx].tolist(), int((assignments == idx).sum()))
        for idx, cluster_id in enumerate(cluster_ids)
    ]
