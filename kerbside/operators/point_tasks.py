"""Per-partition NumPy aggregations over weighted points.

Each batch has a group name column, a weight column and the feature columns. A cell is a (group,
cluster) pair, indexed as ``group_index * k + cluster_index``. Tasks return one row per cell.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _squared_distances(
    features: list, positions: np.ndarray, group: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each row to each center of its group.

    ``positions`` holds the center coordinates, with shape (groups, k, features).
    """
    return sum(
        (x[:, None] - positions[group, :, axis]) ** 2 for axis, x in enumerate(features)
    )


def totals(features: list, group: np.ndarray, distances: np.ndarray) -> list:
    """Return each row's squared distance to its center, then its features, for ``sum_by_cell``."""
    return [distances.min(axis=1), *features]


def silhouette(
    means: np.ndarray,
    variances: np.ndarray,
    sizes: np.ndarray,
    features: list,
    group: np.ndarray,
    distances: np.ndarray,
) -> list:
    """Compute each row's silhouette score from cluster statistics, for ``sum_by_cell``.

    The mean squared distance from a row to the rows of a cluster is its squared distance to their
    mean plus their variance. An empty cluster must have an infinite variance.
    """
    assigned_idx = np.arange(len(group)), distances.argmin(axis=1)
    mean_distances = _squared_distances(features, means, group) + variances
    cluster_size = sizes[assigned_idx[1]]
    intra_dist = (
        mean_distances[assigned_idx] * cluster_size / np.maximum(cluster_size - 1, 1)
    )
    mean_distances[assigned_idx] = np.inf
    inter_dist = mean_distances.min(axis=1)
    scale = np.maximum(intra_dist, inter_dist)
    is_defined = (cluster_size > 1) & (scale > 0)
    return [
        np.divide(
            inter_dist - intra_dist, scale, out=np.zeros_like(scale), where=is_defined
        )
    ]


def sum_by_cell(
    groups: Sequence[str],
    positions: np.ndarray,
    measure,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign points in ``groups`` to centers, and sum weights and weighted measures per cell."""
    num_clusters = positions.shape[1]
    num_cells, sums = len(groups) * num_clusters, 0
    for batch in batches:
        group_indices = pc.index_in(
            batch.column(0), pa.array(groups, batch.column(0).type)
        )
        weights, *features = (
            c.to_numpy() for c in batch.filter(group_indices.is_valid()).columns[1:]
        )
        group = group_indices.drop_null().to_numpy()
        distances = _squared_distances(features, positions, group)
        cell_indices = group * num_clusters + distances.argmin(axis=1)
        measures = (1.0, *measure(features, group, distances))
        sums += np.array(
            [np.bincount(cell_indices, weights * x, num_cells) for x in measures],
            dtype=float,
        )
    if np.any(sums):
        nonempty_cells = np.flatnonzero(sums[0])
        column_names = ["cell", *(f"sum_{i}" for i in range(len(sums)))]
        yield pa.record_batch([nonempty_cells, *sums[:, nonempty_cells]], column_names)
