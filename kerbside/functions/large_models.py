"""Scoring for models that are too large to inline as column expressions.

The model is broadcast as NumPy arrays and applied to Arrow batches of feature columns.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def apply_model(
    score_fn: Callable[..., pa.Array],
    model_arrays: Sequence[np.ndarray],
    features: Sequence[str],
    result_type: str,
) -> Column:
    """Run ``score_fn(values, *model_arrays)`` in an Arrow UDF. ``values`` has a row per feature."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(tuple(model_arrays))

    def apply(*columns: pa.Array) -> pa.Array:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in columns], float
        )
        return score_fn(values, *broadcast_model.value)

    return arrow_udf(apply, result_type)(*features)


def nearest_points(
    values: np.ndarray, keys: np.ndarray, points: np.ndarray
) -> pa.Array:
    """Return each row's nearest point as ``key`` and squared ``distance``. Ties go to the first."""
    nearest_keys = np.full(values.shape[1], keys[0])
    min_distances = np.full(values.shape[1], np.inf)
    for key, point in zip(keys, points, strict=True):
        distances = sum(np.square(values - point[:, None]))
        is_closer = distances < min_distances
        nearest_keys[is_closer], min_distances[is_closer] = key, distances[is_closer]
    return pa.StructArray.from_arrays(
        [nearest_keys, min_distances], ["key", "distance"]
    )


def leaf_answers(
    values: np.ndarray,
    roots: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    first_children: np.ndarray,
    answers: np.ndarray,
) -> pa.Array:
    """Return each row's leaf value from every tree.

    Sibling nodes are stored at adjacent indices, and ``first_children`` is 0 for leaves.
    """
    num_rows = values.shape[1]
    node_indices_by_tree = np.repeat(roots[:, None], num_rows, axis=1)
    for node_indices in node_indices_by_tree:
        while (active_rows := np.flatnonzero(first_children[node_indices])).size:
            active_nodes = node_indices[active_rows]
            goes_right = (
                values[features[active_nodes], active_rows] > thresholds[active_nodes]
            )
            node_indices[active_rows] = first_children[active_nodes] + goes_right
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * len(roots), answers[node_indices_by_tree.T].ravel()
    )
