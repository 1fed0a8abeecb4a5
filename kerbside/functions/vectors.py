"""Column expressions for feature vectors and distances.

Features are kept in separate columns until a vector is needed. This allows column pruning and
lets distances compile to plain arithmetic.
"""

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    struct,
)

from kerbside.functions.large_models import apply_model, nearest_points
from kerbside.functions.sql_text import double_literal, identifier

# Above this point count, compiling the distance expressions takes longer than evaluating them.
_MAX_INLINE_POINTS = 32


def vector(features: Sequence[str]) -> Column:
    """The feature columns as an ``array<double>``, in the order given."""
    return expr(
        f"array({', '.join(f'double({identifier(name)})' for name in features)})"
    )


def standardized(feature: str, mean: float, deviation: float) -> Column:
    """Return the feature's z-score under the same column name, or 0 for a constant feature."""
    quoted_name = identifier(feature)
    z_score_sql = (
        f"({quoted_name} - {double_literal(mean)}) / {double_literal(deviation)}"
    )
    return expr(f"{z_score_sql if deviation else '0D'} AS {quoted_name}")


def one_hot(index: Column, num_categories: int, drop_last: bool = True) -> Column:
    """One-hot encode ``index`` as an array. With ``drop_last``, the last category is all zeros."""
    size = max(num_categories - 1, 0) if drop_last else num_categories
    position = index.cast("int")
    leading_zeros = array_repeat(lit(0.0), position)
    trailing_zeros = array_repeat(lit(0.0), size - position - 1)
    return F.slice(concat(leading_zeros, array(lit(1.0)), trailing_zeros), 1, size)


def sparse_one_hot(
    features: Sequence[str], cardinalities: Mapping[str, int]
) -> list[Column]:
    """Build a sparse vector as ``vector_size``, ascending ``slots`` and non-zero ``slot_values``.

    The vector contains the features followed by a one-hot block for each index column.
    ``cardinalities`` maps those columns to their category counts. The last category of each column
    is encoded as all zeros.
    """
    entries = [(lit(position), col(name)) for position, name in enumerate(features)]
    size = len(features)
    for index_col, cardinality in cardinalities.items():
        entries.append(
            (col(index_col).cast("long") + size, col(index_col) < cardinality - 1)
        )
        size += max(cardinality - 1, 0)
    entry_structs = (
        struct(position.cast("long").alias("slot"), value.cast("double").alias("value"))
        for position, value in entries
    )
    nonzero_entries = F.filter(array(*entry_structs), lambda entry: entry["value"] != 0)
    return [
        lit(size).cast("long").alias("vector_size"),
        nonzero_entries["slot"].alias("slots"),
        nonzero_entries["value"].alias("slot_values"),
    ]


def lookup_point(key_col: str, points: Mapping[int, Sequence[float]]) -> Column:
    """The point whose key is in the given column, as an ``array<double>``."""
    points_by_key = from_json(
        lit(json.dumps(dict(points))), "map<string, array<double>>"
    )
    return points_by_key[col(key_col).cast("string")]


def _squared_distance_sql(features: Sequence[str], point: Sequence[float]) -> str:
    return " + ".join(
        f"pow({identifier(feature)} - {double_literal(coordinate)}, 2D)"
        for feature, coordinate in zip(features, point, strict=True)
    )


def nearest(
    features: Sequence[str], points: Mapping[int, Sequence[float]]
) -> tuple[Column, Column]:
    """Return the nearest point's key and squared distance. Ties go to the first point.

    Use both columns in a projection, outside any conditional or filter, so that Spark generates a
    separate method per distance. Otherwise it generates one method too large for the JIT compiler.
    """
    if not points:
        return lit(None).cast("long"), lit(None).cast("double")
    if len(points) > _MAX_INLINE_POINTS:
        model_arrays = np.array(list(points)), np.array(list(points.values()))
        nearest_match = apply_model(
            nearest_points, model_arrays, features, "key long, distance double"
        )
        return coalesce(nearest_match["key"], lit(0)), nearest_match["distance"]
    distances_sql = ", ".join(
        _squared_distance_sql(features, point) for point in points.values()
    )
    min_distance_sql = f"least({distances_sql})" if len(points) > 1 else distances_sql
    keys_sql = ", ".join(f"{key}L" for key in points)
    position_sql = f"int(array_position(array({distances_sql}), {min_distance_sql}))"
    # A non-nullable key stops a downstream join from duplicating this expression in a null filter.
    return expr(f"coalesce(element_at(array({keys_sql}), {position_sql}), 0)"), expr(
        min_distance_sql
    )
