"""Cluster centers and nearest-center assignment.

Operators that take weighted points expect feature columns and a ``row_count`` weight, as
returned by ``count_distinct_rows``.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from kerbside.functions.vectors import nearest, lookup_point
from kerbside.schema import TABLE_SCHEMAS
from kerbside.sources.tables import collect_model, create_local_dataframe


class Totals(NamedTuple):
    """A cluster's row count, sum of squared distances to its center, and per-feature sums."""

    rows: int
    cost: float
    sums: Sequence[float]

    @property
    def mean(self) -> tuple[float, ...]:
        return tuple(total / self.rows for total in self.sums)

    def plus(self, other: "Totals") -> "Totals":
        sums = [left + right for left, right in zip(self.sums, other.sums, strict=True)]
        return Totals(self.rows + other.rows, self.cost + other.cost, sums)


@dataclass(frozen=True)
class Centers:
    """Cluster centers keyed by cluster ID, with one coordinate per feature."""

    features: tuple[str, ...]
    positions: Mapping[int, Sequence[float]]

    def __post_init__(self) -> None:
        ordered = {
            key: tuple(map(float, self.positions[key]))
            for key in sorted(self.positions)
        }
        if any(len(position) != len(self.features) for position in ordered.values()):
            raise ValueError(f"every center needs {len(self.features)} coordinates")
        object.__setattr__(self, "positions", ordered)

    @classmethod
    def from_table(cls, df: DataFrame, features: Sequence[str]) -> "Centers":
        """Collect the centers from a DataFrame with columns ``(cluster_id, center)``."""
        rows = collect_model(df.select("cluster_id", "center"), what="cluster centers")
        return cls(tuple(features), dict(rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark, self.positions.items(), TABLE_SCHEMAS["given_centers"]
        )

    def nearest(self) -> tuple[Column, Column]:
        """Return the nearest center's ID and squared distance, breaking ties by lowest ID."""
        return nearest(self.features, self.positions)

    def position_of(self, cluster_id_col: str) -> Column:
        """Look up the center for the cluster ID in ``cluster_id_col``."""
        return lookup_point(cluster_id_col, self.positions)

    def moved_to_means(self, totals: Mapping[int, Totals]) -> "Centers":
        """Return centers updated to their cluster means; empty clusters keep their center."""
        means = {cluster_id: total.mean for cluster_id, total in totals.items()}
        return Centers(self.features, {**self.positions, **means})

    def farthest_move(self, previous: "Centers") -> float:
        shifts = map(math.dist, self.positions.values(), previous.positions.values())
        return max(shifts, default=0.0)


def assign_clusters(df: DataFrame, centers: Centers) -> DataFrame:
    """Add each row's ``cluster_id`` and ``squared_distance``, without a join or a shuffle."""
    cluster_id, distance = centers.nearest()
    assigned_df = df.withColumns(
        {"cluster_id": cluster_id, "squared_distance": distance}
    )
    return assigned_df if centers.positions else assigned_df.limit(0)


def assign_clusters_if_usable(
    df: DataFrame, centers: Centers, keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and a ``cluster_id``, which is null unless ``usable`` is true."""
    cluster_id, _ = centers.nearest()
    null_unless_usable = when(col("usable"), 0)
    return df.select(*keep, (cluster_id + null_unless_usable).alias("cluster_id"))


def summarize_clusters(
    points_df: DataFrame, centers: Centers, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(cluster_id, center, row_count, cost, *sum_cols)`` per cluster, even if empty."""
    cluster_ids_df = centers.to_table(points_df.sparkSession).select("cluster_id")
    agg_cols = ["row_count", "cost", *sum_cols]
    return (
        assign_clusters(points_df, centers)
        .withColumn("cost", col("squared_distance") * col("row_count"))
        .unionByName(cluster_ids_df, allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in agg_cols))
        .select(
            "cluster_id", centers.position_of("cluster_id").alias("center"), *agg_cols
        )
    )
