"""Run Lloyd's k-means algorithm from given initial centers, for one or more groups at once.

Spark's estimator supports neither custom initial centers nor per-group fits. Each iteration
here is a single pass over the points of all groups, regardless of partitioning, so a large
group can span multiple tasks. The pass uses NumPy on Arrow batches because a Spark expression
would have to be recompiled for each iteration's centers.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import lit

from kerbside.operators import point_tasks
from kerbside.operators.centers import Centers, Totals
from kerbside.sources.sizing import Measured

# Pickle the task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(point_tasks)

MAX_ITERATIONS = 20
TOLERANCE = 1e-4

CLUSTER_SUMMARY_SCHEMA = (
    "cluster_id bigint, center array<double>, row_count bigint, cost double"
)


class Fit(NamedTuple):
    """State of a k-means fit, which stops on convergence or at the iteration limit."""

    centers: Centers
    iterations_left: int = MAX_ITERATIONS

    @property
    def stopped(self) -> bool:
        return self.iterations_left <= 0

    def advanced(
        self, totals: Mapping[int, Totals], tolerance: float = TOLERANCE
    ) -> "Fit":
        """Return the state after one iteration, given the totals of each cluster's points."""
        new_centers = self.centers.moved_to_means(totals)
        converged = new_centers.farthest_move(self.centers) <= tolerance
        return Fit(new_centers, 0 if converged else self.iterations_left - 1)


def sum_by_cluster(
    points: Measured,
    group_col: Column,
    centers: Mapping[str, Centers],
    metric_fn: Callable,
    width: int,
) -> Iterator[tuple[str, int, int, list[float]]]:
    """Yield ``(group, cluster_id, rows, sums)`` for each group's non-empty clusters in one pass.

    ``group_col`` is a string column; points in groups without centers are ignored. All groups
    must share the same features and cluster IDs. ``metric_fn`` is a ``point_tasks`` function
    that returns ``width`` values per row.
    """
    first_centers = next(iter(centers.values()), None)
    if first_centers is None or not first_centers.positions:
        return
    groups = list(centers)
    cluster_ids = list(first_centers.positions)
    positions = np.array(
        [list(group_centers.positions.values()) for group_centers in centers.values()]
    )
    sum_cols = [f"sum_{i}" for i in range(width + 1)]
    partial_sums_df = points.frame.select(
        group_col.alias("group"), "row_count", *first_centers.features
    ).mapInArrow(
        partial(point_tasks.sum_by_cell, groups, positions, metric_fn),
        ", ".join(["cell long", *(f"{name} double" for name in sum_cols)]),
    )
    # Partial sums never outnumber points, so small inputs merge on the driver without a shuffle.
    if not points.fits_broadcast:
        partial_sums_df = partial_sums_df.groupBy("cell").sum(*sum_cols)
    sums_by_cell = defaultdict(float)
    for cell, *sums in partial_sums_df.collect():
        sums_by_cell[cell] += np.array(sums)
    for cell, sums in sorted(sums_by_cell.items()):
        group_index, cluster_index = divmod(cell, len(cluster_ids))
        yield groups[group_index], cluster_ids[cluster_index], int(sums[0]), sums[
            1:
        ].tolist()


def compute_group_totals(
    points: Measured, group_col: Column, centers: Mapping[str, Centers]
) -> dict[str, dict[int, Totals]]:
    """Compute the totals for each group's non-empty clusters."""
    width = 1 + max(
        (len(group_centers.features) for group_centers in centers.values()), default=0
    )
    totals = {group: {} for group in centers}
    for group, cluster_id, row_count, (cost, *sums) in sum_by_cluster(
        points, group_col, centers, point_tasks.totals, width
    ):
        totals[group][cluster_id] = Totals(row_count, cost, sums)
    return totals


def cluster_totals(points: Measured, centers: Centers) -> dict[int, Totals]:
    """Compute the totals for each non-empty cluster."""
    return compute_group_totals(points, lit(""), {"": centers})[""]


def fit_groups(
    points: Measured,
    group_col: Column,
    initial_centers: Mapping[str, Centers],
    max_iterations: int = MAX_ITERATIONS,
) -> dict[str, Centers]:
    """Fit k-means for each group from its initial centers. Groups stop independently."""
    fits = {
        group: Fit(centers, max_iterations)
        for group, centers in initial_centers.items()
    }
    while active_centers := {
        group: fit.centers for group, fit in fits.items() if not fit.stopped
    }:
        totals = compute_group_totals(points, group_col, active_centers)
        fits |= {group: fits[group].advanced(totals[group]) for group in active_centers}
    return {group: fit.centers for group, fit in fits.items()}


def iter_cluster_summaries(
    centers: Centers, totals: Mapping[int, Totals]
) -> Iterator[tuple]:
    """Yield ``(cluster_id, center, row_count, cost)``; empty clusters have zero count and cost."""
    for cluster_id, position in centers.positions.items():
        row_count, cost, _ = totals.get(cluster_id, Totals(0, 0.0, ()))
        yield cluster_id, position, row_count, cost
