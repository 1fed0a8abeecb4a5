"""Tests for k-means training and cluster metrics against a NumPy reference on the full dataset."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from kerbside.operators import lloyd
from kerbside.plans import clusters, kmeans
from kerbside.plans.features_sql import WIDE_VECTORS
from kerbside.plans.loading_sql import EXPORT_CTES
from kerbside.presets import ALT15, REPORT_FIELDS
from kerbside.sources.store import Store
from tests import brute_force, made_up
from tests.brute_force import (
    assert_local_optimum,
    squared_distances,
    to_matrix,
    load_usable_rows,
)
from tests.compare import assert_same_rows, sql_rows

with_sample_and_edge_case_data = pytest.mark.parametrize(
    "data_dir", ["sample", "awkward"], indirect=True
)


def write_tables_for_years(folder, years) -> str:
    stops = [
        made_up.make_record(row_id=row_id, year=str(year))
        for row_id, year in enumerate(years)
    ]
    return made_up.write_tables(
        folder, {"stops": stops, "given_centers": made_up.CENTERS}
    )


@with_sample_and_edge_case_data
def test_cluster_stop_files_fits_and_saves_model(spark, data_dir, tmp_path):
    result = (
        kmeans.cluster_stop_files(spark, data_dir, tmp_path)
        .orderBy("cluster_id")
        .collect()
    )
    _, points = load_usable_rows(
        data_dir, table="export_records", ctes=f"WITH {EXPORT_CTES}"
    )
    assert [row.row_count > 0 for row in result] == [True, True]
    assert_local_optimum(points, result)

    store = Store(spark, tmp_path)
    assert {"rejected_lines", "unusable_records", "dictionaries", "centers"} <= set(
        store.tables
    )
    saved_model = KMeansModel.load(store.attachment("cluster_model"))
    assert [center.tolist() for center in saved_model.clusterCenters()] == [
        row.center for row in result
    ]


@with_sample_and_edge_case_data
def test_report_assigns_each_record_to_nearest_center(spark, data_dir, tmp_path):
    report = kmeans.cluster_report(spark, data_dir, tmp_path).collect()
    centers = Store(spark, tmp_path).read("centers").orderBy("cluster_id").collect()
    rows, points = load_usable_rows(data_dir)
    assert_local_optimum(points, centers)
    labels = (
        squared_distances(points, to_matrix(row.center for row in centers))
        .argmin(axis=1)
        .tolist()
    )
    expected = [
        (row["row_id"], *(row[field] for field in REPORT_FIELDS), cluster_id)
        for row, cluster_id in zip(rows, labels)
    ]
    assert_same_rows(report, expected)


@with_sample_and_edge_case_data
def test_report_from_files(spark, data_dir, tmp_path):
    report = kmeans.report_stop_files(spark, data_dir, tmp_path).collect()
    store = Store(spark, tmp_path)
    centers = store.read("centers").orderBy("cluster_id").collect()
    rows, points = load_usable_rows(
        data_dir, table="export_records", ctes=f"WITH {EXPORT_CTES}"
    )
    assert_local_optimum(points, centers)
    labels = (
        squared_distances(points, to_matrix(row.center for row in centers))
        .argmin(axis=1)
        .tolist()
    )
    expected = [
        (
            row["file_id"],
            point,
            *map(row.get, REPORT_FIELDS),
            label,
            centers[label].row_count,
        )
        for row, point, label in zip(rows, points.tolist(), labels)
    ]
    assert_same_rows(report, expected)
    listing_counts_df = store.read("cluster_listing").groupBy("cluster_id").count()
    assert listing_counts_df.collect() == [(1, labels.count(1))]


def test_preview_filters_by_cluster_id(spark, awkward):
    all_rows = clusters.cluster_preview(spark, awkward).collect()
    filtered_rows = clusters.cluster_preview(spark, awkward, cluster_id=7).collect()
    assert filtered_rows
    assert_same_rows(filtered_rows, [row for row in all_rows if row.cluster_id == 7])


def test_recovers_two_synthetic_clusters(spark, tmp_path):
    years = [1950 + n % 9 for n in range(30)] + [2001 + n % 17 for n in range(90)]
    result = kmeans.kmeans_alt15(
        spark, write_tables_for_years(tmp_path, years)
    ).collect()
    actual = sorted((row.row_count, row.center[ALT15.index("year")]) for row in result)
    assert actual == [
        (30, pytest.approx(np.mean(years[:30]))),
        (90, pytest.approx(np.mean(years[30:]))),
    ]


def test_centers_by_feature_name(spark, tmp_path):
    result = kmeans.cluster_center_features(
        spark, write_tables_for_years(tmp_path, [1950, 2009, 2011])
    )
    years_df = result.where("feature = 'year'").select("row_count", "center", "overall")
    assert result.count() == 2 * 16
    assert sorted(years_df.collect()) == [(1, 1950, 1990), (2, 2010, 1990)]


def test_kmeans_on_alt15_features(spark, awkward):
    result = kmeans.kmeans_alt15(spark, awkward).orderBy("cluster_id").collect()
    rows, points = load_usable_rows(awkward, ALT15)
    assert_local_optimum(points, result)
    labels = squared_distances(points, to_matrix(row.center for row in result)).argmin(
        axis=1
    )
    for cluster in result:
        members = [
            row for row, label in zip(rows, labels) if label == cluster.cluster_id
        ]
        assert cluster.females == sum(row["gender"] == "F" for row in members)
        assert cluster.citations == sum(
            row["violation_type"] == "Citation" for row in members
        )


@with_sample_and_edge_case_data
def test_kmeans_on_wide_scaled_features(spark, data_dir):
    result = kmeans.kmeans_wide_scaled(spark, data_dir).collect()
    points = to_matrix(row["features"] for row in sql_rows(data_dir, WIDE_VECTORS))
    mean = points.mean(axis=0)
    stddev = points.std(axis=0)
    assert [row.row_count > 0 for row in result] == [True, True]
    assert_local_optimum((points - mean) / np.where(stddev > 0, stddev, 1), result)
    for row in result:
        assert row.raw_center == pytest.approx(row.center * stddev + mean)


def _expected_refit_clusters(data_dir: str) -> list[tuple]:
    (_, points), (cluster_ids, initial_centers) = load_usable_rows(
        data_dir
    ), brute_force.given_centers(data_dir)
    return brute_force.summarize_clusters(
        points, cluster_ids, brute_force.run_lloyd(points, initial_centers)
    )


@with_sample_and_edge_case_data
def test_refit_from_given_centers(spark, data_dir):
    assert_same_rows(
        kmeans.kmeans_from_given_centers(spark, data_dir).collect(),
        _expected_refit_clusters(data_dir),
    )


def test_interrupted_refit_resumes_after_last_completed_iteration(
    spark, sample, tmp_path, monkeypatch
):
    centers_per_call = []
    original_cluster_totals = lloyd.cluster_totals

    def fail_on_third_call(points, centers):
        centers_per_call.append(centers)
        if len(centers_per_call) == 3:
            raise InterruptedError
        return original_cluster_totals(points, centers)

    monkeypatch.setattr(lloyd, "cluster_totals", fail_on_third_call)
    with pytest.raises(InterruptedError):
        kmeans.kmeans_from_given_centers(spark, sample, tmp_path)
    resumed_df = kmeans.kmeans_from_given_centers(spark, sample, tmp_path)
    assert centers_per_call[3] == centers_per_call[2] != centers_per_call[0]
    assert_same_rows(resumed_df.collect(), _expected_refit_clusters(sample))


def _expected_refit_clusters_by_district(data_dir: str) -> list[tuple]:
    rows, points = load_usable_rows(data_dir)
    cluster_ids, initial_centers = brute_force.given_centers(data_dir)
    expected = []
    for district in {row["district"] or "" for row in rows}:
        subset = points[[(row["district"] or "") == district for row in rows]]
        summaries = brute_force.summarize_clusters(
            subset, cluster_ids, brute_force.run_lloyd(subset, initial_centers)
        )
        expected += [(district, *cluster) for cluster in summaries]
    return expected


@with_sample_and_edge_case_data
def test_refit_per_district(spark, data_dir):
    result = kmeans.kmeans_per_district(spark, data_dir)
    assert_same_rows(result.collect(), _expected_refit_clusters_by_district(data_dir))


@pytest.mark.usefixtures("tight_limits")
def test_refit_when_districts_exceed_memory_limit(spark, awkward):
    result = kmeans.kmeans_per_district(spark, awkward)
    assert_same_rows(result.collect(), _expected_refit_clusters_by_district(awkward))


def test_silhouette_matches_pairwise_reference(spark, awkward):
    (_, points), (cluster_ids, centers) = load_usable_rows(
        awkward
    ), brute_force.given_centers(awkward)
    labels = squared_distances(points, centers).argmin(axis=1)
    scores = brute_force.silhouette_scores(points, labels)
    expected = [
        (
            cluster_ids[label],
            int((labels == label).sum()),
            float(scores[labels == label].mean()),
        )
        for label in set(labels)
    ]
    assert_same_rows(clusters.cluster_silhouette(spark, awkward).collect(), expected)


@pytest.mark.parametrize(
    "years, expected",
    [([1999, 1998], [(7, 2, None)]), ([1999, 1999, 2011], [(7, 2, 1.0), (-3, 1, 0.0)])],
    ids=["one cluster", "equal rows and a lone row"],
)
def test_silhouette_of_tiny_clusters(spark, tmp_path, years, expected):
    result = clusters.cluster_silhouette(spark, write_tables_for_years(tmp_path, years))
    assert_same_rows(result.collect(), expected)


def test_choose_k_selects_highest_silhouette(spark, awkward):
    result, (_, points) = kmeans.kmeans_choose_k(
        spark, awkward
    ).collect(), load_usable_rows(awkward)
    silhouettes = {}
    for k in range(2, 9):
        cluster_rows = [row for row in result if row.k == k]
        assert len({tuple(row.center) for row in cluster_rows}) == k
        assert_local_optimum(points, cluster_rows)
        labels = squared_distances(
            points, to_matrix(row.center for row in cluster_rows)
        ).argmin(axis=1)
        silhouettes[k] = brute_force.silhouette_scores(points, labels).mean()
    for row in result:
        assert row.silhouette == pytest.approx(silhouettes[row.k])
        assert row.chosen == (row.k == max(silhouettes, key=silhouettes.get))


def test_k_is_capped_at_distinct_vector_count(spark, tmp_path):
    data_dir = write_tables_for_years(tmp_path, [1940, 1941, 2015, 2016, 2017, 2017])
    cluster_counts_df = (
        kmeans.kmeans_choose_k(spark, data_dir)
        .where("row_count > 0")
        .groupBy("k")
        .count()
    )
    assert dict(cluster_counts_df.collect()) == {2: 2, 3: 3, 4: 4, 5: 5}


def test_stability_across_initializations(spark, awkward, tmp_path):
    runs = (
        kmeans.kmeans_start_stability(spark, awkward, tmp_path)
        .orderBy("run_no")
        .collect()
    )
    _, points = load_usable_rows(awkward)
    distances_per_run = [
        squared_distances(points, to_matrix([run.center_0, run.center_1]))
        for run in runs
    ]
    assert [run.run_no for run in runs] == [1, 2, 3, 4, 5]
    for run, distances in zip(runs, distances_per_run):
        match_rate = np.mean(
            distances.argmin(axis=1) == distances_per_run[0].argmin(axis=1)
        )
        assert set(distances.argmin(axis=1)) == {0, 1}
        assert run.cost == pytest.approx(distances.min(axis=1).sum())
        labels = distances.argmin(axis=1)
        means = brute_force.update_centers(
            points, labels, to_matrix([run.center_0, run.center_1])
        )
        assert ((points - means[labels]) ** 2).sum() >= 0.98 * run.cost
        assert run.agreement == pytest.approx(max(match_rate, 1 - match_rate))
    best_run = min(runs, key=lambda run: run.cost)
    saved_centers = Store(spark, tmp_path).read("best_centers").collect()
    assert sorted(saved_centers) == [(0, best_run.center_0), (1, best_run.center_1)]


@pytest.mark.parametrize("query", [kmeans.kmeans_alt15, kmeans.kmeans_wide_scaled])
def test_one_distinct_vector_gives_one_cluster(spark, tmp_path, query):
    (cluster,) = query(spark, write_tables_for_years(tmp_path, [2008] * 7)).collect()
    assert (cluster.cluster_id, cluster.row_count, cluster.cost) == (
        0,
        7,
        pytest.approx(0),
    )


@pytest.mark.parametrize(
    "query",
    [
        kmeans.cluster_report,
        kmeans.report_stop_files,
        kmeans.kmeans_alt15,
        kmeans.kmeans_choose_k,
        kmeans.kmeans_per_district,
        kmeans.kmeans_start_stability,
        kmeans.kmeans_wide_scaled,
        clusters.cluster_silhouette,
    ],
)
def test_empty_input_returns_no_clusters(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_empty_input_leaves_given_centers_unchanged(spark, empty):
    expected = [
        (center["cluster_id"], center["center"], 0, 0.0) for center in made_up.CENTERS
    ]
    assert sorted(kmeans.kmeans_from_given_centers(spark, empty).collect()) == sorted(
        expected
    )
