"""Every deterministic query matches its reference SQL."""

import pytest

from kerbside.plans import (
    clusters,
    clusters_sql,
    dictionaries,
    dictionaries_sql,
    encoding,
    encoding_sql,
    features,
    features_sql,
    forests,
    forests_sql,
    loading,
    loading_sql,
    streams,
    streams_sql,
)
from kerbside.session import map_concurrently
from tests import made_up
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    loading.ingest_stop_files: loading_sql.EXPORT_RECORDS,
    loading.ingest_quoted_csv: loading_sql.CSV_RECORDS,
    loading.rejected_lines: loading_sql.REJECTED_LINES,
    loading.file_load_audit: loading_sql.FILE_AUDIT,
    loading.strict_file_check: loading_sql.STRICT_FAILURES,
    loading.shifted_records: loading_sql.SHIFTED_RECORDS,
    loading.union_record_sources: loading_sql.ALL_RECORDS,
    loading.merge_stop_updates: loading_sql.MERGED_RECORDS,
    loading.full_analysis_run: loading_sql.OUTPUT_COUNTS,
    encoding.encode_stops: encoding_sql.ENCODED_STOPS,
    encoding.encoding_failures: encoding_sql.FAILURES,
    encoding.encoding_coverage: encoding_sql.COVERAGE,
    encoding.year_repair_audit: encoding_sql.YEAR_REPAIRS,
    encoding.distinct_values: encoding_sql.DISTINCT_VALUES,
    encoding.distinct_codes: encoding_sql.DISTINCT_CODES,
    encoding.out_of_state_flags: encoding_sql.OUT_OF_STATE_FLAGS,
    encoding.stop_outcome_summary: encoding_sql.OUTCOME_SUMMARY,
    dictionaries.dictionary_fit: dictionaries_sql.DICTIONARIES,
    dictionaries.index_stop_files: dictionaries_sql.INDEXED_EXPORT_RECORDS,
    dictionaries.dictionary_apply: dictionaries_sql.INDEXED_UPDATES,
    dictionaries.dictionary_invert: dictionaries_sql.DECODED_INDICES,
    dictionaries.dictionary_extend: dictionaries_sql.EXTENDED_DICTIONARIES,
    dictionaries.one_hot_dl_state: dictionaries_sql.ONE_HOT_DL_STATE,
    dictionaries.state_list_positions: dictionaries_sql.STATE_LIST_POSITIONS,
    dictionaries.sorted_position_codes: dictionaries_sql.SORTED_POSITION_CODES,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    features.stacked_feature_vectors: features_sql.STACKED_VECTORS,
    features.wide_feature_vectors: features_sql.WIDE_VECTORS,
    features.sparse_one_hot_features: features_sql.SPARSE_VECTORS,
    features.labeled_examples: features_sql.LABELED_EXAMPLES,
    features.feature_statistics: features_sql.FEATURE_STATISTICS,
    features.label_rates_by_feature: features_sql.LABEL_RATES,
    clusters.nearest_center: clusters_sql.NEAREST_CENTERS,
    clusters.cluster_sizes: clusters_sql.CLUSTER_SIZES,
    clusters.cluster_preview: clusters_sql.CLUSTER_PREVIEW,
    clusters.cluster_profile: clusters_sql.CLUSTER_PROFILE,
    clusters.cluster_top_vehicles: clusters_sql.TOP_VEHICLES,
    clusters.cluster_outliers: clusters_sql.OUTLIERS,
    clusters.refresh_cluster_assignments: clusters_sql.ASSIGNMENT_CHANGES,
    forests.forest_vote_scores: forests_sql.VOTE_SCORES,
    forests.score_published_files: forests_sql.SCORED_CSV_RECORDS,
    forests.forest_success_rate: forests_sql.SUCCESS_RATES,
    forests.forest_errors_by_group: forests_sql.ERRORS_BY_GROUP,
    forests.forest_vote_thresholds: forests_sql.VOTE_THRESHOLDS,
    forests.forest_leaf_rules: forests_sql.LEAF_RULES,
    forests.forest_feature_importance: forests_sql.FEATURE_IMPORTANCE,
    streams.stream_ingest_files: loading_sql.EXPORT_RECORDS,
    streams.stream_dictionary_refresh: dictionaries_sql.EXPORT_DICTIONARIES,
    streams.stream_feature_upsert: streams_sql.CURRENT_FEATURES,
    streams.stream_unseen_values: streams_sql.UNSEEN_VALUES,
    streams.stream_daily_cluster_sizes: streams_sql.DAILY_CLUSTER_SIZES,
    streams.stream_forest_monitor: streams_sql.DAILY_SUCCESS_RATES,
}

# Queries whose execution plan depends on the data size.
SIZE_DEPENDENT_QUERIES = [
    loading.ingest_stop_files,
    loading.file_load_audit,
    loading.merge_stop_updates,
    dictionaries.index_stop_files,
    dictionaries.dictionary_apply,
    dictionaries.dictionary_invert,
    dictionaries.dictionary_extend,
    dictionaries.state_list_positions,
    dictionaries.sorted_position_codes,
    features.sparse_one_hot_features,
    clusters.refresh_cluster_assignments,
    streams.stream_daily_cluster_sizes,
    streams.stream_feature_upsert,
    streams.stream_unseen_values,
]

MODEL_DEPENDENT_QUERIES = [
    query
    for query in SQL_BY_QUERY
    if query.__module__ in (clusters.__name__, forests.__name__)
]


def _name(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=_name)
def test_query_matches_sql(spark, query, sample, awkward, empty):
    def check_dataset(data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])

    map_concurrently(spark, check_dataset, [sample, awkward, empty])


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES, ids=_name)
def test_query_matches_sql_with_large_data_plan(spark, query, awkward):
    assert_matches_sql(query(spark, awkward), awkward, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", MODEL_DEPENDENT_QUERIES, ids=_name)
def test_query_matches_sql_without_stored_models(spark, query, tmp_path):
    tables = {
        "stops": [made_up.make_record(row_id=1)],
        "stop_updates": [made_up.make_message(1, 1, 0)],
    }
    tables["stop_csv_lines"] = made_up.make_line_table(
        {1: ["header", made_up.csv_line(made_up.DEFAULT_RECORD)]}
    )
    data_dir = made_up.write_tables(tmp_path, tables)
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


def test_full_analysis_of_a_single_record(spark, tmp_path):
    lines = made_up.make_line_table(
        {1: [made_up.HEADER, made_up.export_line(made_up.DEFAULT_RECORD)]}
    )
    data_dir = made_up.write_tables(tmp_path, {"stop_lines": lines})
    result = loading.full_analysis_run(spark, data_dir)
    assert_matches_sql(result, data_dir, loading_sql.OUTPUT_COUNTS)


@pytest.mark.parametrize(
    "wrong_sql",
    [
        "SELECT * FROM ({}) WHERE row_id <> 7",
        "SELECT * REPLACE (squared_distance + 0.001 AS squared_distance) FROM ({})",
        "SELECT * REPLACE (cluster_id::DOUBLE AS cluster_id) FROM ({})",
    ],
    ids=["missing row", "other value", "other type"],
)
def test_sql_comparison_detects_mismatches(spark, tmp_path, wrong_sql):
    tables = {
        "stops": [made_up.make_record(row_id=7)],
        "given_centers": made_up.CENTERS,
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    result = clusters.nearest_center(spark, data_dir)
    with pytest.raises(AssertionError):
        assert_matches_sql(
            result, data_dir, wrong_sql.format(clusters_sql.NEAREST_CENTERS)
        )
