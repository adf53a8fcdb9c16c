"""Each job against its DuckDB statement, on sf0.01 and on the table copy with odd rows."""

import pytest

from conftest import duck
from helpers import assert_same_rows
from kvartal.plans import checks, collect, modelling, reports, saved_models, serving, tables, training
from kvartal.streaming import ingest
from kvartal.streaming import requests as stream_requests

CASES = [
    (training.build_training_set, training.TRAINING_ROWS_SQL),
    (training.dedup_listings_per_segment, training.DEDUP_LISTINGS_PER_SEGMENT_SQL),
    (training.top_listings_per_segment, training.TOP_LISTINGS_PER_SEGMENT_SQL),
    (training.latest_listing_per_key, training.LATEST_LISTING_PER_KEY_SQL),
    (training.training_set_funnel, training.TRAINING_SET_FUNNEL_SQL),
    (training.room_count_distribution, training.ROOM_COUNT_DISTRIBUTION_SQL),
    (training.extract_listing_ids, training.EXTRACT_LISTING_IDS_SQL),
    (training.cross_segment_duplicates, training.CROSS_SEGMENT_DUPLICATES_SQL),
    (training.listing_price_changes, training.LISTING_PRICE_CHANGES_SQL),
    (training.build_exploration_set, training.BUILD_EXPLORATION_SET_SQL),
    (checks.check_listing_keys, checks.CHECK_LISTING_KEYS_SQL),
    (checks.find_orphan_processed_rows, checks.FIND_ORPHAN_PROCESSED_ROWS_SQL),
    (checks.stale_processed_rows, checks.STALE_PROCESSED_ROWS_SQL),
    (checks.header_conformance, checks.HEADER_CONFORMANCE_SQL),
    (checks.snapshot_quality_report, checks.SNAPSHOT_QUALITY_REPORT_SQL),
    (checks.parse_snapshot_file_names, checks.PARSE_SNAPSHOT_FILE_NAMES_SQL),
    (serving.parse_price_requests, serving.PARSE_PRICE_REQUESTS_SQL),
    (serving.validate_price_requests, serving.VALIDATE_PRICE_REQUESTS_SQL),
    (serving.request_outcome_counts, serving.REQUEST_OUTCOME_COUNTS_SQL),
    (serving.latest_registered_model, serving.LATEST_REGISTERED_MODEL_SQL),
    (serving.registered_model_versions, serving.REGISTERED_MODEL_VERSIONS_SQL),
    (modelling.split_train_test, modelling.SPLIT_TRAIN_TEST_SQL),
    (modelling.standard_scale_features, modelling.STANDARD_SCALE_FEATURES_SQL),
    (modelling.fit_linear_price_model, modelling.FIT_LINEAR_PRICE_MODEL_SQL),
    (modelling.regression_metrics_by_rooms, modelling.REGRESSION_METRICS_BY_ROOMS_SQL),
    (modelling.train_and_evaluate, modelling.TRAIN_AND_EVALUATE_SQL),
    (modelling.knn_price_estimate, modelling.KNN_PRICE_ESTIMATE_SQL),
    (modelling.evaluate_saved_model, modelling.EVALUATE_SAVED_MODEL_SQL),
    (modelling.train_price_model_from_table, modelling.TRAIN_PRICE_MODEL_FROM_TABLE_SQL),
    (modelling.publish_price_model, modelling.PUBLISH_PRICE_MODEL_SQL),
    (modelling.batch_lifecycle_run, modelling.BATCH_LIFECYCLE_RUN_SQL),
    (tables.refresh_processed_table, tables.REFRESH_PROCESSED_TABLE_SQL),
    (tables.create_listing_tables, tables.CREATE_LISTING_TABLES_SQL),
    (collect.collect_listing_snapshots, collect.COLLECT_LISTING_SNAPSHOTS_SQL),
    (stream_requests.stream_request_outcome_counts, serving.REQUEST_OUTCOME_COUNTS_SQL),
    (ingest.stream_snapshot_ingest, ingest.STREAM_SNAPSHOT_INGEST_SQL),
    (checks.audit_raw_table_loads, checks.AUDIT_RAW_TABLE_LOADS_SQL),
    (reports.listing_supply_by_week, reports.LISTING_SUPPLY_BY_WEEK_SQL),
    (saved_models.top_bargains_per_district, saved_models.TOP_BARGAINS_PER_DISTRICT_SQL),
    (reports.district_price_report, reports.DISTRICT_PRICE_REPORT_SQL),
    (saved_models.score_requests_with_saved_model, saved_models.SCORE_REQUESTS_WITH_SAVED_MODEL_SQL),
    (saved_models.rank_saved_models, saved_models.RANK_SAVED_MODELS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_statement(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir).execute(sql).fetchall())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scoring_matches_statement(spark, request, which):
    from kvartal.plans.serving import SCORE_PRICE_REQUESTS_SQL, score_price_requests

    tables_dir = request.getfixturevalue(which)
    got = {r["request_id"]: r for r in score_price_requests(spark, tables_dir).collect()}
    want = {r[0]: r for r in duck(tables_dir).execute(SCORE_PRICE_REQUESTS_SQL).fetchall()}
    assert set(got) == set(want)
    exact = 0
    for rid, (_, status, reason, price, negative, text) in want.items():
        g = got[rid]
        assert (g["status"], g["reason"], g["negative_price"]) == (status, reason, negative)
        if price is None:
            assert g["predicted_price"] is None and g["result"] == "error"
            continue
        assert g["predicted_price"] == pytest.approx(price, abs=0.011)
        if g["predicted_price"] == price:
            exact += 1
            assert g["result"] == text
    assert exact > 0.9 * sum(1 for w in want.values() if w[3] is not None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_knn_within_allowed_neighbours(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in modelling.approx_knn_price_estimate(spark, tables_dir).collect()}
    bounds = {r[0]: (r[1], r[2]) for r in duck(tables_dir).execute(modelling.APPROX_KNN_BOUNDS_SQL).fetchall()}
    assert set(got) == set(bounds)
    for rid, (low, high) in bounds.items():
        assert low - 1e-6 <= got[rid] <= high + 1e-6
