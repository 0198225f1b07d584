"""Jobs whose result plain SQL can state, compared with that SQL in DuckDB."""

import pytest

from linkscope.plans import crawl, model, pages, requests, store
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("latest_fetches", pages.latest_fetches, pages.LATEST_FETCH_SQL),
    ("ok_pages", pages.ok_pages, pages.OK_PAGES_SQL),
    ("fetch_status_counts", pages.fetch_status_counts, pages.FETCH_STATUS_COUNTS_SQL),
    ("fetch_with_retries", pages.fetch_with_retries, pages.FETCH_WITH_RETRIES_SQL),
    ("fetch_quarantine", pages.fetch_quarantine, pages.FETCH_QUARANTINE_SQL),
    ("characters_count", pages.characters_count, pages.CHARACTERS_COUNT_SQL),
    ("url_length", pages.url_length, pages.URL_LENGTH_SQL),
    ("words_count", pages.words_count, pages.WORDS_COUNT_SQL),
    ("normalize_requests", requests.normalize_requests, requests.NORMALIZE_REQUESTS_SQL),
    ("hot_requested_urls", requests.hot_requested_urls, requests.HOT_REQUESTED_URLS_SQL),
    ("lookup_urls", requests.lookup_urls, requests.LOOKUP_URLS_SQL),
    ("lookup_misses_to_fetch", requests.lookup_misses_to_fetch, requests.LOOKUP_MISSES_TO_FETCH_SQL),
    ("rejected_requests", requests.rejected_requests, requests.REJECTED_REQUESTS_SQL),
    ("request_hit_rate", requests.request_hit_rate, requests.REQUEST_HIT_RATE_SQL),
    ("storage_counts", store.storage_counts, store.STORAGE_COUNTS_SQL),
    ("stored_appearance_conflicts", store.stored_appearance_conflicts, store.STORED_APPEARANCE_CONFLICTS_SQL),
    ("duplicate_stored_features", store.duplicate_stored_features, store.DUPLICATE_STORED_FEATURES_SQL),
    ("next_frontier", store.next_frontier, store.NEXT_FRONTIER_SQL),
    ("training_set", store.training_set, store.TRAINING_SET_SQL),
    ("train_test_split", model.train_test_split, model.TRAIN_TEST_SPLIT_SQL),
    ("mean_model_rmse", model.mean_model_rmse, model.MEAN_MODEL_RMSE_SQL),
    ("seed_urls", crawl.seed_urls, crawl.SEED_URLS_SQL),
    ("fetch_seed_pages", crawl.fetch_seed_pages, crawl.FETCH_SEED_PAGES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, name, job, sql):
    folder = f"{data_root}/{folder_name}"
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(job(spark, folder), expected)
