"""Jobs that answer the request log, continue or rebuild the store, and choose a model."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkscope.operators import model as M
from linkscope.plans import lookup, model, requests, store
from linkscope.sources.store import PageStore
from tests import brute
from tests.compare import assert_same_rows

ERRORS = {
    "missing_url": "Error: `url` querystring parameter missing",
    "fetch_failed": "Error: url did not return status code 200",
}


def read(spark, folder, table):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_request_log_gets_the_answers_of_the_single_jobs(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    measures = {r.url: list(r[1:6]) for r in lookup.lookup_features(spark, folder).collect()}
    guesses = {r.url: r.prediction for r in lookup.lookup_predictions(spark, folder).collect()}
    refused = {r.request_id: ERRORS[r.reason] for r in requests.rejected_requests(spark, folder).collect()}
    stored = store.storage_counts(spark, folder).first().asDict()
    expected = {}
    for r in read(spark, folder, "lookup_requests"):
        key = (r["url"] or "").rstrip("/")
        if r["endpoint"] == "storage-count":
            answer = (200, stored, None)
        elif r["request_id"] in refused:
            answer = (400, None, refused[r["request_id"]])
        elif r["endpoint"] == "features":
            answer = (200, {"url": key, "features": measures[key]}, None)
        else:
            answer = (200, {"prediction": pytest.approx(guesses[key])}, None)
        expected[r["request_id"]] = (r["endpoint"], *answer)
    got = lookup.answer_request_log(spark, folder).collect()
    assert len(got) == len(expected)
    assert {r.request_id: (r.endpoint, r.status, r.body and json.loads(r.body), r.error) for r in got} == expected


def test_unknown_endpoints_and_an_empty_log(spark, data_root, tmp_dir):
    log = spark.createDataFrame([(1, "other", "https://a.test"), (2, "storage-count", None)], "request_id long, endpoint string, url string")
    fetches = spark.read.parquet(f"{data_root}/odd/web_fetches.parquet")
    got = lookup.answer_requests(log, PageStore(spark, f"{tmp_dir}/s"), fetches).collect()
    assert {(r.request_id, r.status, r.body) for r in got} == {(1, 404, None), (2, 200, '{"appearances": 0, "features": 0}')}
    assert lookup.answer_requests(log.where("false"), PageStore(spark, f"{tmp_dir}/t"), fetches).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stored_crawl_continues_by_one_level(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    best = brute.latest(read(spark, folder, "web_fetches"))
    pages = read(spark, folder, "stored_features")
    targets = {t for r in pages for t in r["links"]} - {r["url"] for r in pages}
    ok = {u: best[u]["html"] for u in targets if u in best and best[u]["status"] == 200 and best[u]["html"] is not None}
    totals = Counter()
    for r in read(spark, folder, "stored_appearances"):
        totals[r["url"]] += r["appearances"]
    for links in brute.page_links(ok).values():
        totals.update(links)
    measures = {u: row[2:] for u, row in brute.features(ok).items()}
    assert_same_rows(store.extend_stored_crawl(spark, folder), [
        (u, best[u]["status"] if u in best else None, u in ok, *measures.get(u, [None] * 5), totals[u]) for u in targets
    ])


def test_rebuilt_store_holds_one_crawl_from_all_seeds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    best = brute.latest(read(spark, folder, "web_fetches"))
    ok = {u: r["html"] for u, r in best.items() if r["status"] == 200 and r["html"] is not None}
    seeds = {s.rstrip("/") for r in read(spark, folder, "crawl_requests") for s in r["urls"].split(",")} - {""}
    pages, counts, _ = brute.crawl({1: (sorted(seeds), 3)}, brute.page_links(ok))
    got = model.rebuild_store_and_model(spark, folder).collect()
    assert {r.url: (r.level, r.appearances) for r in got} == {u: (level, counts[1].get(u)) for u, level in pages[1].items()}
    assert all((r.part is None) == (r.appearances is None) for r in got)
    labels = [r.appearances for r in got if r.part == "train"]
    assert all(min(labels) <= r.prediction <= max(labels) for r in got)


def test_best_candidate_is_chosen_saved_and_tested(spark, data_root, tmp_dir):
    folder = f"{data_root}/sf0.01"
    rows = store.training_set(spark, folder)
    kept = PageStore(spark, tmp_dir)
    got = model.select_forest(rows, kept, depths=(2,)).collect()
    assert {(r.left_out, r.max_depth) for r in got} == {(c, 2) for c in ["none", *model.FEATURE_COLUMNS]}
    (best,) = [r for r in got if r.chosen]
    assert best.validation_rmse == min(r.validation_rmse for r in got)
    assert all((r.test_rmse is None) != r.chosen for r in got)
    test = rows.where(M.split_tenth() >= 7)
    assert M.rmse(M.score(kept.load_model(), test)).first()["rmse"] == pytest.approx(best.test_rmse)
    assert [r.test_rmse for r in kept.read("evaluations").collect()] == [best.test_rmse]
    with pytest.raises(M.EmptyTrainingSetError):
        model.select_forest(rows.where(M.split_tenth() != 5).where(M.split_tenth() != 6), kept)


def test_store_over_given_tables_leaves_them_alone(spark, tmp_dir):
    given = spark.createDataFrame([("u", 1)], "url string, appearances long")
    kept = PageStore(spark, tmp_dir, {"appearances": given})
    kept.append("appearances", given)
    assert [tuple(r) for r in kept.read("appearances").collect()] == [("u", 1), ("u", 1)]
    kept.replace("appearances", kept.read("appearances").groupBy("url").agg(F.sum("appearances").alias("appearances")))
    assert [tuple(r) for r in kept.read("appearances").collect()] == [("u", 2)]
    assert given.count() == 1
