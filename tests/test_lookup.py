"""Lookup batches against a page store: hits, misses, rejects and reruns."""

import datetime
from pathlib import Path

from pyspark.sql import functions as F

from linkscope.operators.requests import rejected_requests
from linkscope.plans import lookup as L
from linkscope.plans.model import train_model
from linkscope.sources import snapshot as S
from linkscope.sources.store import PageStore

T0 = datetime.datetime(2026, 2, 1)
FETCH = "fetch_id long, url string, fetched_at timestamp, status int, html string, error string"
REQ = "request_id long, endpoint string, url string, requested_at timestamp"
FEAT = "url string, html string, links array<string>, characters_count int, images_count int, links_count int, url_length int, words_count int"


def make_store(spark, root):
    features = [
        (f"https://s.test/p{i}", "<a href='/x'></a>" + "<img>" * i, [f"https://s.test/p{i}/x"], 17 + 5 * i, i, 1, 16, 2)
        for i in range(6)
    ]
    appearances = [(f"https://s.test/p{i}", 10 * i) for i in range(4)] + [("https://s.test/only-count", 3)]
    return PageStore.create(
        spark, root,
        features=spark.createDataFrame(features, FEAT),
        appearances=spark.createDataFrame(appearances, "url string, appearances long"),
    )


def snapshot(spark):
    rows = [
        (1, "https://new.test/a", T0, 200, "<a href='/b'></a><img>", None),
        (2, "https://gone.test/x", T0, 404, "not found", None),
        (3, "https://moved.test/x", T0, 301, None, None),
        (4, "https://s.test/p5", T0, 200, "<p>fresh</p>", None),
    ]
    return S.latest_fetches(spark.createDataFrame(rows, FETCH))


def requests(spark, endpoint):
    urls = [
        "https://s.test/p1",       # stored features and count
        "https://s.test/p4/",      # stored features only, with a trailing slash
        "https://new.test/a",      # unknown, answers 200
        "https://new.test/a",      # repeated in the same batch
        "https://gone.test/x",     # unknown, answers 404
        "https://moved.test/x",    # unknown, answers 301
        None,
        "",
    ]
    rows = [(i, endpoint, u, T0) for i, u in enumerate(urls)] + [(0, endpoint, urls[0], T0)]
    return spark.createDataFrame(rows, REQ)


def test_features_batch_hit_miss_and_rerun(spark, tmp_dir):
    store = make_store(spark, f"{tmp_dir}/store")
    latest = snapshot(spark)
    before = store.read("features").count()
    answers = {r.url: r for r in L.answer_feature_requests(requests(spark, "features"), store, latest).collect()}
    assert set(answers) == {"https://s.test/p1", "https://s.test/p4", "https://new.test/a"}
    assert answers["https://s.test/p1"].source == "stored"
    assert answers["https://s.test/p4"].source == "stored"
    assert answers["https://new.test/a"].source == "fetched"
    assert answers["https://new.test/a"].images_count == 1
    assert store.read("features").count() == before + 1

    again = {r.url: r.source for r in L.answer_feature_requests(requests(spark, "features"), store, latest).collect()}
    assert again["https://new.test/a"] == "stored"
    assert store.read("features").count() == before + 1


def test_rejections(spark, tmp_dir):
    store = make_store(spark, f"{tmp_dir}/store")
    expected = {(4, "fetch_failed"), (5, "fetch_failed"), (6, "missing_url"), (7, "missing_url")}
    rejected = rejected_requests(
        requests(spark, "features"), store.read("features"), store.answers(), snapshot(spark).select("url", "ok")
    )
    assert {(r.request_id, r.reason) for r in rejected.collect()} == expected
    L.answer_feature_requests(requests(spark, "features"), store, snapshot(spark))
    assert {(r.request_id, r.reason) for r in store.read("rejections").collect()} == expected


def test_predictions_stored_model_and_writeback(spark, tmp_dir):
    store = make_store(spark, f"{tmp_dir}/store")
    train_model(store.read("features"), store.read("appearances"), store, num_trees=3, max_depth=2)
    latest = snapshot(spark)
    answers = {r.url: r for r in L.answer_prediction_requests(requests(spark, "prediction"), store, latest).collect()}
    assert answers["https://s.test/p1"].source == "stored"
    assert answers["https://s.test/p1"].prediction == 10.0
    assert answers["https://s.test/p4"].source == "model"
    assert answers["https://new.test/a"].source == "model"
    assert "https://gone.test/x" not in answers
    preds = {r.url: r.appearances for r in store.read("predictions").collect()}
    assert preds == {u: int(a.prediction) for u, a in answers.items() if a.source == "model"}
    assert store.read("appearances").count() == 5

    rerun = {r.url: r for r in L.answer_prediction_requests(requests(spark, "prediction"), store, latest).collect()}
    for url, value in preds.items():
        assert rerun[url].source == "stored" and rerun[url].prediction == float(value)
    assert store.read("predictions").count() == len(preds)


def test_model_is_not_loaded_when_every_key_has_a_count(spark, tmp_dir):
    store = make_store(spark, f"{tmp_dir}/store")
    reqs = spark.createDataFrame([(1, "prediction", "https://s.test/only-count/", T0)], REQ)
    got = L.answer_prediction_requests(reqs, store, snapshot(spark)).collect()
    assert [(r.url, r.prediction, r.source) for r in got] == [("https://s.test/only-count", 3.0, "stored")]
    assert not store.has_model()


def test_store_versions_and_empty_tables(spark, tmp_dir):
    store = PageStore(spark, f"{tmp_dir}/store")
    assert store.read("features").count() == 0
    df = spark.createDataFrame([("u", 1)], "url string, appearances long")
    store.append("appearances", df)
    store.append("appearances", df)
    current = store.read("appearances")
    store.replace("appearances", current.groupBy("url").agg(F.sum("appearances").alias("appearances")))
    assert [tuple(r) for r in store.read("appearances").collect()] == [("u", 2)]


def test_store_upkeep_jobs(spark, data_root):
    from collections import Counter

    from linkscope.operators import store as O
    from linkscope.plans import store as plans
    from tests import brute

    folder = f"{data_root}/odd"
    stored = [r.asDict() for r in spark.read.parquet(f"{folder}/stored_features.parquet").collect()]
    counts = [r.asDict() for r in spark.read.parquet(f"{folder}/stored_appearances.parquet").collect()]
    fetch_rows = [r.asDict() for r in spark.read.parquet(f"{folder}/web_fetches.parquet").collect()]
    best = brute.latest(fetch_rows)
    ok = {u: r["html"] for u, r in best.items() if r["status"] == 200 and r["html"] is not None}

    # refresh: ok stored urls get one fresh row, the rest keep all their rows
    refreshed = plans.refresh_stored_features(spark, folder)
    stored_urls = {r["url"] for r in stored}
    fresh = brute.features({u: ok[u] for u in stored_urls if u in ok})
    expected = [(u, *v) for u, v in fresh.items()] + [
        (r["url"], r["html"], list(r["links"]), r["characters_count"], r["images_count"],
         r["links_count"], r["url_length"], r["words_count"])
        for r in stored if r["url"] not in fresh
    ]
    from tests.compare import rows

    assert rows(tuple(r) for r in refreshed.collect()) == rows(expected)
    latest = spark.createDataFrame(
        [(i, u, T0, 200, h, None) for i, (u, h) in enumerate(ok.items())], FETCH
    )
    again = O.refresh_features(refreshed, S.latest_outcomes(latest), latest)
    assert rows(tuple(r) for r in again.collect()) == rows(tuple(r) for r in refreshed.collect())

    # merge: stored totals plus the snapshot's link elements
    merged = {r.url: r.appearances for r in plans.merge_appearances(spark, folder).collect()}
    total = Counter()
    for r in counts:
        total[r["url"]] += r["appearances"]
    for links in brute.page_links(ok).values():
        total.update(links)
    assert merged == dict(total)

    # compaction: one row per url in both tables
    summary = {r.table: (r.rows_before, r.rows_after) for r in plans.compact_store(spark, folder).collect()}
    assert summary["features"] == (len(stored), len(stored_urls))
    assert summary["appearances"] == (len(counts), len({r["url"] for r in counts}))

    # validation: recomputed measures against stored ones
    got = {tuple(r) for r in plans.validate_stored_features(spark, folder).collect()}
    exp = set()
    names = ["characters_count", "images_count", "links_count", "url_length", "words_count"]
    for r in stored:
        html, links, *measures = brute.features({r["url"]: r["html"]})[r["url"]]
        if Counter(links) != Counter(r["links"]):
            exp.add((r["url"], "links", len(r["links"]), len(links)))
        for name, value in zip(names, measures):
            if value != r[name]:
                exp.add((r["url"], name, r[name], value))
    assert got == exp


def test_prediction_jobs_over_whole_tables(spark, data_root):
    from tests import brute

    folder = f"{data_root}/odd"
    read = lambda t: spark.read.parquet(f"{folder}/{t}.parquet").collect()
    reqs = {}
    for r in read("lookup_requests"):
        reqs.setdefault(r.request_id, r)
    keys = {r.url.rstrip("/") for r in reqs.values() if r.endpoint == "prediction" and r.url and r.url.rstrip("/")}
    counts = {}
    for r in read("stored_appearances"):
        counts.setdefault(r.url, set()).add(r.appearances)
    stored_urls = {r.url for r in read("stored_features")}
    best = brute.latest([r.asDict() for r in read("web_fetches")])
    ok = {u for u, r in best.items() if r["status"] == 200 and r["html"] is not None}
    labels = [r.appearances for r in read("stored_appearances") if r.url in stored_urls]

    answers = {r.url: r for r in L.lookup_predictions(spark, folder).collect()}
    expected_keys = {k for k in keys if k in counts or k in stored_urls or k in ok}
    assert set(answers) == expected_keys
    for key, row in answers.items():
        if key in counts:
            assert row.source == "stored" and row.prediction in counts[key]
        else:
            assert row.source == "model"
            assert min(labels) <= row.prediction <= max(labels)

    written = {r.url: r.appearances for r in L.prediction_writeback(spark, folder).collect()}
    # Each call trains and scores on its own copy of the store, with the same seed.
    assert written == {k: int(r.prediction) for k, r in answers.items() if r.source == "model"}


def test_small_batches_read_only_their_parts_of_the_store(spark, tmp_dir):
    names = [f"https://s.test/{i}" for i in range(200)]
    rows = spark.createDataFrame([(u, i) for i, u in enumerate(names)], "url string, appearances long")
    store = PageStore.create(spark, f"{tmp_dir}/store", appearances=rows, parts=16)
    store.append("appearances", spark.createDataFrame([(names[7], 1000)], "url string, appearances long"))
    spark.createDataFrame([(names[7],), ("https://unknown.test/",)], "url string").write.parquet(f"{tmp_dir}/keys")
    keys = spark.read.parquet(f"{tmp_dir}/keys")
    found = store.find("appearances", keys)
    assert "dynamicpruning" in found._jdf.queryExecution().toString()
    wanted = {r.part for r in keys.select(F.pmod(F.xxhash64("url"), F.lit(16)).alias("part")).collect()}
    # Files of all other parts are spoilt on purpose, so that reading one of them would fail.
    spoilt = 0
    for folder in Path(store.current_path("appearances").removeprefix("file:")).glob("url_part_of_16=*"):
        if int(folder.name.split("=")[1]) not in wanted:
            for file in folder.glob("*.parquet"):
                file.write_bytes(b"not parquet")
                (folder / f".{file.name}.crc").unlink(missing_ok=True)
                spoilt += 1
    assert spoilt >= 10
    assert sorted(map(tuple, found.collect())) == [(names[7], 7), (names[7], 1000)]
