"""Streaming jobs: files arriving over time, restarts, late rows and repeats."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from linkscope import schemas
from linkscope.plans import crawl, links, lookup, requests
from linkscope.sources import snapshot as S
from linkscope.sources.tables import stored_features, web_fetches
from linkscope.streaming import crawl_requests, jobs, link_appearances, lookup_features, request_counts
from linkscope.streaming.common import run_to_end
from tests.compare import assert_same_rows, rows


def split_into_files(source, order_column, target_dir, parts, repeat_first=False):
    """Write ``source`` sorted by ``order_column`` as ``parts`` files; return their paths."""
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_column, "ascending")]))
    step = max(1, -(-table.num_rows // parts))
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if repeat_first and i == parts - 1:
            chunk = chunk if chunk.num_rows else table.slice(0, 1)
        path = os.path.join(target_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def stage(paths, live_dir, upto):
    os.makedirs(live_dir, exist_ok=True)
    for p in paths[:upto]:
        dst = os.path.join(live_dir, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)


def stream(spark, live_dir, name):
    return spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", 1).parquet(live_dir)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_link_appearances_stream_with_restart(spark, data_root, tmp_dir, folder_name):
    folder = f"{data_root}/{folder_name}"
    paths = split_into_files(f"{folder}/web_fetches.parquet", "fetch_id", tmp_dir, 4)
    live, out = f"{tmp_dir}/live", f"{tmp_dir}/out"
    stage(paths, live, 2)
    run_to_end(link_appearances.start(stream(spark, live, "web_fetches"), out))
    stage(paths, live, 4)
    run_to_end(link_appearances.start(stream(spark, live, "web_fetches"), out))
    expected = [tuple(r) for r in links.link_appearances(spark, folder).collect()]
    assert_same_rows(link_appearances.current_counts(spark, out), expected)


def test_late_older_fetch_never_replaces_a_newer_one(spark, tmp_dir):
    import datetime

    import pandas as pd

    t = datetime.datetime(2026, 3, 1)
    live = f"{tmp_dir}/live"
    os.makedirs(live)
    newer = pd.DataFrame({
        "fetch_id": [10, 11], "url": ["https://p.test", "https://q.test"],
        "fetched_at": [t, t], "status": pd.array([200, 200], dtype="Int32"),
        "html": ['<a href="https://x.test"></a>', '<a href="https://x.test"></a>'], "error": [None, None],
    })
    late = pd.DataFrame({
        "fetch_id": [5, 11, 12], "url": ["https://p.test", "https://q.test", "https://q.test"],
        "fetched_at": [t - datetime.timedelta(days=1), t, t + datetime.timedelta(days=1)],
        "status": pd.array([200, 200, 500], dtype="Int32"),
        "html": ['<a href="https://y.test"></a>', '<a href="https://x.test"></a>', None], "error": [None, None, None],
    })
    out = f"{tmp_dir}/out"
    newer.to_parquet(f"{live}/a.parquet", coerce_timestamps="us")
    run_to_end(link_appearances.start(stream(spark, live, "web_fetches"), out))
    late.to_parquet(f"{live}/b.parquet", coerce_timestamps="us")
    run_to_end(link_appearances.start(stream(spark, live, "web_fetches"), out))
    got = {r.url: r.appearances for r in link_appearances.current_counts(spark, out).collect()}
    assert got == {"https://x.test": 1}


def test_request_counts_stream(spark, data_root, tmp_dir):
    folder = f"{data_root}/odd"
    paths = split_into_files(f"{folder}/lookup_requests.parquet", "request_id", tmp_dir, 3)
    live, out = f"{tmp_dir}/live", f"{tmp_dir}/out"
    stage(paths, live, 1)
    run_to_end(request_counts.start(stream(spark, live, "lookup_requests"), out))
    stage(paths, live, 3)
    run_to_end(request_counts.start(stream(spark, live, "lookup_requests"), out))
    seen, counts = set(), {}
    for r in pq.read_table(f"{folder}/lookup_requests.parquet").to_pylist():
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        if not r["url"] or not r["url"].rstrip("/"):
            continue
        hour = r["requested_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        key = (hour, r["url"].rstrip("/"))
        counts[key] = counts.get(key, 0) + 1
    assert_same_rows(request_counts.current_counts(spark, out), [(h, u, n) for (h, u), n in counts.items()])


def test_lookup_features_stream_fetches_each_key_once(spark, data_root, tmp_dir):
    folder = f"{data_root}/odd"
    paths = split_into_files(f"{folder}/lookup_requests.parquet", "request_id", tmp_dir, 3)
    live, out = f"{tmp_dir}/live", f"{tmp_dir}/out"
    latest = S.latest_fetches(web_fetches(spark, folder))
    initial = stored_features(spark, folder)
    stage(paths, live, 2)
    run_to_end(lookup_features.start(stream(spark, live, "lookup_requests"), initial, latest, out))
    stage(paths, live, 3)
    run_to_end(lookup_features.start(stream(spark, live, "lookup_requests"), initial, latest, out))
    expected = [tuple(r) for r in lookup.lookup_features(spark, folder).collect()]
    assert_same_rows(lookup_features.answers(spark, out), expected)
    appended = lookup_features.appended_features(spark, out)
    assert appended.count() == appended.select("url").distinct().count()
    assert appended.count() == sum(1 for r in expected if r[-1] == "fetched")
    refused = requests.rejected_requests(spark, folder).where("endpoint = 'features'")
    assert_same_rows(lookup_features.rejected(spark, out), [tuple(r) for r in refused.collect()])


def test_a_lookup_batch_reads_no_earlier_answers(spark, data_root, tmp_dir):
    folder = f"{data_root}/odd"
    paths = split_into_files(f"{folder}/lookup_requests.parquet", "request_id", tmp_dir, 2)
    live, out = f"{tmp_dir}/live", f"{tmp_dir}/out"
    for upto in (1, 2):
        stage(paths, live, upto)
        run_to_end(lookup_features.start(stream(spark, live, "lookup_requests"), stored_features(spark, folder), web_fetches(spark, folder), out))
        if upto == 1:  # out of the second batch's sight
            os.rename(f"{out}/answers", f"{out}/answers-1")
            os.rename(f"{out}/appended_features", f"{out}/appended-1")
    first = spark.read.parquet(f"{out}/answers-1/*").select("url")
    second = spark.read.parquet(f"{out}/answers/*").select("url")
    assert first.count() and second.count() and first.intersect(second).isEmpty()


def test_crawl_requests_stream_runs_each_run_once(spark, data_root, tmp_dir):
    folder = f"{data_root}/sf0.01"
    paths = split_into_files(f"{folder}/crawl_requests.parquet", "run_id", tmp_dir, 3)
    # The same first request delivered again in a later file.
    resubmitted = os.path.join(tmp_dir, "part-999.parquet")
    pq.write_table(pq.read_table(paths[0]), resubmitted)
    paths.append(resubmitted)
    live, out = f"{tmp_dir}/live", f"{tmp_dir}/out"
    latest = S.latest_fetches(web_fetches(spark, folder))
    stage(paths, live, 2)
    run_to_end(crawl_requests.start(stream(spark, live, "crawl_requests"), latest, out))
    stage(paths, live, 4)
    run_to_end(crawl_requests.start(stream(spark, live, "crawl_requests"), latest, out))
    result = crawl_requests.results(spark, out)
    batch = crawl.run_crawl(spark, folder)
    assert rows(tuple(r) for r in result.appearances.collect()) == rows(tuple(r) for r in batch.appearances.collect())
    assert rows(tuple(r) for r in result.features.collect()) == rows(tuple(r) for r in batch.features.collect())
    from linkscope.streaming.common import read_batches

    ledger = read_batches(spark, f"{out}/ledger", "run_id long, batch_id long")
    assert ledger.count() == ledger.select("run_id").distinct().count()


def test_registered_streams_match_their_batch_jobs(spark, data_root):
    folder = f"{data_root}/odd"
    assert_same_rows(jobs.streaming_link_appearances(spark, folder),
                     [tuple(r) for r in links.link_appearances(spark, folder).collect()])
    assert_same_rows(jobs.streaming_crawl_requests(spark, folder),
                     [tuple(r) for r in crawl.crawl_appearances(spark, folder).collect()])
    assert_same_rows(jobs.streaming_lookup_features(spark, folder),
                     [tuple(r) for r in lookup.lookup_features(spark, folder).collect()])


def test_folder_and_file_tables_stream_alike(spark, data_root, tmp_dir):
    source = f"{data_root}/sf0.01"
    for name in ("web_fetches", "lookup_requests", "crawl_requests", "stored_features", "stored_appearances"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_dir}/{name}.parquet")
    for job in (jobs.streaming_link_appearances, jobs.streaming_request_counts,
                jobs.streaming_lookup_features, jobs.streaming_crawl_requests):
        rows = [tuple(r) for r in job(spark, source).collect()]
        assert rows
        assert_same_rows(job(spark, tmp_dir), rows)


def test_newest_fetches_leave_bodies_in_arrow():
    batch = pa.RecordBatch.from_pylist([
        {"url": "a", "fetched_at": 2, "fetch_id": 1, "status": 200, "html": "new"},
        {"url": "a", "fetched_at": 1, "fetch_id": 3, "status": 200, "html": "old"},
        {"url": "b", "fetched_at": 1, "fetch_id": 4, "status": None, "html": None},
        {"url": "b", "fetched_at": 1, "fetch_id": 5, "status": 200, "html": ""},
    ])
    newest, = link_appearances._newest_per_url([batch])
    assert isinstance(newest, pa.RecordBatch) and newest.schema == batch.schema
    assert sorted(newest["html"].to_pylist()) == ["", "new"]
    assert next(link_appearances._newest_per_url([batch.slice(0, 0)])).num_rows == 0
