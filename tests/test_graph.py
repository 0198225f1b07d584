"""Graph algorithms against plain-Python versions."""

import pytest
from pyspark.sql import functions as F

from linkscope.operators import graph as G
from linkscope.operators.url_ids import url_ids
from linkscope.plans import graph as plans
from tests import brute

SMALL = {
    "a": ["b", "b", "c", "a"],  # parallel edges and a self-link
    "b": ["c"],
    "c": ["a", "z"],             # z has no out-edges
    "d": [],                     # an isolated page
    "e": ["f"],
    "g": ["f", "h"],
}


def edges_of(spark, adjacency):
    rows = [(u, t) for u, ls in adjacency.items() for t in ls]
    return spark.createDataFrame(rows, "src string, dst string")


def pages_of(spark, adjacency):
    return spark.createDataFrame([(u,) for u in adjacency], "url string")


def test_pagerank_small(spark):
    got = {r.url: r.rank for r in G.pagerank(edges_of(spark, SMALL), pages_of(spark, SMALL)).collect()}
    exp = brute.pagerank(SMALL, SMALL)
    assert set(got) == set(exp)
    assert max(abs(got[v] - exp[v]) for v in exp) < 1e-12
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_small(spark):
    got = {r.url: r.component for r in G.connected_components(edges_of(spark, SMALL), pages_of(spark, SMALL)).collect()}
    assert got == brute.components(SMALL, SMALL)


def test_components_long_chain(spark):
    chain = {f"n{i:03d}": [f"n{i + 1:03d}"] for i in range(60)}
    got = {r.url: r.component for r in G.connected_components(edges_of(spark, chain)).collect()}
    assert set(got.values()) == {"n000"}


def test_hops_and_pairs_small(spark, tmp_dir):
    seeds = spark.createDataFrame([("a",), ("q",)], "url string")
    got = {r.url: r.hops for r in G.hop_distances(seeds, edges_of(spark, SMALL), tmp_dir).collect()}
    assert got == brute.bfs_hops(["a", "q"], SMALL)
    pairs = {(r.a, r.b) for r in G.reciprocal_links(edges_of(spark, SMALL)).collect()}
    assert pairs == {("a", "c")}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_graph_jobs_on_tables(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/web_fetches.parquet").collect()]
    best = brute.latest(rows)
    ok = {u: r["html"] for u, r in best.items() if r["status"] == 200 and r["html"] is not None}
    pl = brute.page_links(ok)

    ranks = {r.url: r.rank for r in plans.link_pagerank(spark, folder).collect()}
    exp = brute.pagerank(pl, pl)
    assert set(ranks) == set(exp)
    assert max(abs(ranks[v] - exp[v]) for v in exp) < 1e-12

    comps = {r.url: r.component for r in plans.link_components(spark, folder).collect()}
    assert comps == brute.components(pl, pl)

    seeds = set()
    for r in spark.read.parquet(f"{folder}/crawl_requests.parquet").collect():
        seeds |= {s.rstrip("/") for s in r.urls.split(",") if s.rstrip("/")}
    hops = {r.url: r.hops for r in plans.seed_hop_distance(spark, folder).collect()}
    assert hops == brute.bfs_hops(sorted(seeds), pl)

    recip = {(min(u, t), max(u, t)) for u, ls in pl.items() for t in ls if u != t and u in pl.get(t, [])}
    assert {(r.a, r.b) for r in plans.reciprocal_links(spark, folder).collect()} == recip
    orphans = {u for u in pl if not any(u in ls for v, ls in pl.items() if v != u)}
    assert {r.url for r in plans.orphan_pages(spark, folder).collect()} == orphans


def hub_graph():
    """One page holds most links (with repeats); the rest form short chains."""
    graph = {"hub": [f"n{i}" for i in range(200)] + ["n0", "n1", "hub"]}
    for i in range(0, 20, 2):
        graph[f"n{i}"] = [f"n{i + 1}", "hub"]
    graph["n1"] = ["x"]
    return graph


def test_hub_edges_are_salted_and_results_unchanged(spark, tmp_dir):
    graph = hub_graph()
    edges = edges_of(spark, graph)
    distinct = edges.groupBy("src", "dst").count().withColumnRenamed("count", "mult")
    _, salts = G.salt_by_source(distinct, 8)
    per_src = {r.src: r.salts for r in salts.collect()}
    assert per_src["hub"] == 8 and max(v for k, v in per_src.items() if k != "hub") == 1

    got = {r.url: r.rank for r in G.pagerank(edges, pages_of(spark, graph), partitions=8).collect()}
    exp = brute.pagerank(graph, graph)
    assert set(got) == set(exp)
    assert max(abs(got[v] - exp[v]) for v in exp) < 1e-12

    seeds = spark.createDataFrame([("n2",)], "url string")
    hops = {r.url: r.hops for r in G.hop_distances(seeds, edges, f"{tmp_dir}/hops").collect()}
    assert hops == brute.bfs_hops(["n2"], graph)


@pytest.mark.parametrize("range_", [3, 1 << 40])
def test_urls_that_share_a_hash_get_ids_of_their_own(spark, range_):
    urls = [f"https://{i}.test/" for i in range(50)]
    table = spark.createDataFrame([(u,) for u in urls * 2] + [(None,)], "url string")

    def hashed(url, attempt):  # few values at first, so that URLs clash; then more with each attempt
        return F.pmod(F.xxhash64(url, F.lit(attempt)), F.lit(range_ * 30**attempt))

    ids = url_ids(table, hashed)
    known = {r.url: r.id for r in ids.known.collect()}
    assert set(known) == set(urls) and len(set(known.values())) == len(urls)
    assert (ids.changed is None) == (range_ > 3)
    edges = spark.createDataFrame(list(zip(urls, urls[1:])), "src string, dst string")
    numbered = {(r.src, r.dst) for r in ids.number(edges, "src", "dst").collect()}
    assert numbered == {(known[a], known[b]) for a, b in zip(urls, urls[1:])}
    assert {r.url for r in ids.name(ids.known.select("id"), "id").collect()} == set(urls)
