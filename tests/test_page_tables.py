"""Page and link jobs over whole tables, against plain-Python versions."""

import json
from collections import Counter

import pytest

from linkscope.plans import approx, links, pages
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/web_fetches.parquet").collect()]
    best = brute.latest(rows)
    ok = {u: r["html"] for u, r in best.items() if r["status"] == 200 and r["html"] is not None}
    return folder, rows, best, ok


def test_page_features(spark, table):
    folder, _, _, ok = table
    expected = [(u, *v) for u, v in brute.features(ok).items()]
    assert_same_rows(pages.page_features(spark, folder), expected)


def test_feature_totals_and_array(spark, table):
    folder, _, _, ok = table
    feats = brute.features(ok)
    sums = [sum(v[i] for v in feats.values()) for i in range(2, 7)]
    assert_same_rows(pages.feature_totals(spark, folder), [(len(feats), *sums)])
    assert_same_rows(pages.feature_array(spark, folder), [(u, list(v[2:])) for u, v in feats.items()])


def test_link_stages(spark, table):
    folder, _, _, ok = table
    from linkscope.functions.markup import scan_documents

    urls = list(ok)
    hrefs, _ = scan_documents([ok[u] for u in urls])
    anchors = [(u, i + 1, h) for u, hs in zip(urls, hrefs) for i, h in enumerate(hs)]
    assert_same_rows(links.extract_hrefs(spark, folder), anchors)
    cut = [(u, i, h.split("?")[0].split("#")[0]) for u, i, h in anchors if h]
    assert_same_rows(links.strip_query_fragment(spark, folder), cut)
    valid = [r for r in cut if r[2].startswith("http") or r[2].startswith("/")]
    assert_same_rows(links.valid_links(spark, folder), valid)
    dedupe = Counter((u, c) for u, _, c in valid)
    assert_same_rows(links.dedupe_page_links(spark, folder), [(u, c, n) for (u, c), n in dedupe.items()])
    resolved = [(u, c, (u + c.rstrip("/")) if c.startswith("/") else c.rstrip("/")) for u, c in dedupe]
    assert_same_rows(links.resolve_links(spark, folder), resolved)


def test_link_tables(spark, table):
    folder, rows, best, ok = table
    pl = brute.page_links(ok)
    assert_same_rows(links.page_links(spark, folder), [(u, l) for u, l in pl.items()])
    edges = [(u, t) for u, ls in pl.items() for t in ls]
    assert_same_rows(links.link_edges(spark, folder), edges)
    counts = Counter(t for _, t in edges)
    assert_same_rows(links.link_appearances(spark, folder), list(counts.items()))
    fetched = {r["url"] for r in rows}
    assert_same_rows(links.distinct_targets(spark, folder), [(t, t in fetched) for t in counts])
    assert_same_rows(links.dangling_targets(spark, folder), [(t, n) for t, n in counts.items() if t not in fetched])
    failed = [
        (t, best[t]["status"], best[t]["error"], n)
        for t, n in counts.items()
        if t in best and t not in ok
    ]
    assert_same_rows(links.failed_linked_pages(spark, folder), failed)
    hist = Counter(counts.values())
    assert_same_rows(links.appearance_histogram(spark, folder), list(hist.items()))
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert_same_rows(links.top_linked_urls(spark, folder), [(i + 1, u, n) for i, (u, n) in enumerate(top)])
    selfs = [(u, ls.count(u)) for u, ls in pl.items() if u in ls]
    assert_same_rows(links.self_links(spark, folder), selfs)
    dups = [(u, len(ls), len(set(ls))) for u, ls in pl.items() if len(set(ls)) < len(ls)]
    assert_same_rows(links.duplicate_link_pages(spark, folder), dups)

    def host(t):
        if "://" not in t:
            return None
        return t.split("://", 1)[1].split("/")[0]

    hosts = {}
    for t, n in counts.items():
        k = host(t)
        a, b = hosts.get(k, (0, 0))
        hosts[k] = (a + 1, b + n)
    assert_same_rows(links.host_appearances(spark, folder), [(h, a, b) for h, (a, b) in hosts.items()])


def test_standard_link_tables(spark, table):
    folder, _, _, ok = table
    pl = brute.page_links(ok, brute.standard_links)
    assert_same_rows(links.page_links_standard(spark, folder), list(pl.items()))
    counts = Counter(t for ls in pl.values() for t in ls)
    assert_same_rows(links.link_appearances_standard(spark, folder), list(counts.items()))
    assert all(n <= len(ok) for n in counts.values())


def test_approximate_statistics(spark, table):
    folder, _, _, ok = table
    pl = brute.page_links(ok)
    elements = [t for ls in pl.values() for t in ls]
    counts = Counter(elements)
    total = len(elements)
    row = approx.approx_distinct_targets(spark, folder).first()
    assert row.links == total
    assert abs(row.estimate - len(counts)) <= 0.05 * len(counts)

    values = sorted(counts.values())
    n = len(values)
    got = [(r.q, r.appearances) for r in approx.approx_appearance_quantiles(spark, folder).orderBy("q").collect()]
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for q, v in got:
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1

    top = approx.approx_top_linked(spark, folder).orderBy("rank").collect()
    tenth = sorted(counts.values(), reverse=True)[:10][-1]
    for r in top:
        assert abs(r.estimate - counts[r.url]) <= 0.001 * total
    listed = {r.url for r in top}
    for t, c in counts.items():
        if c > tenth + 0.002 * total:
            assert t in listed
    keys = [(-r.estimate, r.url) for r in top]
    assert keys == sorted(keys)


def test_host_link_graph(spark, table):
    folder, _, _, ok = table
    pl = brute.page_links(ok)

    def host(t):
        return t.split("://", 1)[1].split("/")[0] if "://" in t else None

    agg = {}
    for u, ls in pl.items():
        for t in ls:
            key = (host(u), host(t))
            links_n, pages_set = agg.get(key, (0, set()))
            agg[key] = (links_n + 1, pages_set | {u})
    expected = [(a, b, n, len(p)) for (a, b), (n, p) in agg.items()]
    assert_same_rows(links.host_link_graph(spark, folder), expected)


def test_page_link_changes(spark, table):
    folder, rows, _, _ = table
    oks = {}
    for r in rows:
        if r["status"] == 200 and r["html"] is not None:
            oks.setdefault(r["url"], {})[r["fetch_id"]] = r
    expected = []
    for url, by_id in oks.items():
        ordered = sorted(by_id.values(), key=lambda r: (r["fetched_at"], r["fetch_id"]))
        if len(ordered) < 2:
            continue
        new = Counter(brute.page_links({url: ordered[-1]["html"]})[url])
        old = Counter(brute.page_links({url: ordered[-2]["html"]})[url])
        for link in set(new) | set(old):
            d = new[link] - old[link]
            if d:
                expected.append((url, link, "added" if d > 0 else "removed", abs(d)))
    assert_same_rows(links.page_link_changes(spark, folder), expected)


def test_results_json_and_features_for_urls(spark, table):
    folder, _, _, ok = table
    feats = brute.features(ok)
    got = {r.url: json.loads(r.json) for r in pages.results_json(spark, folder).collect()}
    assert got == {u: {"url": u, "features": list(v[2:])} for u, v in feats.items()}
    keys = {
        r.url.rstrip("/")
        for r in spark.read.parquet(f"{folder}/lookup_requests.parquet").collect()
        if r.endpoint == "features" and r.url
    }
    expected = [(u, *feats[u][2:]) for u in keys if u in feats]
    assert_same_rows(pages.features_for_urls(spark, folder), expected)
