"""Live fetching through an injected transport, and a live crawl."""


from linkscope.operators import crawl as C
from linkscope.sources import http
from linkscope.sources.http import fetch_pages, seconds_until

# Made-up sites served by a fake transport; nothing touches the network.
SITE = {
    "https://a.mock": (200, '<a href="https://b.mock"></a><a href="https://c.mock/"></a>'),
    "https://b.mock": (200, '<a href="/x"></a>'),
    "https://c.mock": (404, "gone"),
    "https://b.mock/x": (301, ""),
}


def fake_transport():
    tries = {}

    def get(url, timeout):
        if url == "https://flaky.mock":
            tries[url] = tries.get(url, 0) + 1
            if tries[url] < 2:
                raise ConnectionError("reset")
            return 200, "ok", None
        if url == "https://busy.mock":
            tries[url] = tries.get(url, 0) + 1
            return (503, "later", 0.0) if tries[url] < 3 else (200, "x" * 6_000_000, None)
        if url not in SITE:
            raise ConnectionError("name not resolved")
        return (*SITE[url], None)

    return get


def test_fetch_outcomes(spark):
    urls = spark.createDataFrame(
        [(u,) for u in ["https://a.mock", "https://c.mock", "https://b.mock/x", "nope", "https://flaky.mock", "https://a.mock"]],
        "url string",
    )
    got = {r.url: r for r in fetch_pages(urls, fake_transport, retries=2, backoff=0.0).collect()}
    assert len(got) == 5
    assert got["https://a.mock"].ok and got["https://a.mock"].status == 200
    assert (got["https://c.mock"].status, got["https://c.mock"].ok, got["https://c.mock"].html) == (404, False, None)
    assert got["https://b.mock/x"].status == 301 and not got["https://b.mock/x"].ok
    assert got["nope"].status is None and "ConnectionError" in got["nope"].error
    assert got["https://flaky.mock"].ok and got["https://flaky.mock"].html == "ok"


def test_large_body_arrives_whole_after_retry_after(spark):
    urls = spark.createDataFrame([("https://busy.mock",)], "url string")
    got = fetch_pages(urls, fake_transport, retries=2, backoff=0.0).first()
    assert (got.status, got.ok, len(got.html)) == (200, True, 6_000_000)
    refused = fetch_pages(urls, fake_transport, retries=1, backoff=0.0).first()
    assert (refused.status, refused.ok, refused.error) == (503, False, None)


class FakeClock:
    """Time that passes only by sleeping."""

    def __init__(self):
        self.now, self.slept = 0.0, []

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.slept.append(seconds)
        self.now += seconds


def fetched(urls, replies, **pace):
    """What becomes of ``urls``, when they were asked for, and the clock; each URL's replies come in turn."""
    clock, asked = FakeClock(), []

    def get(url, timeout):
        asked.append((clock.now, url))
        reply = replies[url].pop(0) if len(replies[url]) > 1 else replies[url][0]
        if reply is None:
            raise ConnectionError("reset")
        return reply

    found = list(http.fetch_in_turn(iter(urls), get, 1.0, http.Pace(**pace), clock))
    return {r.url: (r.status, r.ok) for r in found}, asked, clock, found


def test_a_waiting_host_delays_only_its_own_urls():
    urls = [f"https://busy.mock/{i}" for i in range(3)] + [f"https://calm.mock/{i}" for i in range(50)]
    replies = {u: [(200, "page", None)] for u in urls} | {urls[0]: [(429, "", 3600.0), (200, "page", None)]}
    found, asked, clock, order = fetched(urls, replies, longest_wait=7200.0)
    assert set(found.values()) == {(200, True)} and len(found) == 53
    assert all(at == 0 for at, url in asked if "calm" in url) and clock.slept == [3600.0]
    assert [url for at, url in asked if at > 0] == urls[:3]


def test_waits_are_bounded_and_final_replies_are_final():
    urls = [f"https://{name}.mock/" for name in ("days", "moved", "fine", "down")]
    replies = dict(zip(urls, ([(503, "", 1e6)], [(301, "", 5.0)], [(200, "page", 5.0)], [None])))
    found, asked, clock, order = fetched(urls, replies, retries=2, backoff=1.0, longest_wait=60.0)
    assert found == {urls[0]: (503, False), urls[1]: (301, False), urls[2]: (200, True), urls[3]: (None, False)}
    assert [url for _, url in asked].count(urls[3]) == 3 and len(asked) == 6 and clock.slept == [1.0, 2.0]
    assert next(r.error for r in order if r.url == urls[0]) == "asked to wait 1000000 seconds"


def test_hosts_are_asked_at_most_every_so_often(monkeypatch):
    monkeypatch.setattr(http, "WAITING", 4)
    urls = [f"https://a.mock/{i}" for i in range(5)] + ["https://b.mock/", "https://[", "mailto:x"]
    found, asked, clock, _ = fetched(urls, {u: [(200, "", None)] for u in urls}, between=10.0)
    assert len(found) == 8 and [at for at, url in asked if "a.mock" in url] == [0, 10, 20, 30, 40]


def test_retry_after_header():
    assert seconds_until("120") == 120.0
    assert seconds_until("Wed, 21 Oct 2015 07:28:00 GMT") == 0.0
    assert seconds_until("soon") is None and seconds_until(None) is None


def test_live_crawl(spark, tmp_dir):
    req = spark.createDataFrame([(1, "https://a.mock/", 3)], "run_id long, urls string, depth int")
    out = C.crawl(
        spark, req, None, out_root=f"{tmp_dir}/out", state_root=f"{tmp_dir}/state",
        fetcher=lambda urls: fetch_pages(urls, fake_transport, retries=0),
    )
    assert {(r.url, r.level) for r in out.features.collect()} == {("https://a.mock", 0), ("https://b.mock", 1)}
    assert {r.url: r.appearances for r in out.appearances.collect()} == {
        "https://b.mock": 1, "https://c.mock": 1, "https://b.mock/x": 1,
    }
    assert {(r.url, r.status) for r in out.attempts.collect() if not r.ok} == {
        ("https://c.mock", 404), ("https://b.mock/x", 301),
    }
