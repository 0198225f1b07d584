"""The model's monthly backtest and the choice of seeds, against plain Python."""

from collections import Counter
from datetime import date, datetime, timezone
from math import isclose, sqrt

import pytest
from pyspark.sql import functions as F

from linkscope.operators.crawl import crawl
from linkscope.operators.history import page_history
from linkscope.operators.seeds import choose_seeds
from linkscope.plans.model import backtest
from linkscope.sources.tables import web_fetches
from tests import brute


def state(rows, start):
    """url -> (measures, in-link count) of the ok link targets known at ``start``."""
    known = brute.latest([r for r in rows if r["at"] < start])
    pages = brute.features({u: r["html"] for u, r in known.items() if r["status"] == 200 and r["html"] is not None})
    counts = Counter(link for page in pages.values() for link in page[1])
    return {u: (page[2:], counts[u]) for u, page in pages.items() if counts[u]}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fetches(request, spark, data_root):
    return web_fetches(spark, f"{data_root}/{request.param}")


def test_backtest_knows_only_what_came_before(fetches):
    rows = [r.asDict() for r in fetches.withColumn("at", F.unix_micros("fetched_at")).collect()]

    def micros(day):
        return int(datetime(day.year, day.month, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000

    found = backtest(fetches).orderBy("month").collect()
    months = sorted({datetime.fromtimestamp(r["at"] / 1e6, timezone.utc).date().replace(day=1) for r in rows})
    expected = {}
    for month in months:
        following = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        train, earlier = state(rows, micros(month)), {r["url"] for r in rows if r["at"] < micros(month)}
        test = {u: s for u, s in state(rows, micros(following)).items() if u not in earlier}
        if train and test:
            mean = sum(n for _, n in train.values()) / len(train)
            expected[month] = len(train), len(test), sqrt(sum((n - mean) ** 2 for _, n in test.values()) / len(test))
    assert found and [r.month for r in found] == list(expected)
    for r in found:
        train_rows, test_rows, mean_rmse = expected[r.month]
        assert (r.train_rows, r.test_rows) == (train_rows, test_rows) and isclose(r.mean_rmse, mean_rmse)
    last = months[-1]
    got = page_history(fetches).state(last).collect()
    assert {r.url: (tuple(r[2:7]), r.appearances) for r in got} == state(rows, micros(last))
    if len(found) > 1:
        cut = F.unix_micros("fetched_at") < micros(found[-1].month)
        assert backtest(fetches.where(cut)).orderBy("month").collect() == found[:-1]


def greedy_seeds(links, seeds=10):
    def step(urls):
        return urls | {t for u in urls for t in links[u] if t in links}

    reach = {u: step(step({u})) for u in links}
    named, reached, chosen = [u for u in links if u and "," not in u and not u.endswith("/")], set(), []
    while named and len(chosen) < seeds:
        best = min(named, key=lambda u: (-len(reach[u] - reached), u))
        added = len(reach[best] - reached)
        if not added:
            break
        reached |= reach[best]
        chosen.append((len(chosen) + 1, best, added, len(reached)))
    return chosen


@pytest.mark.parametrize("batch", [2, 256])
def test_seeds_add_the_most_pages(spark, batch):
    hub = [f"h{i}" for i in range(6)]
    links = {"a": ["b", "b", "gone"], "b": ["c", "a/"], "c": ["d"], "d": [], "a/": hub, "x,y": hub, "": ["a"], "p": ["q"], "q": ["p", "q"], **{h: [] for h in hub}}
    table = spark.createDataFrame(list(links.items()), "url string, links array<string>")
    for seeds in (3, 10):
        assert [tuple(r) for r in choose_seeds(table, seeds, batch).collect()] == greedy_seeds(links, seeds)
    assert choose_seeds(table.limit(0)).collect() == []


def test_a_crawl_from_the_seeds_reaches_as_many_pages(spark, fetches, tmp_dir):
    latest = brute.latest([r.asDict() for r in fetches.collect()])
    links = brute.page_links({u: r["html"] for u, r in latest.items() if r["status"] == 200 and r["html"] is not None})
    table = spark.createDataFrame(list(links.items()), "url string, links array<string>")
    chosen = [tuple(r) for r in choose_seeds(table).collect()]
    assert chosen == greedy_seeds(links)
    run = spark.createDataFrame([(1, ",".join(c[1] for c in chosen), 3)], "run_id long, urls string, depth int")
    assert crawl(spark, run, fetches, f"{tmp_dir}/out", f"{tmp_dir}/state").features.count() == chosen[-1][3]
