"""Estimates from bounded summaries, against exact counts."""

import random
from collections import Counter

import pytest

from linkscope.operators.sketches import approx_top_linked, host_target_overlap


def test_most_linked_targets_with_a_hot_key(spark):
    rng = random.Random(7)
    items = ["hot"] * 3000 + [f"k{int(rng.paretovariate(0.6)) % 4000}" for _ in range(30_000)]
    rng.shuffle(items)
    pages = [(f"p{i}", items[i : i + 10]) for i in range(0, len(items), 10)] + [("none", [])]
    table = spark.createDataFrame(pages, "url string, links array<string>").repartition(6)
    truth = Counter(items)
    tenth = truth.most_common(10)[-1][1]
    for tracked in (200, 10_000):
        found = approx_top_linked(table, 10, tracked).collect()
        bound = 3.5 / tracked * len(items)
        assert [r["rank"] for r in found] == list(range(1, 11)) and found[0].url == truth.most_common(1)[0][0]
        assert all(abs(r.estimate - truth[r.url]) <= bound for r in found)
        assert {u for u, n in truth.items() if n > tenth + 2 * bound} <= {r.url for r in found}
    assert approx_top_linked(table.limit(0)).count() == 0


@pytest.mark.parametrize("log_size,off", [(18, 0.0), (10, 0.12)])
def test_targets_that_hosts_share(spark, log_size, off):
    targets = {"a.test": range(0, 9000), "b.test": range(3000, 15000), "c.test": range(20000, 20500), "d.test": range(0), "e.test": range(9)}
    pages = [(f"https://{h}/{i % 3}", [f"t{n}" for n in ns[i::3]] * 2) for h, ns in targets.items() for i in range(3)]
    pages = [p for p in pages if p[0] != "https://e.test/0"] + [("no host", ["t1"])]
    table = spark.createDataFrame(pages, "url string, links array<string>")
    found = {(r.host_a, r.host_b): r.shared for r in host_target_overlap(table, 4, log_size).collect()}
    names = ["a.test", "b.test", "c.test", "d.test"]  # e.test has the fewest pages
    assert set(found) == {(a, b) for a in names for b in names if a < b}
    for (a, b), shared in found.items():
        assert abs(shared - len(set(targets[a]) & set(targets[b]))) <= off * len(set(targets[a]) | set(targets[b]))
    assert host_target_overlap(table.limit(0)).count() == 0
