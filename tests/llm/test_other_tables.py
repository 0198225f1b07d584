"""Conversations, URLs and vectors, against plain-Python versions."""

import numpy as np
from pyspark.sql import functions as F

from linkscope.llm import conversations, nearest, reputation


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chats; 1 and 2 are earlier snapshots of 3, 5 repeats 4.
    hello, answer, more = ("user", "hello"), ("assistant", "hi <|im_end|>"), ("user", None)
    chats = {1: [hello], 2: [hello, answer], 3: [hello, answer, more], 4: [answer], 5: [answer], 6: [more, hello], None: [(None, "")]}
    rows = [(k, i, *t, "extra") for k, turns in chats.items() for i, t in enumerate(turns)]
    rows += [(3, 0, *hello, "delivered twice"), (7, None, "user", "no number", None)]
    rows += [(8, i, "user", str(i), None) for i in range(600)] + [(9, i, "user", str(i), None) for i in range(599)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, block string")
    found = {(r.conv_id, r.part): r for r in conversations.format_chats(turns).collect()}
    assert {k for k, _ in found} == {3, 4, 6, 7, 8, None}
    assert found[3, 0].text == (
        "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi < |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert [found[8, p].turns for p in range(3)] == [256, 256, 88]
    assert conversations.format_chats(turns.limit(0)).count() == 0


def test_parts_hold_few_turns_whatever_their_numbers(spark):
    # Made-up turns without conversation or number, and some that share a number.
    rows = [(None, None, "user", f"a{i}") for i in range(700)] + [(1, i // 300, "user", f"b{i}") for i in range(600)]
    found = conversations.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.part, r.turns) for r in found) == [
        (0, 0, 256), (0, 1, 256), (0, 2, 188), (1, 0, 256), (1, 1, 256), (1, 2, 88)
    ]
    texts = "".join(r.text for r in sorted(found, key=lambda r: (r.conv_id or 0, r.part))).split("<|im_end|>\n")[:-1]
    lines = [t.removeprefix("<|im_start|>user\n") for t in texts]
    assert len(lines) == 1300 and set(lines) == {r[3] for r in rows}
    assert {int(x[1:]) // 300 for x in lines[700:1000]} == {0}


def test_url_rules_and_parts(spark):
    urls = {
        1: "HTTP://A.Example.NET/en/x?q#f", 2: "https://example.net/de/", 3: "https://notexample.com/de/", 4: "https://www.example.com/de/1",
        5: None, 6: "no scheme", 7: "https://example.org", 8: "x://net", 9: "https://a.org/fr/://b/",
    }
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = spark.createDataFrame([(k, u, "x") for k, u in urls.items()], "page_id long, url string, rule string")
    found = {r.page_id: tuple(r)[1:5] for r in reputation.judge_urls(pages, rules, F.lit(None).cast("boolean")).collect()}
    assert found == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/de/", "net/", "block"),
        3: ("notexample.com", "/de/", None, "allow"), 4: ("www.example.com", "/de/1", "example.com/de/", "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("example.org", "", None, "allow"), 8: ("net", "", None, "allow"),
        9: ("a.org", "/fr/://b/", "org/fr/", "allow"),
    }
    assert reputation.judge_urls(pages.limit(0), rules, F.lit(True)).count() == 0


def test_reputation_shrinks_hosts_to_their_domain(spark):
    # Good pages per host: a clean site, a bad one, and unseen or rarely seen hosts of both.
    counts = {"a.good.test": (60, 60), "b.good.test": (1, 2), "a.bad.test": (1, 60), "b.bad.test": (0, 2), "new.bad.test": (0, 0), "c.mid.test": (0, 1)}
    rows = [(h, i < good) for h, (good, n) in counts.items() for i in range(n)] + [("new.bad.test", None)]
    rates = {r.host: r.rate for r in reputation.host_reputations(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert rates["a.good.test"] > 0.9 > rates["b.good.test"] > rates["c.mid.test"] > rates["new.bad.test"] > rates["a.bad.test"]
    assert rates["b.bad.test"] > 0  # two bad pages prove little


def test_sites_under_a_public_suffix_are_told_apart(spark):
    # Good pages per host: one large bad site, and others under the same suffix.
    counts = {"www.bad.co.uk": (0, 300), "new.bad.co.uk": (0, 0), "a.good.co.uk": (40, 40), "b.good.co.uk": (0, 0), "c.x.y.z": (1, 1), "co.uk": (1, 1), "": (1, 1)}
    rows = [(h, i < good) for h, (good, n) in counts.items() for i in range(n)] + [(h, None) for h in counts]
    outcomes = spark.createDataFrame(rows, "host string, good boolean")
    rates = {r.host: r.rate for r in reputation.host_reputations(outcomes).collect()}
    assert set(rates) == set(counts) and rates["b.good.co.uk"] > 0.6 > 0.2 > rates["new.bad.co.uk"]
    sizes = {r.host: r.n for r in outcomes.select("host", reputation.suffix_labels(F.col("host"), ["co.uk", "x.y.z", "y.z"]).alias("n")).distinct().collect()}
    assert sizes == {h: 3 if h == "c.x.y.z" else 2 if h.endswith("co.uk") else 1 for h in counts}


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 3)
    random = np.random.default_rng(3)
    vectors = random.normal(size=(200, 9)).astype("f4")
    vectors[50:130] = vectors[0]  # many copies, hence many ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(200, None, "x"), (210, [None] + [1.0] * 8, "x"), (220, [float("nan")] * 9, "x"), (230, [float("inf")] * 9, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    whole = np.floor(256 * vectors.astype("f8")).astype(int)
    expected = []
    for q in range(0, 200, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(200) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, nearest.top_products(table, F.col("vec_id") % 10 == 0).collect())) == expected
    few = nearest.top_products(table.where("vec_id < 3"), F.col("vec_id") >= 0).collect()
    assert sorted((r.query_id, r.rank) for r in few) == [(q, n) for q in range(3) for n in (1, 2)]
    assert nearest.top_products(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_do_not_hide_neighbours(spark):
    random = np.random.default_rng(4)
    vectors = [(i, random.normal(size=5).astype("f4").tolist()) for i in range(40)]
    vectors += [(100 + i, vectors[7][1]) for i in range(3)]  # other ids with the same vector
    vectors += [(0, random.normal(size=5).astype("f4").tolist()) for _ in range(7)]  # one id with several vectors
    rows = vectors + [vectors[0]] * 3 + [vectors[7]] * 8 + vectors[10:20]
    whole = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in vectors]
    expected = []
    for q, v in whole:
        if q % 10 == 0:
            best = sorted((-int(v @ w), i) for i, w in whole if i != q)[:5]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, nearest.top_products(table, F.col("vec_id") % 10 == 0).collect())) == sorted(expected)


def test_shorter_vectors_end_in_zeros(spark, monkeypatch):
    for size in ("VECTOR_BLOCK", "QUERY_BLOCK", "ROWS", "HELD"):
        monkeypatch.setattr(nearest, size, 2)
    random = np.random.default_rng(5)
    vectors = [random.normal(size=n % 5).round(1).tolist() for n in range(30)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = [np.floor(256 * np.array(v + [0.0] * (4 - len(v)))).astype(int) for v in vectors]
    expected = []
    for q in range(0, 30, 3):
        best = sorted((-int(whole[q] @ w), i) for i, w in enumerate(whole) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, nearest.top_products(table, F.col("vec_id") % 3 == 0).collect())) == expected
    assert nearest.top_products(table.where(F.size("embedding") == 0), F.lit(True)).where("score != 0").count() == 0


def test_maximal_conversations_of_random_logs(spark):
    # Made-up logs of few different turns, so that many conversations begin alike.
    random = np.random.default_rng(6)
    logs = {k: tuple(random.choice(["yes", "no"], random.integers(1, 7)).tolist()) for k in range(120)}
    rows = [(k, i, "user", text) for k, turns in logs.items() for i, text in enumerate(turns)]
    found = conversations.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    expected = {k for k, a in logs.items() if not any(b[: len(a)] == a and (len(b) > len(a) or j < k) for j, b in logs.items() if j != k)}
    assert {r.conv_id for r in found.collect()} == expected


def test_vectors_meet_queries_without_a_broadcast(spark):
    rows = spark.range(60).select("id", F.col("id").alias("owner"), F.lit(0.0).alias("cutoff"), F.array(F.col("id")).alias("vector"))
    facing = nearest.facing(nearest.blocks(rows, 4), nearest.blocks(rows.where("id < 9"), 2), (4, 2))
    assert facing.count() == 8
    facing.collect()
    assert "Broadcast" not in facing._jdf.queryExecution().executedPlan().toString()
