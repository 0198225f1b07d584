"""Searches over whole tables, against plain-Python versions."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from linkscope.llm import hard_negatives, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k):
    """All scores of all items, by the formula alone."""
    counted = [(key, Counter(plain_terms(text))) for key, text in docs]
    holders = Counter(t for _, terms in counted for t in terms)
    count, length = sum(bool(t) for _, t in counted), sum(sum(t.values()) for _, t in counted)
    for item, text in items:
        scores = []
        for key, terms in counted:
            m = 25 + 75 * sum(terms.values()) * count // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * terms[t] // (1000 * terms[t] + 8 * m))
                for t in plain_terms(text)
            )
            if score > 0:
                scores.append((-score, key is None, key))
        for rank, (score, _, key) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1):
            yield item, rank, key, -score


@pytest.mark.parametrize("shard", [8 << 20, 2000])
def test_ranked_search(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD", shard)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    random = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(60)] + ["Ärger", "ärger", "x_y", "漢字", "İ", "7up", "it's"])
    # Made-up texts with common and rare words, copies, and odd rows.
    docs = [(i, " ".join(words[(random.pareto(0.7, random.integers(1, 60)) * 3).astype(int) % len(words)])) for i in range(300)]
    docs += [(400 + i, docs[3][1]) for i in range(30)] + [docs[5], docs[5], (None, docs[3][1]), (500, None), (501, ""), (502, "?! -"), (503, "w1 " * 5000)]
    items = [(i, " ".join(random.choice(words, 12))) for i in range(20)] + [(30, None), (31, "?"), (32, "unheard of"), (33, "W1 w1 w2"), (34, docs[3][1])]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, item_id string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 5) for i in [*items, items[0]]], "item_id long, text string, doc_id int")
    found = ranked_search.search_documents(table, asked)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, plain_search(docs, items, 10)))
    monkeypatch.setattr(ranked_search, "ITEM_BLOCK", 500)
    assert sorted(map(tuple, ranked_search.search_documents(table.where("doc_id < 300"), asked, 3).collect())) == sorted(plain_search([d for d in docs if d[0] is not None and d[0] < 300], items, 3))
    assert ranked_search.search_documents(table.limit(0), asked).count() == 0
    assert ranked_search.search_documents(table, asked.limit(0)).count() == 0


def test_search_stops_before_it_has_seen_all():
    docs = np.arange(1000)
    shard = ranked_search.impact_lists(np.zeros(1000, "i8"), docs, 1 + docs % 500, np.full(1000, 100), np.array([7]))
    reads = []
    first = ranked_search.direct_scores
    ranked_search.direct_scores = lambda s, d, r: reads.extend(d) or first(s, d, r)
    try:
        top, _ = ranked_search.best_documents(shard, np.array([0]), np.array([1]), 10)
    finally:
        ranked_search.direct_scores = first
    assert top.tolist() == [499, 999, 498, 998, 497, 997, 496, 996, 495, 995] and len(reads) < 50


def plain_negatives(rows, is_anchor):
    """Every anchor against all rows, by the definition alone."""
    whole = [(i, label, np.floor(256 * np.array(v, "f8")).astype(int)) for i, v, label in rows]
    for anchor, label, vector in whole:
        if not is_anchor(anchor):
            continue
        scores = sorted((-int(vector @ v), i, other) for i, other, v in whole if len(v) == len(vector) and (i != anchor or other != label))
        alike = [(-s, i) for s, i, other in scores if other == label and i != anchor][:5]
        for best, positive in alike:
            inside = [(i, -s) for s, i, other in scores if other != label and 30 * best <= -100 * s <= 90 * best][:10]
            for rank, (negative, score) in enumerate(inside, 1):
                yield anchor, positive, rank, negative, best, score


@pytest.mark.parametrize("anchors,candidates", [(1024, 4096), (7, 50)])
def test_hard_negatives(spark, monkeypatch, anchors, candidates):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", candidates)
    random = np.random.default_rng(6)
    centres = random.normal(size=(4, 8))
    labels = random.integers(0, 4, 400).tolist()
    # Made-up vectors around a centre per label, with copies under other ids and labels.
    rows = [(i, (centres[n] + random.normal(size=8)).astype("f4").tolist(), n) for i, n in enumerate(labels)]
    rows += [(500 + i, rows[0][1], i % 3) for i in range(60)] + [(600, [1.0, 2.0], 1), (610, [2.0, 2.0], 1), (620, [1.0, 1.0], 2), (630, [0.0] * 8, 9)]
    odd = [(700, None, 1), (710, [None] * 8, 1), (720, [float("nan")] * 8, 1), (730, [float("inf")] * 8, 1), (740, rows[1][1], None), (None, rows[1][1], 1)]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd + rows[:30]], "vec_id long, embedding array<float>, label int, rank int")
    found = hard_negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    expected = sorted(plain_negatives(rows, lambda i: i % 10 == 0))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 500
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_tree_bounds_spare_most_products():
    random = np.random.default_rng(7)
    anchors = hard_negatives.spanning_tree(np.arange(200), np.zeros(200, int), 1000 + random.integers(0, 9, (200, 6)))
    assert (anchors.parents[1:] < np.arange(1, 200)).all()
    vectors = random.integers(-500, 500, (3000, 6))
    rows = hard_negatives.Candidates(np.arange(3000), np.ones(3000, int), vectors, np.sqrt((vectors**2).sum(1)))
    scored = 0
    for i, at, scores in hard_negatives.bounded_scores(anchors, rows, lambda i, low, high: high >= hard_negatives.nth_highest(low, 10)):
        exact = vectors @ anchors.vectors[i]
        assert (exact[at] == scores).all() and set(np.argsort(-exact)[:5].tolist()) <= set(at.tolist())
        scored += len(at)
    assert scored < 200 * 3000 / 10


def test_products_stay_exact():
    large = np.array([[2**30 + 1, 3]])
    assert hard_negatives.products(large, large[0]).tolist() == [(2**30 + 1) ** 2 + 9]


def test_candidates_are_converted_once_where_products_stay_exact():
    anchors = hard_negatives.spanning_tree(np.arange(2), np.zeros(2, int), np.array([[2**30 + 1, 3], [5, 7]]))
    for vectors, kind in (([[1, -2], [3, 4]], "f8"), ([[2**30 + 1, 3], [3, 4]], "i8")):
        batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([0, 1]), pa.array(vectors)], names=["vec_id", "label", "vector"])
        (group,) = hard_negatives.candidate_groups([batch], anchors)
        assert group.vectors.dtype == kind
        for i, at, scores in hard_negatives.bounded_scores(anchors, group, lambda i, low, high: high > -np.inf):
            assert scores.tolist() == (np.array(vectors) @ anchors.vectors[i]).tolist()


def test_first_rows_keep_the_smallest_ids_of_equal_scores():
    best = hard_negatives.FirstRows(2, 3)
    for ids, scores in (([9, 8, 7, 6], [5, 5, 5, 5]), ([], []), ([5, 4], [4, 5]), ([3, 2], [9, 1])):
        best.add(1, np.array(ids, "i8"), np.array(scores, "i8"))
    assert best.table().to_pydict() == {"window": [1, 1, 1], "id": [3, 4, 6], "score": [9, 5, 5]}
