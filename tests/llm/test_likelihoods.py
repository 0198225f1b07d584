"""The neural language model, against plain-Python counts and sums over all classes."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkscope.llm import bilinear_model as model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_words(text):
    return [w.encode() for w in WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))]


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(8)
    # Made-up texts: two alternating patterns of words, and odd rows.
    texts = [(i, " ".join(f"{'ab'[i % 2]}{j % 7}{random.integers(0, 3)}" for j in range(60))) for i in range(200)]
    texts += [(300, None), (301, ""), (302, " \n"), (303, "İ A b É é x" + "y" * 100), (304, "Hapax " * 3000), (None, "a10 b20"), texts[0], texts[0]]
    return texts


@pytest.mark.parametrize("counted", [1 << 18, 20])
def test_counts_and_base_scores(spark, monkeypatch, rows, counted):
    monkeypatch.setattr(model, "COUNTED", counted)  # 20 leaves most words to the join
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n_known int, key int").repartition(3)
    found = model.text_scores(table, F.col("doc_id") % 5 != 1)
    assert found.columns == ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    learned = [plain_words(t) for k, t in rows if k is not None and k % 5 != 1]
    counts = Counter(w for words in learned for w in words)
    counts[None] = len(learned)
    tokens, distinct = sum(counts.values()), len(counts)
    expected = []
    for key, text in rows:
        own = [*plain_words(text), None]
        base = sum(math.log10((counts[w] + 0.5) / (tokens + 0.5 * (distinct + 1))) for w in own)
        expected.append((key or -1, len(own), sum(counts[w] > 0 for w in own), tokens, round(base, 3)))
    rows_found = found.collect()
    assert sorted((r[0] or -1, *r[1:4], round(r.base_score, 3)) for r in rows_found) == sorted(expected)
    assert all(-math.inf < r.score < 0 for r in rows_found)
    held = [r for r in rows_found if r.doc_id is not None and r.doc_id % 5 == 1 and r.doc_id < 200]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)  # the pattern is learned


def test_no_training_texts(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = model.text_scores(table, F.lit(None).cast("boolean")).collect()
    assert len(found) == len(rows) and {(r.n_known, r.train_tokens) for r in found} == {(0, 0)}
    assert model.text_scores(table.limit(0), F.lit(True)).count() == 0


def test_probabilities_sum_to_one(spark, rows):
    texts = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "key long, doc_id long, text string").withColumn("learn", F.lit(True))
    known = model.lexicon(model.word_counts(texts), len(rows))
    network = model.trained(model.encoded_texts(texts, known), known)
    norms = np.full(model.CLASSES**2, np.nan, "f4")
    for before, last in ((0, 0), (3, 800), (5, 9)):
        tokens = np.array([[before, last, c] for c in range(model.CLASSES)])
        assert abs(np.exp(model.class_scores(network, tokens, norms).astype("f8")).sum() - 1) < 1e-4
    # In a shared class, the words' counts and one unseen word fill the class's mass.
    counts = Counter(w for _, t in rows for w in plain_words(t))
    shared = Counter()
    for word, n in counts.items():
        if word not in known.own:
            shared[model.ending_class(word)] += n + 0.5
    assert all(abs(known.mass[c] - shared[c] - 0.5) < 1e-9 for c in range(model.WORDS, model.CLASSES))


def test_contexts_start_afresh_in_every_text():
    texts = [np.array(t, "<u2").tobytes() for t in ([5, 6, 0], [0], [7, 0])]
    assert model.contexts(texts).tolist() == [[0, 0, 5], [0, 5, 6], [5, 6, 0], [0, 0, 0], [0, 0, 7], [0, 7, 0]]


def test_words_of_a_part_of_a_column():
    texts = pa.array([None, "É  a A", "", " b\tÉ"] * 3)[5:]
    words, of, text = model.words_of(texts)
    assert [(words[w].decode(), t) for w, t in zip(of, text)] == [
        (w, t) for t, x in enumerate(texts.to_pylist()) for w in (y.decode() for y in plain_words(x))
    ]


def test_scoring_holds_the_vectors_of_few_tokens():
    random = np.random.default_rng(9)
    network = model.first_network(np.full(model.CLASSES, 1 / model.CLASSES))
    network = model.Network(*(np.asarray(x, "f4") for x in network))
    tokens = random.integers(0, 20, (600_000, 3)).astype("i4")
    norms = np.full(model.CLASSES**2, np.nan, "f4")
    few = model.class_scores(network, tokens[-1000:], norms)
    tracemalloc.start()
    scores = model.class_scores(network, tokens, norms)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(scores[-1000:], few)
    assert peak < 60 << 20
