"""Language identification that allows for several languages in one document.

A document is a mixture: each of its letter n-grams comes from one of its
languages. Expectation-maximisation estimates the proportions, and a penalised
likelihood decides how many languages the document has.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .encoding import slices
from .storage import stored, where_text

#: Three bytes share one of 65,536 counters.
GRAM, COUNTERS = 3, 1 << 16
#: Languages with that many counters each; more languages have fewer, so that the model stays as large.
LANGUAGES = 128
#: Letters, and a few numerals and signs that are told apart afterwards.
WORD_SIGN = re.compile(r"[^\W\d_]+")
#: Numbers, addresses and codes, which belong to no language.
CODE = re.compile(rb"\S*[0-9]\S*")
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    logs: np.ndarray  # log probability of each counter in each language


def grams(text: bytes) -> np.ndarray:
    """The counter of every n-gram of a text, with all space alike and A-Z lower-cased."""
    codes = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", "u1").astype("u4")
    if len(codes) < GRAM:
        return np.zeros(0, "u2")
    return ((codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:] * 0xC2B2AE3D) >> np.uint32(16)).astype("u2")


def train_languages(labelled: DataFrame) -> LanguageModel:
    """N-gram frequencies of each language, from all rows with text and lang."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                counts.setdefault(lang, np.zeros(COUNTERS, "i8"))
                counts[lang] += np.bincount(grams(text), minlength=COUNTERS)
                if len(counts) > LANGUAGES:
                    yield from tables(counts)
                    counts.clear()
        yield from tables(counts)

    def tables(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, n in counts.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(n[used])], names=["lang", "gram", "n"])

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sums = stored(rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "letter-grams")
    names = sorted(r.lang for r in sums.select("lang").distinct().collect())
    counters = COUNTERS
    while counters > 2 and len(names) * counters > LANGUAGES * COUNTERS:
        counters //= 2
    totals = sums.groupBy("lang", (F.col("gram") % counters).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    number = {name: i for i, name in enumerate(names)}
    counts = np.full((len(names), counters), 0.5)
    at = np.array([number[x] for x in totals["lang"].to_pylist()], int)
    counts[at, np.asarray(totals["gram"], int)] += np.asarray(totals["n"])
    return LanguageModel(names, np.log(counts / counts.sum(1, keepdims=True)) if names else counts)


def mixture(logs: np.ndarray, n: np.ndarray, steps: int = 12) -> tuple[np.ndarray, float]:
    """Proportions of the languages (rows of ``logs``) among n-grams with counts ``n``, and the log likelihood."""
    top = logs.max(0)
    likely = np.exp(logs - top)
    share = np.full(len(logs), 1 / len(logs))
    for _ in range(steps if len(logs) > 1 else 0):
        share = share * (likely @ (n / (share @ likely))) / n.sum()
    return share, float(n @ (np.log(share @ likely) + top))


def has_letter(text: bytes | None) -> bool:
    return bool(text) and any(c.isalpha() for run in WORD_SIGN.finditer(text.decode()) for c in run[0])


def explain(text: bytes, model: LanguageModel, penalty: float) -> tuple[dict[str, float], float]:
    """Proportions of the languages found, and by how much an n-gram they fail to explain the text.

    Languages join in the order of their share in the full mixture while each
    raises the log likelihood by more than ``penalty`` times the logarithm of
    the text's length. By the same measure they fail to explain a text that is
    likelier where all n-grams are equally frequent; the second value is then above 0.
    Overlapping n-grams count as a third each.
    """
    found, n = np.unique(grams(text) & np.uint16(model.logs.shape[1] - 1), return_counts=True)
    n = n / GRAM
    logs = model.logs[:, found]
    order = np.argsort(-mixture(logs, n)[0], kind="stable")
    share, best = mixture(logs[order[:1]], n)
    for size in range(2, len(order) + 1):
        wider, likelihood = mixture(logs[order[:size]], n)
        if likelihood - best <= penalty * np.log(n.sum() + 1):
            break
        share, best = wider, likelihood
    plain = -n.sum() * np.log(model.logs.shape[1])
    return {model.languages[i]: float(s) for i, s in zip(order, share)}, float(plain - best - penalty * np.log(n.sum() + 1)) / n.sum()


def identify(text: bytes | None, model: LanguageModel, penalty: float = 2.0) -> tuple[str, float, dict[str, float]]:
    """Main language, its proportion, and the proportions of all languages found."""
    if not model.languages or not has_letter(text):
        return UNDETERMINED, 0.0, {}
    shares, _ = explain(text, model, penalty)
    main = max(shares, key=shares.get)
    return main, shares[main], shares


def strangeness(text: bytes | None, model: LanguageModel, penalty: float = 2.0) -> float:
    """By how much an n-gram the languages fail to explain a text's words, those with digits aside.

    Infinite without a letter, and 0 at most for text that they explain.
    """
    if not has_letter(text):
        return math.inf
    words = CODE.sub(b" ", text)
    return explain(words, model, penalty)[1] if model.languages and has_letter(words) else 0.0


def usual_strangeness(clean: DataFrame, model: LanguageModel, share: float = 0.999) -> float:
    """What ``share`` of clean texts that the model did not learn from stay below; 0 at least.

    It is 0 for a model of many texts, which knows nearly all n-grams of its languages.
    Every row counts; the share is met to a hundred-thousandth of them.
    """
    known = clean.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [strangeness(t, known.value) for t in batch.column(0).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64())], names=["far"])

    far = clean.select("text").mapInArrow(run, "far double").where(F.col("far") < math.inf)
    return max(far.agg(F.percentile_approx("far", share, 100_000)).first()[0] or 0.0, 0.0)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and the share of each language found, per row of ``docs``.

    ``und`` with score 0 stands for null texts and texts without a letter.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)  # 65,536 numbers for each language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                lang, score, shares = zip(*(identify(t, known.value) for t in rows.column(1).cast(pa.binary()).to_pylist()))
                pairs = pa.array([list(s.items()) for s in shares], pa.map_(pa.string(), pa.float64()))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(lang), pa.array(score), pairs], names=["doc_id", "lang_pred", "score", "shares"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, shares map<string,double>")


def keep_identified(docs: DataFrame, model: LanguageModel, most: float = 0.0) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in languages of ``model``.

    Null texts, texts without a letter and those of more than the ``most`` strangeness,
    such as random letters, go. If the model knows no language, every text with a letter stays.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    return where_text(docs, lambda text: strangeness(text, known.value) <= most)


ship_with_tasks(__name__)
