"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of the lines beside it
speak for one or the other, and neighbouring lines tend to agree. Forward and
backward messages give each line's probability of being good; weighted by line
length these make the document's score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .encoding import slices
from .storage import stored, where_text

CAPITALS, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
SYMBOLS = bytes(set(string.punctuation.encode()) - set(b".,'-"))
STOPS = b".,"
#: Labelled documents to learn from, and their lines altogether.
SAMPLE, SAMPLE_LINES = 6000, 400_000
#: Training cuts longer documents into chains of this many lines.
CHAIN = 64


class LineField(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # of own, previous and next features, and a constant
    stay: np.ndarray  # log odds of a bad line after a bad one, a good line after a good one
    fit: np.ndarray  # intercept and slope from the mean probability's log odds to the score's


def line_features(line: bytes) -> list[float]:
    """Length, word length, repetition, and shares of capitals, digits, symbols and stops."""
    size, words = len(line) + 1, line.split()
    count = len(words) + 1
    shares = [(size - 1 - len(line.translate(None, marks))) / size for marks in (CAPITALS, DIGITS, SYMBOLS, STOPS)]
    return [np.log(size), (size - count) / count, len(set(words)) / count, *shares]


def text_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and length of every line; an empty text is one empty line."""
    lines = (text or b"").split(b"\n")
    return np.array([line_features(line) for line in lines]), np.array([len(line) + 1.0 for line in lines])


def with_neighbours(x: np.ndarray) -> np.ndarray:
    """Own, previous and next line's features and a constant, along the second last axis."""
    none = np.zeros_like(x[..., :1, :])
    before, after = np.concatenate([none, x[..., :-1, :]], -2), np.concatenate([x[..., 1:, :], none], -2)
    return np.concatenate([x, before, after, np.ones_like(x[..., :1])], -1)


def passed(odds: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Log odds that a message carries over to the next line."""
    return np.logaddexp(odds + stay[1], 0) - np.logaddexp(odds, stay[0])


def messages(own: np.ndarray, stay: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds that each line is good; lines run along the first axis.

    Where ``real`` is 0, a shorter document has ended and sends nothing back.
    """
    ahead, back = own.copy(), np.zeros_like(own)
    for t in range(1, len(own)):
        ahead[t] += passed(ahead[t - 1], stay)
    for t in range(len(own) - 2, -1, -1):
        back[t] = passed(own[t + 1] + back[t + 1], stay) * real[t + 1]
    return ahead, back


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def mean_odds(mean: np.ndarray) -> np.ndarray:
    """Log odds of a length-weighted mean probability."""
    mean = np.clip(mean, 1e-6, 1 - 1e-6)
    return np.log(mean / (1 - mean))


def fit_field(docs: list[tuple[np.ndarray, np.ndarray, int]], steps: int = 300, rate: float = 0.05) -> LineField:
    """Fit by gradient ascent on (line features, line lengths, label); every line bears its document's label.

    All lines count; only the links between the chains of a long document do not.
    """
    every = np.concatenate([x for x, _, _ in docs])
    mean, scale = every.mean(0), every.std(0) + 1e-6
    chains = [(i, at) for i, (lines, _, _) in enumerate(docs) for at in range(0, len(lines), CHAIN)]
    longest = min(CHAIN, max(len(lines) for lines, _, _ in docs))
    x = np.zeros((len(chains), longest, 3 * every.shape[1] + 1))
    real, size = np.zeros((longest, len(chains))), np.zeros((longest, len(chains)))
    for n, (i, at) in enumerate(chains):
        if at == 0:
            beside = with_neighbours((docs[i][0] - mean) / scale)
        part = beside[at : at + CHAIN]
        x[n, : len(part)] = part
        real[: len(part), n], size[: len(part), n] = 1, docs[i][1][at : at + CHAIN]
    x = x.transpose(1, 0, 2)
    of = np.array([i for i, _ in chains])
    label = np.array([docs[i][2] for i in of], float)
    values, speed, spread = np.zeros(x.shape[2] + 2), 0.0, 0.0
    both, lines = real[1:] * real[:-1], real.sum()
    for step in range(1, steps + 1):
        weights, stay = values[:-2], values[-2:]
        own = x @ weights
        ahead, back = messages(own, stay, real)
        good = sigmoid(ahead + back)
        last, next_ = ahead[:-1], own[1:] + back[1:]
        joint = np.stack([np.full_like(last, stay[0]), last, next_, last + next_ + stay[1]])
        joint = np.exp(joint - joint.max(0))
        joint /= joint.sum(0)
        slope = np.concatenate([
            np.einsum("td,tdf->f", (label - good) * real, x),
            [((1 - label - joint[0]) * both).sum(), ((label - joint[3]) * both).sum()],
        ]) / lines - 1e-3 * values
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + rate * speed / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    # Documents again, each from all its chains.
    odds = mean_odds(np.bincount(of, (good * size).sum(0)) / np.bincount(of, size.sum(0)))
    label = np.array([y for _, _, y in docs], float)
    design, fit = np.stack([np.ones_like(odds), odds]), np.array([0.0, 1.0])
    for _ in range(25):  # Newton steps with a weak pull towards the odds themselves
        p = sigmoid(fit @ design)
        curve = (design * (p * (1 - p))) @ design.T + np.eye(2)
        fit = fit + np.linalg.solve(curve, design @ (label - p) - (fit - [0.0, 1.0]))
    return LineField(mean, scale, values[:-2], values[-2:], fit)


def train_quality(labelled: DataFrame, sample: int = SAMPLE) -> LineField:
    """Fit the field to about ``sample`` rows of doc_id, text and quality, or fewer if they have very many lines.

    Rows are chosen by a hash of doc_id, so that only their texts move, and then at
    random where that leaves too many. Rows with a null label or doc_id are left out;
    without any labelled row, every text scores a half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.column_stack(text_features(t)) for t in batch.column(0).cast(pa.binary()).to_pylist()]
            data = pa.array([x.tobytes() for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([data, pa.array([len(x) for x in found], pa.int64()), batch.column(1)], names=["lines", "n", "quality"])

    usable = labelled.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    share = sample / max(usable.select("quality").count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))) if share < 1 else usable
    found = stored(chosen.select("text", "quality").mapInArrow(run, "lines binary, n long, quality int"), "line-features")
    count, lines = found.agg(F.count("*"), F.sum("n")).first()
    share = min(2 * sample / max(count, 1), SAMPLE_LINES / max(lines or 0, 1))
    rows = (found.where(F.rand(0) < share) if share < 1 else found).select("lines", "quality").collect()
    width = len(line_features(b"")) + 1
    docs = [(x[:, :-1], x[:, -1], r.quality) for r in rows for x in [np.frombuffer(r.lines).reshape(-1, width)]]
    if not docs:
        none = np.zeros(width - 1)
        return LineField(none, none + 1, np.zeros(3 * width - 2), np.zeros(2), np.zeros(2))
    return fit_field(docs)


def score_text(text: bytes | None, field: LineField) -> float:
    """Probability that the document is good."""
    lines, size = text_features(text)
    own = with_neighbours((lines - field.mean) / field.scale) @ field.weights
    ahead, back = messages(own, field.stay, np.ones(len(own)))
    return float(sigmoid(field.fit @ [1.0, mean_odds(np.average(sigmoid(ahead + back), weights=size))]))


def quality_scores(docs: DataFrame, field: LineField) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) per row of ``docs``; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                scores = [score_text(t, field) for t in rows.column(1).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, field: LineField, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""
    return where_text(docs, lambda text: score_text(text, field) >= least)


ship_with_tasks(__name__)
