"""Hard negatives through score bounds along a spanning tree of the anchors.

The inner products of a candidate x with two anchors differ by at most the
anchors' distance times the length of x. So once a parent anchor's scores are
known, they bound its child's, and only candidates whose bounds reach into the
window that the child asks for are scored again. The others hand their bounds on
to the next anchors of the tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.shipping import ship_with_tasks
from .nearest import usable_vectors
from .storage import query_blocks, stored

#: Anchors that one search handles, and candidates that are compared with them at a time.
ANCHORS, CANDIDATES = 1024, 4096
POSITIVES, NEGATIVES = 5, 10


class Anchors(NamedTuple):
    """Anchors in an order that puts each after its parent; the first is its own parent."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray  # distance to the parent


class Candidates(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray


def multipliable(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whole numbers as floating point, which multiplies fast, unless an inner product with ``others`` might pass 2^53."""
    if vectors.dtype == "f8":
        return vectors
    if vectors.size and others.size and float(np.abs(vectors).max()) * float(np.abs(others).max()) * others.shape[-1] >= 2**53:
        return vectors
    return vectors.astype("f8")


def products(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    vectors = multipliable(vectors, anchor)
    return (vectors @ anchor.astype(vectors.dtype)).astype("i8")


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """The minimum spanning tree of the anchors' vectors, grown from the first."""
    points = vectors.astype("f8")
    nearest, parent = np.full(len(ids), np.inf), np.zeros(len(ids), int)
    order, place, left = [], np.zeros(len(ids), int), np.ones(len(ids), bool)
    at = 0
    while len(order) < len(ids):
        left[at], place[at] = False, len(order)
        order.append(at)
        apart = np.sqrt(((points - points[at]) ** 2).sum(1))
        closer = left & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], at
        at = int(np.where(left, nearest, np.inf).argmin())
    nearest[0] = 0
    return Anchors(ids[order], labels[order], vectors[order], place[parent[order]], nearest[order])


def bounded_scores(anchors: Anchors, rows: Candidates, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor with the candidates that its window may hold and their exact scores.

    ``wanted(anchor, low, high)`` marks these candidates, given bounds of all scores.
    """
    low, high = np.empty((len(anchors.ids), len(rows.ids))), np.empty((len(anchors.ids), len(rows.ids)))
    for i, (parent, edge) in enumerate(zip(anchors.parents, anchors.edges)):
        if i == 0:
            low[i] = high[i] = products(rows.vectors, anchors.vectors[i])
        # Half a unit more than the rounding of roots and products can take away.
        slack = edge * rows.lengths * (1 + 1e-9) + 0.5 + 1e-12 * np.abs(high[parent])
        if i:
            low[i], high[i] = low[parent] - slack, high[parent] + slack
        at = np.flatnonzero(wanted(i, low[i], high[i]))
        # Picking rows out costs more than multiplying them, unless few are wanted.
        many = 2 * len(at) > len(rows.ids)
        scores = products(rows.vectors, anchors.vectors[i])[at] if many else products(rows.vectors[at], anchors.vectors[i])
        low[i][at] = high[i][at] = scores
        yield i, at, scores


def nth_highest(values: np.ndarray, n: int) -> float:
    return float(np.partition(values, len(values) - n)[len(values) - n]) if len(values) >= n else -np.inf


class FirstRows:
    """The ``n`` rows with the highest scores, equal ones by id, for each of ``count`` windows."""

    def __init__(self, count: int, n: int):
        self.n, none = n, np.zeros(0, "i8")
        self.rows = [(none, none)] * count

    def reached(self, window: int) -> float:
        """The score that a further row needs."""
        scores = self.rows[window][1]
        return float(scores[-1]) if len(scores) == self.n else -np.inf

    def add(self, window: int, ids: np.ndarray, scores: np.ndarray) -> None:
        # Only rows that can be among the first are sorted.
        near = scores >= max(self.reached(window), nth_highest(scores, self.n))
        ids, scores = (np.concatenate(pair) for pair in zip(self.rows[window], (ids[near], scores[near])))
        first = np.lexsort((ids, -scores))[: self.n]
        self.rows[window] = ids[first], scores[first]

    def table(self) -> pa.RecordBatch:
        windows = np.repeat(np.arange(len(self.rows)), [len(ids) for ids, _ in self.rows])
        columns = [windows, *(np.concatenate([np.zeros(0, "i8"), *c]) for c in list(zip(*self.rows)) or [[], []])]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["window", "id", "score"])


def candidate_groups(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[Candidates]:
    """The rows of ``batches`` in groups, ready to be multiplied with all ``anchors``."""
    for batch in batches:
        for at in range(0, batch.num_rows, CANDIDATES):
            rows = batch.slice(at, CANDIDATES)
            ids, labels = (np.asarray(rows.column(c), "i8") for c in (0, 1))
            vectors = multipliable(np.asarray(rows.column(2).flatten(), "i8").reshape(len(ids), -1), anchors.vectors)
            yield Candidates(ids, labels, vectors, np.sqrt((vectors.astype("f8", copy=False) ** 2).sum(1)))


def positives(rows: DataFrame, anchors: Anchors) -> DataFrame:
    """(window, id, score): the first rows of its own label for each anchor, by the anchor's place."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = sent.value
        best = FirstRows(len(anchors.ids), POSITIVES)
        for group in candidate_groups(batches, anchors):
            def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                alike = (group.labels == anchors.labels[i]) & (group.ids != anchors.ids[i])
                return alike & (high >= max(best.reached(i), nth_highest(low[alike], POSITIVES)))

            for i, at, scores in bounded_scores(anchors, group, wanted):
                best.add(i, group.ids[at], scores)
        yield best.table()

    return first_rows(rows.mapInArrow(run, "window long, id long, score long"), POSITIVES)


def negatives(rows: DataFrame, anchors: Anchors, known: np.ndarray, least: int, most: int) -> DataFrame:
    """(window, id, score, rank): the first rows of another label in the window of each row (anchor, id, score) of ``known``."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, known = sent.value
        windows = [np.flatnonzero(known[:, 0] == i).tolist() for i in range(len(anchors.ids))]
        # Scores are whole, so the window's ends round inwards.
        bottom, top = (-(-least * known[:, 2] // 100)).tolist(), (most * known[:, 2] // 100).tolist()
        best = FirstRows(len(known), NEGATIVES)
        for group in candidate_groups(batches, anchors):
            def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                other, found = group.labels != anchors.labels[i], np.zeros(len(low), bool)
                for w in windows[i]:
                    sure = low[other & (low >= bottom[w]) & (high <= top[w])]
                    found |= (low <= top[w]) & (high >= max(bottom[w], best.reached(w), nth_highest(sure, NEGATIVES)))
                return found & other

            for i, at, scores in bounded_scores(anchors, group, wanted):
                for w in windows[i]:
                    inside = np.flatnonzero((scores >= max(bottom[w], best.reached(w))) & (scores <= top[w]))
                    if len(inside):
                        best.add(w, group.ids[at[inside]], scores[inside])
        yield best.table()

    return first_rows(rows.mapInArrow(run, "window long, id long, score long"), NEGATIVES)


def first_rows(found: DataFrame, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256, least: int = 30, most: int = 90) -> DataFrame:
    """The first ten negatives of every anchor and positive, by inner product with the anchor.

    ``rows`` has vec_id, embedding and label; components become floor(scale * x).
    An anchor's positives are its first five rows of the same label with another
    vec_id; a negative has another label and ``least`` to ``most`` percent of the
    positive's score. Higher scores come first, then smaller ids. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without vec_id, label or vector, or with null or non-finite components,
    take no part. Rows that repeat exactly count once; a vec_id with several
    vectors or labels takes part with each. Vectors are compared with those of
    their own length.
    """
    labelled = rows.where("label IS NOT NULL").withColumn("label", F.col("label").cast("long"))
    vectors = stored(usable_vectors(labelled.withColumn("asks", is_anchor), scale, ["label"]), "labelled-vectors")
    results = []
    for (size,) in sorted(map(tuple, vectors.where("asks").select(F.size("vector")).distinct().collect())):
        alike = vectors.where(F.size("vector") == size).select("vec_id", "label", "vector")
        asking = vectors.where("asks").where(F.size("vector") == size).select("vec_id", "label", "vector")
        for block in query_blocks(asking, F.lit(1), ANCHORS):
            ids, labels = (np.asarray(block[c], "i8") for c in ("vec_id", "label"))
            anchors = spanning_tree(ids, labels, np.array(block["vector"].to_pylist(), "i8").reshape(len(ids), -1))
            # At most five rows for each anchor of the block.
            known = positives(alike, anchors).select("window", "id", "score").toPandas().to_numpy("i8")
            pairs = rows.sparkSession.createDataFrame(
                [(n, int(anchors.ids[a]), i, s) for n, (a, i, s) in enumerate(known.tolist())],
                "window long, anchor_id long, positive_id long, positive_score long",
            )
            results.append(negatives(alike, anchors, known, least, most).join(F.broadcast(pairs), "window"))
    columns = ["anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    if not results:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, [r.select(*columns) for r in results])


ship_with_tasks(__name__)
