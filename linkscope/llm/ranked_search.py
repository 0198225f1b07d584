"""Exact ranked search by the Best Position Algorithm.

Documents are dealt into shards that each fit a task. In a shard, every term has
a list of its documents in order of the term's impact on their score. Reading a
document from one list looks up its score in all of them, which marks its places
there as seen. A list's best position ends the run of seen places from its top,
so no unseen document can score more than the sum of the impacts at the best
positions. A shard is done once that sum is strictly below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.shipping import ship_with_tasks
from .encoding import slices
from .storage import query_blocks, stored

#: ASCII letters and digits and all other characters make terms; the rest of ASCII separates them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of item texts that one search handles, and of document texts in a shard.
ITEM_BLOCK, SHARD = 16 << 20, 8 << 20
#: Places read from each list at first; every further reading takes twice as many.
FIRST_READ = 16


def text_terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in order, A-Z lower-cased."""
    return (text or b"").translate(TERM_BYTES).lower().split()


class Shard(NamedTuple):
    """Postings of some documents: by document for direct access, and by term in order of impact."""

    row_ends: np.ndarray
    row_terms: np.ndarray
    row_impacts: np.ndarray
    list_ends: np.ndarray
    list_docs: np.ndarray
    list_impacts: np.ndarray


def impact_lists(terms: np.ndarray, docs: np.ndarray, times: np.ndarray, slowness: np.ndarray, weights: np.ndarray) -> Shard:
    """A shard from postings in order of document; ``slowness`` is what a document's length adds below the line."""
    impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * slowness[docs]))
    order = np.lexsort((-impacts, terms))
    return Shard(
        np.cumsum(np.bincount(docs, minlength=len(slowness))), terms, impacts,
        np.cumsum(np.bincount(terms, minlength=len(weights))), docs[order], impacts[order],
    )


def direct_scores(shard: Shard, docs: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Scores of documents that each have a posting; ``repeats`` says how often the item holds each term."""
    ends = shard.row_ends[docs]
    starts = np.where(docs > 0, shard.row_ends[docs - 1], 0)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.repeat(starts - first, sizes) + np.arange(sizes.sum())
    return np.add.reduceat(repeats[shard.row_terms[at]] * shard.row_impacts[at], first)


def best_documents(shard: Shard, terms: np.ndarray, repeats: np.ndarray, k: int, reached: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The shard's k best documents for an item and their scores, equal ones in order of number.

    ``reached`` is a score that k documents elsewhere have; documents below it may be left out.
    """
    ends = shard.list_ends[terms].tolist()
    best = np.where(terms > 0, shard.list_ends[terms - 1], 0).tolist()
    starts = list(best)
    seen = np.zeros(len(shard.row_ends), bool)
    top, scores = np.zeros(0, "i8"), np.zeros(0, "i8")
    read = FIRST_READ
    while True:
        found = np.concatenate([shard.list_docs[at : min(at + read, end)] for at, end in zip(best, ends)] or [top])
        fresh = np.unique(found[~seen[found]])
        if len(fresh):
            seen[fresh] = True
            top, scores = np.concatenate([top, fresh]), np.concatenate([scores, direct_scores(shard, fresh, repeats)])
            order = np.lexsort((top, -scores))[:k]
            top, scores = top[order], scores[order]
            if len(top) == k:
                reached = max(reached, int(scores[-1]))
        bound = 0
        for i, end in enumerate(ends):
            while best[i] < end:
                ahead = seen[shard.list_docs[best[i] : min(best[i] + read, end)]]
                run = len(ahead) if ahead.all() else int(ahead.argmin())
                best[i] += run
                if run < len(ahead):
                    bound += int(repeats[terms[i]] * shard.list_impacts[max(best[i] - 1, starts[i])])
                    break
        if bound < reached or best == ends:
            return top[scores > 0], scores[scores > 0]
        read *= 2


def term_shards(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """One row per shard of ``docs``: its documents' ids and lengths, and their postings for ``vocabulary``.

    A document's number is its place in ``doc_ids``, which are in order, null last.
    """
    numbers = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in batches:
            for rows in slices(batch, 1, SHARD):
                rows = rows.sort_by("doc_id")
                words = [text_terms(t) for t in rows.column(1).cast(pa.binary()).to_pylist()]
                lengths = np.array([len(w) for w in words], "i8")
                terms = np.fromiter((known.get(w, -1) for ws in words for w in ws), "i8", lengths.sum())
                places = np.repeat(np.arange(len(words)), lengths)[terms >= 0] * len(known) + terms[terms >= 0]
                postings, times = np.unique(places, return_counts=True)
                of, term = np.divmod(postings, max(len(known), 1))
                held, holders = np.unique(term, return_counts=True)
                columns = [rows.column(0).to_pylist(), lengths.tolist(), of.astype("<u4").tobytes(), term.astype("<u4").tobytes(),
                           times.astype("<u4").tobytes(), held.tolist(), holders.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)], names=names)

    names = ["doc_ids", "lengths", "docs", "terms", "times", "held", "holders"]
    types = [pa.list_(pa.int64())] * 2 + [pa.binary()] * 3 + [pa.list_(pa.int64())] * 2
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    longs, bytes_ = "array<long>", "binary"
    kinds = [longs, longs, bytes_, bytes_, bytes_, longs, longs]
    return texts.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in zip(names, kinds)))


def ranked_items(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """(item, item_id, doc_id, score): the k best documents of every task for each of ``items``."""
    spark = docs.sparkSession
    asked = [text_terms(t) for t in items["text"].cast(pa.binary()).to_pylist()]
    vocabulary = sorted({term for terms in asked for term in terms})
    shards = stored(term_shards(docs, vocabulary), "term-shards", group_rows=1)
    used = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    filled = F.size(F.filter("lengths", lambda n: n > 0))
    count, length = (int(x or 0) for x in shards.agg(F.sum(filled), F.sum(used)).first())
    held = shards.select(F.explode(F.arrays_zip("held", "holders")).alias("of")).groupBy("of.held").agg(F.sum("of.holders").alias("n")).toArrow()
    holders = np.zeros(len(vocabulary), "i8")
    holders[np.asarray(held["held"], "i8")] = np.asarray(held["n"], "i8")
    weights = np.floor(1000 * np.log((2 * count + 2) / (2 * holders + 1))).astype("i8")
    number = {term: i for i, term in enumerate(vocabulary)}
    wanted = [np.unique(np.array([number[t] for t in terms], "i8"), return_counts=True) for terms in asked]
    sent = spark.sparkContext.broadcast((wanted, items["item_id"].to_pylist(), weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, item_ids, weights = sent.value
        best: list[list[tuple]] = [[] for _ in wanted]
        repeats = np.zeros(len(weights), "i8")
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths = (batch.column(c)[row].values for c in (0, 1))
                docs, terms, times = (np.frombuffer(batch.column(c)[row].as_py(), "<u4").astype("i8") for c in (2, 3, 4))
                slowness = 25 + 75 * np.asarray(lengths, "i8") * count // max(length, 1)
                shard = impact_lists(terms, docs, times, slowness, weights)
                for item, (asks, n) in enumerate(wanted):
                    repeats[asks] = n
                    top = best[item]
                    found, scores = best_documents(shard, asks, repeats, k, -top[-1][0] if len(top) == k else 0)
                    repeats[asks] = 0
                    named = ids.take(pa.array(found)).to_pylist()
                    best[item] = sorted([*top, *((-s, d is None, d or 0) for s, d in zip(scores.tolist(), named))])[:k]
        rows = [(i, item_ids[i], None if none else d, -s) for i, top in enumerate(best) for s, none, d in top]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4, names=names)

    names = ["item", "item_id", "doc_id", "score"]
    columns = ["doc_ids", "lengths", "docs", "terms", "times"]
    return shards.select(*columns).mapInArrow(run, ", ".join(f"{n} long" for n in names))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score: the k documents of ``docs`` that score highest for each of ``items``.

    ``docs`` has doc_id and text, ``items`` item_id and text. Only scores above 0
    count; equal ones go by doc_id, null last. Every row of ``docs`` is a document
    of its own. Rows of ``items`` that repeat exactly are answered once; one
    item_id with several texts gets an answer for each. Null and empty texts hold
    no term. Items are handled in blocks of bounded size, which all tasks get.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    found = reduce(DataFrame.union, [
        ranked_items(docs, block, k).withColumn("block", F.lit(number))
        for number, block in enumerate(query_blocks(items, F.octet_length(F.coalesce("text", F.lit(""))) + 16, ITEM_BLOCK))
    ])
    rank = F.row_number().over(Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


ship_with_tasks(__name__)
