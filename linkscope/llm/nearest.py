"""Exact top-k inner products in three phases under a uniform threshold.

Vectors are split into slices of their components, and every slice scores each
query on its own. First, each task reports the totals of the best entries of its
slices' lists; the k-th best report is a cutoff that k vectors surely reach. A total can only reach it if one of its m partial scores reaches
an m-th of it. So, second, blocks collect the entries above that uniform
threshold, and third, complete just those to exact totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.shipping import ship_with_tasks
from .storage import stored

SLICES = 2
QUERY_BLOCK = 512
VECTOR_BLOCK = 4096
#: Groups of vectors that each query visits, and blocks of queries that one task holds.
ROWS, HELD = 1024, 256


def usable_vectors(rows: DataFrame, scale: int, beside: Sequence[str] = ()) -> DataFrame:
    """vec_id, whether it asks, and floor(scale * x) of each component, once for each vec_id, vector and value ``beside``.

    Vectors with null or non-finite components are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(scale * v.cast("double")))
    usable = rows.where(x.isNotNull() & finite & F.col("vec_id").isNotNull()).select("vec_id", "asks", *beside, whole.alias("vector"))
    return usable.groupBy("vec_id", "vector", *beside).agg(F.max("asks").alias("asks"))


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Each distinct vector with its k + 1 smallest vec_ids, all that any top k can need."""
    few = rows.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(32)))
    for keys in (["vector", "salt"], ["vector"]):  # one vector may fill much of the table
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))
        few = few.withColumn("place", place).where(F.col("place") <= k + 1)
    return few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))


def blocks(rows: DataFrame, parts: int) -> DataFrame:
    """(block, ids, owners, cutoffs, data) from id, owner, cutoff and vector: rows dealt into matrices of doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, ids, owners, cutoffs = (np.asarray(c) for c in batch.columns[:4])
            data = np.asarray(batch.column(4).flatten()).astype("<f8").reshape(len(ids), -1)
            found = [(b, *(x[block == b].tobytes() for x in (ids, owners, cutoffs, data))) for b in np.unique(block).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)] or empty, names=names)

    names = ["block", "ids", "owners", "cutoffs", "data"]
    empty = [pa.array([], t) for t in (pa.int64(), *[pa.binary()] * 4)]
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("block"), "id", "owner", "cutoff", "vector")
    return dealt.repartition(parts, "block").mapInArrow(run, "block long, ids binary, owners binary, cutoffs binary, data binary")


def facing(vector_blocks: DataFrame, query_blocks: DataFrame, counts: tuple[int, int]) -> DataFrame:
    """Every block of vectors beside every block of queries.

    They meet in the cells of a grid. Queries are copied to its ``ROWS`` rows at
    most, and vectors to one column for each ``HELD`` blocks of queries, so that a
    task holds that many while the vectors pass. Both sides are always shuffled: Spark
    measures them before they are copied, and would broadcast all copies of few queries.
    """
    rows, columns = min(counts[0], ROWS), -(-counts[1] // HELD)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    vectors = vector_blocks.select((F.col("block") % rows).cast("int").alias("row"), every(columns).alias("column"), "ids", "owners", "cutoffs", "data")
    asked = query_blocks.select(
        every(rows).alias("row"), (F.col("block") % columns).cast("int").alias("column"), F.col("block").alias("asked_block"),
        F.col("ids").alias("queries"), F.col("owners").alias("query_ids"), F.col("cutoffs").alias("asked"), F.col("data").alias("query_data"),
    )
    return vectors.join(asked.hint("merge"), ["row", "column"]).drop("row", "column")


class Pair(NamedTuple):
    """A block of vectors, of which some stand ``alone`` with their owner's id, and a block of queries with their cutoffs."""

    ids: np.ndarray
    owners: np.ndarray
    alone: np.ndarray
    vectors: np.ndarray
    block: int
    queries: np.ndarray
    query_ids: np.ndarray
    asked: np.ndarray
    query_vectors: np.ndarray

    def products(self, part: slice, among: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Scores of one slice of the components; a query's own vector, if no other id has it, scores nothing."""
        found = self.query_vectors[:, part] @ self.vectors[among, part].T
        found[(self.query_ids[:, None] == self.owners[among]) & (self.alone[among] > 0)] = -np.inf
        return found


def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Pair, list[slice]]]:
    """Each pair of blocks, and the slices of its vectors' components."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, owners, alone, data, block, queries, query_ids, asked, query_data = (c[row].as_py() for c in batch.columns)
            ids, owners, queries, query_ids = (np.frombuffer(c, "<i8") for c in (ids, owners, queries, query_ids))
            alone, asked, data, query_data = (np.frombuffer(c, "<f8") for c in (alone, asked, data, query_data))
            vectors = data.reshape(len(ids), -1)
            cuts = np.linspace(0, vectors.shape[1], SLICES + 1).astype(int).tolist()
            pair = Pair(ids, owners, alone, vectors, block, queries, query_ids, asked, query_data.reshape(len(queries), -1))
            yield pair, [slice(i, j) for i, j in zip(cuts, cuts[1:])]


def reports(pairs: DataFrame, k: int) -> DataFrame:
    """(query, score): in each task, a query's k best totals among the best entries of the slices' lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for pair, slices in pairs_of(batches):
            parts = [pair.products(s) for s in slices]
            n = min(k, len(pair.ids))
            # An entry may lead several lists, but counts once.
            at = np.sort(np.concatenate([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in parts], axis=1), axis=1)
            score = np.take_along_axis(sum(parts), at, axis=1)
            score[:, 1:][at[:, 1:] == at[:, :-1]] = -np.inf
            if pair.block in best:
                score = np.concatenate([best[pair.block][1], score], axis=1)
            best[pair.block] = pair.queries, -np.sort(-score, axis=1)[:, :k]
        for queries, score in best.values():
            of, at = np.nonzero(score > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(queries[of]), pa.array(score[of, at])], names=["query", "score"])

    return pairs.mapInArrow(run, "query long, score double")


def reaching(pairs: DataFrame) -> DataFrame:
    """(query, query_id, id, score) of every total that reaches its query's cutoff.

    The last slice is only multiplied for vectors that can still reach a cutoff: it
    adds at most the product of the lengths of both sides.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, (*slices, last) in pairs_of(batches):
            parts = [pair.products(s) for s in slices]
            lengths = [np.sqrt((x[:, last] ** 2).sum(1)) * (1 + 1e-9) for x in (pair.query_vectors, pair.vectors)]
            open_ = np.flatnonzero((sum(parts) + np.outer(*lengths) >= pair.asked[:, None]).any(0))
            parts = np.stack([*(p[:, open_] for p in parts), pair.products(last, open_)])
            of, at = np.nonzero((parts >= pair.asked[:, None] / SLICES).any(0))
            score = parts[:, of, at].sum(0)
            keep = (score >= pair.asked[of]) & (score > -np.inf)
            of, at = of[keep], at[keep]
            columns = [pair.queries[of], pair.query_ids[of], pair.ids[open_[at]], score[keep].astype("i8")]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query", "query_id", "id", "score"])

    return pairs.mapInArrow(run, "query long, query_id long, id long, score long")


def equally_long(vectors: DataFrame) -> DataFrame:
    """``vectors`` with zeros after the shorter ones."""
    least, most = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least == most and most != 0:
        return vectors
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(max(most or 0, 1)) - F.size("vector"))
    padded = vectors.withColumn("vector", F.concat("vector", zeros))
    return stored(padded.groupBy("vec_id", "vector").agg(F.max("asks").alias("asks")), "padded-vectors")


def top_products(rows: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank, vec_id and score: each query's k highest integer inner products.

    ``rows`` has vec_id and embedding; ``is_query`` marks the query rows. A query
    never finds its own vec_id; ties go to the smaller one, and a vec_id that
    repeats is one candidate, and one query, per distinct vector. Vectors that are null or hold null or
    non-finite components take no part; where a vector is shorter than another, its
    missing components count as zero. Scores are exact up to 2^53.
    """
    vectors = equally_long(stored(usable_vectors(rows.withColumn("asks", is_query), scale), "vectors"))
    # Distinct vectors and queries have keys of their own, since one vec_id may have several vectors.
    key = F.monotonically_increasing_id()
    named = stored(distinct_vectors(vectors, k).withColumn("id", key), "distinct-vectors")
    queries = stored(vectors.where("asks").select(key.alias("id"), F.col("vec_id").alias("owner"), "vector"), "queries")
    counts = (max(1, -(-named.count() // VECTOR_BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK)))
    alone = (F.size("vec_ids") == 1).cast("double")
    vector_blocks = stored(blocks(named.select("id", F.col("vec_ids")[0].alias("owner"), alone.alias("cutoff"), "vector"), counts[0]), "vector-blocks")
    anything = F.lit(float("-inf"))

    first = reports(facing(vector_blocks, blocks(queries.withColumn("cutoff", anything), counts[1]), counts), k)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    cutoffs = first.withColumn("place", place).where(F.col("place") == k).select(F.col("query").alias("id"), F.col("score").alias("cutoff"))
    known = stored(cutoffs, "cutoffs")
    asked = queries.join(known, "id", "left").select("id", "owner", "vector", F.coalesce("cutoff", anything).alias("cutoff"))
    reached = reaching(facing(vector_blocks, blocks(asked, counts[1]), counts))

    found = reached.join(named.select("id", F.explode("vec_ids").alias("vec_id")), "id").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


ship_with_tasks(__name__)
