"""Connected components by random contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir


def ranked(node: str, round_no: int) -> Column:
    """A node behind its place in the round's random order."""
    return F.struct(F.xxhash64(node, F.lit(round_no)).alias("rank"), F.col(node).alias("node"))


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b); connected nodes share a root.

    Each round every node joins the neighbour that comes first in a fresh random
    order, or stays if it comes first itself, and edges are redrawn between the
    nodes that remain. A constant share of the nodes goes each round, so the
    rounds grow with the logarithm of the graph, and their moves, joined once at
    the end, shrink from one to the next. Neighbours are reduced by a
    partial aggregate, and every join reads two written tables, so that Spark
    can split a node with very many links over tasks. Edges from a node to
    itself and edges with a null end are ignored.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def between(df: DataFrame) -> DataFrame:
        return df.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    edges = written(between(edges.select("a", "b")), "edges")
    rounds = []
    while not edges.isEmpty():
        round_no = len(rounds)
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(ranked("b", round_no)).alias("first"))
        moves = written(
            first.select(F.col("a").alias("node"), F.least("first", ranked("a", round_no))["node"].alias("root")), f"moves-{round_no}"
        )
        to_a = moves.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        half = edges.join(to_a, "a").select(F.col("to_a").alias("a"), "b")
        to_b = moves.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        edges = written(between(half.join(to_b, "b").select("a", F.col("to_b").alias("b"))), f"edges-{round_no}")
        rounds.append(moves)
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[0]
    for moves in rounds[1:]:
        step = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return written(roots, "roots")
