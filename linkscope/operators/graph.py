"""Link-graph algorithms as iterative DataFrame jobs.

The link graph has an edge src -> dst for every element dst of the link
list of every ok page src (repeated elements are parallel edges); its nodes
are all srcs and dsts. Iterative algorithms work on 64-bit ids and name the URLs
once at the end. They write every round to shared storage, so plans stay one
round deep and a lost executor costs at most one round of recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import materialised
from ..sources.files import Files
from .components import component_roots
from .links import explode_elements
from .url_ids import url_ids


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct node urls of an edge table (src, dst)."""
    return edges.select(F.col("src").alias("url")).unionByName(
        edges.select(F.col("dst").alias("url"))
    ).distinct()


def salt_by_source(distinct_edges: DataFrame, partitions: int) -> tuple[DataFrame, DataFrame]:
    """Split every source's distinct out-edges into salt buckets of similar size.

    A source gets ``ceil(fanout / per_partition)`` buckets (at most
    ``partitions``), where ``per_partition`` is the distinct edge count
    spread evenly over the partitions; an edge's bucket is a hash of its
    target. Edges partitioned by (src, salt) then keep a page holding a
    third of all links from landing in one task. Returns the edges with
    ``salt`` (and ``out``, the source's edge count with parallel edges when
    the input has ``mult``) and one row per source: src, salts.
    """
    has_mult = "mult" in distinct_edges.columns
    mult = F.col("mult") if has_mult else F.lit(1)
    per_src = distinct_edges.groupBy("src").agg(F.count("*").alias("fanout"), F.sum(mult).alias("out"))
    total = per_src.agg(F.sum("fanout")).first()[0] or 0
    per_partition = max(1, -(-total // partitions))
    per_src = per_src.withColumn(
        "salts", F.least(F.lit(partitions), F.ceil(F.col("fanout") / F.lit(per_partition))).cast("int")
    )
    salted = distinct_edges.join(per_src.select("src", "out", "salts"), "src").withColumn(
        "salt", F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int")
    )
    return salted, per_src.select("src", "salts")


def salted_sources(nodes: DataFrame, *carry: str) -> DataFrame:
    """One row per (src, salt) of every node (url, salts, ...carry columns)."""
    return nodes.select(
        F.col("url").alias("src"), *carry, F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    )


def pagerank(edges: DataFrame, pages: DataFrame | None = None, iterations: int = 20,
             damping: float = 0.85, partitions: int | None = None) -> DataFrame:
    """PageRank of every node, ranks summing to one.

    Every rank starts at 1/N; each round, simultaneously,
    r'(v) = (1-d)/N + d * (sum over edges u->v of r(u)/out(u) + D/N), where
    out(u) counts u's edges (parallel edges and self-links included) and D
    is the summed rank of nodes without out-edges.

    ``pages`` (one ``url`` column) adds nodes without any edge. Parallel
    edges are pre-aggregated into weights; the weighted edges are salted by
    source (:func:`salt_by_source`), partitioned by (src, salt) once and
    reused every round. Each round only the rank table (one row per node
    and salt) and the per-target partial sums cross the network; the edges
    never move again, and no task holds more than its share of any hub. The
    ranks of nodes without out-edges are summed while a round is written.
    """
    spark = edges.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = graph_nodes(edges)
    ids = url_ids(urls if pages is None else urls.unionByName(pages.select("url")))
    distinct_edges = materialised(ids.number(edges, "src", "dst").groupBy("src", "dst").agg(F.count("*").alias("mult")))
    salted, salts = salt_by_source(distinct_edges, n_parts)
    # Loop invariants stay cached with their hash partitioning. Their lineage
    # is a few aggregates over written ids, so a lost block is cheap to recompute.
    nodes = (
        ids.known.select(F.col("id").alias("url"))
        .join(salts.withColumnRenamed("src", "url"), "url", "left")
        .select("url", F.col("salts").isNotNull().alias("has_out"), F.coalesce("salts", F.lit(1)).alias("salts"))
        .repartition(n_parts, "url")
        .cache()
    )
    weighted = (
        salted.select("src", "salt", "dst", (F.col("mult") / F.col("out")).alias("weight"))
        .repartition(n_parts, "src", "salt")
        .cache()
    )
    n, ends = nodes.agg(F.count("*"), F.count_if(~F.col("has_out"))).first()
    if n == 0:
        return ids.known.select("url", F.lit(0.0).alias("rank"))
    ranks, dangling = nodes.withColumn("rank", F.lit(1.0 / n)), ends / n
    for _ in range(iterations):
        contributions = (
            weighted.join(salted_sources(ranks.where("has_out"), "rank"), ["src", "salt"])
            .groupBy(F.col("dst").alias("url"))
            .agg(F.sum(F.col("rank") * F.col("weight")).alias("incoming"))
        )
        rank = F.lit((1.0 - damping + damping * dangling) / n) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))
        left = Observation()
        moved = nodes.join(contributions, "url", "left").select("url", "has_out", "salts", rank.alias("rank"))
        ranks = materialised(moved.observe(left, F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("rank")))
        dangling = left.get["rank"] or 0.0
    nodes.unpersist()
    weighted.unpersist()
    return ids.name(ranks.select(F.col("url").alias("id"), "rank"), "id").select("url", "rank")


def connected_components(edges: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Weakly connected components: url and the smallest url of its component."""
    urls = graph_nodes(edges)
    ids = url_ids(urls if pages is None else urls.unionByName(pages.select("url")))
    roots = component_roots(ids.number(edges, "src", "dst").toDF("a", "b")).withColumnRenamed("node", "id")
    rooted = materialised(ids.known.join(roots, "id", "left").select("url", F.coalesce("root", "id").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("url").alias("component"))
    return rooted.join(smallest, "root").select("url", "component")


def hop_distances(seeds: DataFrame, adjacency: DataFrame, state_root: str,
                  max_hops: int | None = None) -> DataFrame:
    """Fewest link steps from any seed to every reachable URL.

    ``seeds`` has a ``url`` column (distance 0, whether or not it is ok);
    ``adjacency`` has (src, dst) edges of ok pages only, so only ok URLs are
    expanded. Each hop's new URLs are written once under ``state_root``; the
    set of reached URLs is those folders, read back for the anti join of the
    next hop, so no hop's plan contains an earlier one, and a rerun with the
    same ``state_root`` and tables resumes from the hops already committed.
    """
    spark = seeds.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Distinct edges, salted by source, stay cached and partitioned by
    # (src, salt) for every hop, so each hop shuffles only its frontier (one
    # row per url and salt) to meet them, and a hub's edges spread over tasks.
    ids = url_ids(graph_nodes(adjacency).unionByName(seeds.select("url")))
    salted, salts = salt_by_source(materialised(ids.number(adjacency.select("src", "dst"), "src", "dst").distinct()), n_parts)
    adj = salted.select("src", "salt", "dst").repartition(n_parts, "src", "salt").cache()
    salts = salts.withColumnRenamed("src", "url").repartition(n_parts, "url").cache()
    frontier = ids.number(seeds.select("url"), "url").distinct()
    hop = 0
    paths = []
    files = Files(spark)
    while True:
        hop_rows = frontier.select("url", F.lit(hop).cast("int").alias("hops"))
        path = files.write_once(f"{state_root}/{hop:06d}", lambda p, rows=hop_rows: rows.write.parquet(p))
        paths.append(path)
        current = spark.read.parquet(path)
        if current.isEmpty() or (max_hops is not None and hop >= max_hops):
            break
        reached = spark.read.parquet(*paths).select("url")
        sources = salted_sources(current.select("url").distinct().join(salts, "url"))
        frontier = (
            adj.join(sources, ["src", "salt"], "left_semi")
            .select(F.col("dst").alias("url"))
            .distinct()
            .join(reached, "url", "left_anti")
        )
        hop += 1
    adj.unpersist()
    salts.unpersist()
    return ids.name(spark.read.parquet(*paths).withColumnRenamed("url", "id"), "id").select("url", "hops")


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Unordered pairs (a < b) of nodes linking to each other."""
    pairs = edges.where("src != dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    upward = F.col("src") < F.col("dst")
    return pairs.agg((F.some(upward) & F.some(~upward)).alias("both")).where("both").select("a", "b")


def orphan_pages(page_links: DataFrame) -> DataFrame:
    """Pages that no other page of the table links to (self-links ignored)."""
    itself = F.array(F.struct("url", F.lit(True).alias("page")))
    others = F.filter("links", lambda link: link != F.col("url"))
    linked = F.transform(others, lambda link: F.struct(link.alias("url"), F.lit(False).alias("page")))
    named = explode_elements(page_links, [], F.concat(itself, linked), "named").select("named.*")
    return named.groupBy("url").agg(F.every("page").alias("orphan")).where("orphan").select("url")
