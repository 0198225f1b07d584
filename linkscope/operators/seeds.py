"""Seed URLs from which a crawl reaches as many pages as possible.

A crawl of depth 3 reaches its seed and the ok pages up to two links away. Seeds are
chosen greedily: each adds the most pages to those reached before it. What a page can
add only shrinks as seeds are chosen, so its last known gain stays an upper bound.
Only pages whose bound is among the highest are counted again, until one of them
is sure to be the best. The first bounds are numbers of link paths, which need no
sets of reached pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialised
from .links import link_edges
from .url_ids import url_ids


def reached_from(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """seed and page: each ``id`` of ``sources`` with itself and all pages up to two links away."""
    near = sources.select(F.col("id").alias("seed"), F.col("id").alias("page"))
    for _ in range(2):
        step = near.join(edges, near.page == edges.src).select("seed", F.col("dst").alias("page"))
        near = near.unionByName(step).distinct()
    return near


def choose_seeds(page_links: DataFrame, seeds: int = 10, batch: int = 256) -> DataFrame:
    """rank, url, added and total of up to ``seeds`` pages of ``page_links`` (url, links).

    ``added`` is the number of pages that a seed adds, ``total`` the number reached from
    all seeds so far. Of equal pages, the smallest url is taken. Pages that a
    comma-separated list of seeds can't name (empty, with a comma, or with a slash at the
    end) are reached but not chosen. ``batch`` pages are counted at first, then four times as
    many each time, so the number of jobs hardly grows with the table.
    """
    spark = page_links.sparkSession
    ids = url_ids(page_links.select("url"))
    links = link_edges(page_links).where("src != dst").distinct()
    between = links.join(ids.known.select(F.col("url").alias("dst")), "dst", "left_semi")
    edges = materialised(ids.number(between, "src", "dst"))
    fanout = edges.groupBy(F.col("src").alias("dst")).agg(F.count("*").alias("fanout"))
    paths = edges.join(fanout, "dst", "left").groupBy(F.col("src").alias("id")).agg(F.sum(1 + F.coalesce("fanout", F.lit(0))).alias("paths"))
    nameable = (F.col("url") != "") & ~F.contains("url", F.lit(",")) & ~F.endswith("url", F.lit("/"))
    bounds = ids.known.where(nameable).join(paths, "id", "left")
    queue = materialised(bounds.select("id", "url", (1 + F.coalesce("paths", F.lit(0))).alias("most"), F.lit(0).alias("counted")))
    reached = spark.createDataFrame([], "page long")
    chosen: list[tuple] = []
    total = 0
    for rank in range(1, seeds + 1):
        size = batch
        while (best := queue.orderBy(F.desc("most"), "url").first()) and best.most and best.counted < rank:
            head = materialised(queue.where(F.col("counted") < rank).orderBy(F.desc("most"), "url").limit(size).select("id"))
            added = reached_from(head, edges).join(reached, "page", "left_anti").groupBy(F.col("seed").alias("id")).agg(F.count("*").alias("added"))
            gains = head.join(added, "id", "left").select("id", F.coalesce("added", F.lit(0)).alias("gain"))
            queue = materialised(queue.join(gains, "id", "left").select(
                "id", "url", F.coalesce("gain", "most").alias("most"), F.when(F.col("gain").isNull(), F.col("counted")).otherwise(rank).alias("counted")
            ))
            size *= 4
        if not best or not best.most:
            break
        total += best.most
        chosen.append((rank, best.url, best.most, total))
        found = reached_from(queue.where(F.col("id") == best.id), edges).select("page")
        reached = materialised(reached.union(found).distinct())
    return spark.createDataFrame(chosen, "rank int, url string, added long, total long")
