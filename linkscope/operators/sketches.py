"""Approximate link statistics: distinct targets, count quantiles, heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``, both built into
Spark. The most linked-to targets come from a frequent-items summary
(``approx_top_k``), which keeps a bounded number of counters wherever it runs.
The targets that two sites share are estimated from Theta sketches: samples of
the hashes of each site's targets, which can be intersected without the targets.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.links import link_host
from ..session import materialised
from .links import explode_elements, link_edges, ranked


def approx_distinct_targets(page_links: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """One row: estimated distinct link elements and the exact element count."""
    edges = link_edges(page_links)
    return edges.agg(
        F.approx_count_distinct("dst", rsd=relative_error).cast("double").alias("estimate"),
        F.count("*").alias("links"),
    )


def approx_quantiles(appearances: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """One row per quantile q: a count present among the targets near rank q*n.

    ``accuracy`` bounds the rank error at n/accuracy.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = appearances.agg(
        F.percentile_approx("appearances", qs, accuracy).alias("values")
    )
    return values.select(
        F.posexplode("values").alias("i", "appearances")
    ).select(
        F.element_at(qs, F.col("i") + 1).alias("q"),
        F.col("appearances").cast("bigint").alias("appearances"),
    )


def approx_top_linked(page_links: DataFrame, n: int = 10, tracked: int = 10_000) -> DataFrame:
    """Up to n targets with the largest estimated in-link counts.

    With ``tracked`` counters, estimates are within 3.5 / ``tracked`` of the total
    link count; ties are ranked by url.
    """
    top = link_edges(page_links).agg(F.expr(f"approx_top_k(dst, {n}, {tracked})").alias("top")).select(F.explode("top").alias("t"))
    named = top.select(F.col("t.item").alias("url"), F.col("t.count").cast("double").alias("estimate"))
    return ranked(named, ["estimate", "url"], [True, False]).select("rank", "url", "estimate")


def host_target_overlap(page_links: DataFrame, hosts: int = 100, log_size: int = 18) -> DataFrame:
    """host_a, host_b and the estimated number of distinct targets that both link to.

    Covers every pair of the ``hosts`` hosts with the most pages, ties by host. A
    host's sketch holds at most 2 ** ``log_size`` hashes, and is exact below that;
    beyond, the standard error is 2 ** (-``log_size`` / 2) of the pair's targets.
    """
    pages = page_links.select(link_host("url").alias("host"), "links").where("host IS NOT NULL")
    largest = pages.groupBy("host").count().orderBy(F.desc("count"), "host").limit(hosts).select("host")
    linked = explode_elements(pages.join(largest, "host"), ["host"], "links", "dst")
    sketches = linked.groupBy("host").agg(F.theta_sketch_agg("dst", log_size).alias("sketch"))
    sketches = materialised(largest.join(sketches, "host", "left"))
    names = sorted(r.host for r in sketches.select("host").collect())  # at most ``hosts``
    pairs = page_links.sparkSession.createDataFrame(list(combinations(names, 2)), "host_a string, host_b string")
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("host").alias(f"host_{side}"), F.col("sketch").alias(side)), f"host_{side}")
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double")
    return pairs.select("host_a", "host_b", F.coalesce(shared, F.lit(0.0)).alias("shared"))
