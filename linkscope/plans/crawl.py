"""Crawl jobs: every crawl request run breadth-first over the fetch snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..operators import crawl as C
from ..functions.links import link_host
from ..operators.links import explode_elements
from ..session import materialised, scratch_dir
from ..sources import snapshot as S
from ..sources.tables import crawl_requests, web_fetches

SEEDS_SQL = """
SELECT DISTINCT run_id, depth, rtrim(item, '/') AS url
FROM (SELECT run_id, depth, unnest(string_split(urls, ',')) AS item FROM crawl_requests) s
WHERE rtrim(item, '/') <> ''
"""

SEED_URLS_SQL = f"SELECT run_id, url FROM ({SEEDS_SQL}) s"


def seed_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised seed URLs of every crawl request, whatever its depth."""
    return C.seed_urls(crawl_requests(spark, folder)).select("run_id", "url")


FETCH_SEED_PAGES_SQL = f"""
WITH l AS (SELECT url, status, html, error,
                  row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
           FROM web_fetches)
SELECT s.run_id, s.url, l.status,
       l.html,
       CASE WHEN l.url IS NULL THEN 'no snapshot row' ELSE l.error END AS error,
       coalesce(l.status = 200 AND l.html IS NOT NULL, false) AS ok
FROM ({SEED_URLS_SQL}) s LEFT JOIN l ON l.url = s.url AND l.rn = 1
"""


def fetch_seed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Latest fetch of every seed of every request, failures kept with their reason.

    Each distinct seed URL is looked up in the snapshot once and saved, then
    joined back to the runs that named it; a page that very many runs name can
    be split over several tasks.
    """
    seeds = C.seed_urls(crawl_requests(spark, folder)).select("run_id", "url")
    fetches = web_fetches(spark, folder)
    wanted = S.latest_outcomes(fetches).join(seeds.select("url"), "url", "left_semi")
    fetched = S.with_fetch_id(fetches, wanted).withColumn("ok", F.coalesce(S.is_ok(), F.lit(False)))
    fetched = materialised(fetched.select("url", "status", "html", "error", "ok"))
    return seeds.join(fetched, "url", "left").select(
        "run_id",
        "url",
        "status",
        "html",
        F.when(F.col("ok").isNull(), F.lit(S.NO_SNAPSHOT_ROW)).otherwise(F.col("error")).alias("error"),
        F.coalesce("ok", F.lit(False)).alias("ok"),
    )


def run_crawl(spark: SparkSession, folder: str, link_rule: str = "project") -> C.CrawlOutput:
    """Crawl every request of the folder's crawl_requests over its web_fetches."""
    root = scratch_dir(spark, "crawl")
    return C.crawl(
        spark,
        crawl_requests(spark, folder),
        web_fetches(spark, folder),
        out_root=f"{root}/out",
        state_root=f"{root}/state",
        link_rule=link_rule,
    )


def crawl_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features row of every page each crawl fetched successfully."""
    return run_crawl(spark, folder).features


def crawl_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and link target: links of the run's crawled pages pointing to it."""
    return run_crawl(spark, folder).appearances


def level_appearances(features: DataFrame) -> DataFrame:
    """Per run, level and link target: links of that level's pages pointing to it.

    ``cumulative_appearances`` sums the counts of the target over the run's
    levels up to this one; its value at the deepest level equals the run's
    in-link count of the target, so the levels where it stops growing show
    how deep a crawl must go before counts settle. The running sum is a
    window per (run, target), which holds at most one row per level.
    """
    counts = (
        explode_elements(features, ["run_id", "level"], "links", "url")
        .groupBy("run_id", "level", "url")
        .agg(F.count("*").alias("appearances"))
    )
    upto = Window.partitionBy("run_id", "url").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("cumulative_appearances", F.sum("appearances").over(upto))


def crawl_level_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """In-link counts per run, level and target, with running totals over levels."""
    return level_appearances(run_crawl(spark, folder).features)


def host_coverage(attempts: DataFrame) -> DataFrame:
    """Per run, level and host: URLs attempted, fetched ok and failed.

    The host is the text between '://' and the next '/' (null without
    '://'), as for in-link counts per host; partial counts are taken before
    the shuffle, so one host holding most of a level costs one row per task.
    """
    return attempts.groupBy("run_id", "level", link_host("url").alias("host")).agg(
        F.count("*").alias("attempted"),
        F.count(F.when(F.col("ok"), 1)).alias("ok"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed"),
    )


def crawl_host_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which sites each crawl spends its fetches on, level by level."""
    return host_coverage(run_crawl(spark, folder).attempts)


def frontier_sizes(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("run_id", "level").agg(
        F.count("*").alias("attempted"),
        F.count(F.when(F.col("ok"), 1)).alias("ok"),
    )


def crawl_frontier_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """URLs attempted and succeeded per run and level."""
    return frontier_sizes(run_crawl(spark, folder).attempts)


def crawl_failures(spark: SparkSession, folder: str) -> DataFrame:
    """URLs each crawl tried but could not fetch, with level, status and error."""
    attempts = run_crawl(spark, folder).attempts
    return attempts.where(~F.col("ok")).select("run_id", "url", "level", "status", "error")


def invariants(features: DataFrame, appearances: DataFrame) -> DataFrame:
    """Per run with an ok page: page and link totals, and whether they agree."""
    pages = features.groupBy("run_id").agg(
        F.count("*").alias("pages"),
        F.countDistinct("url").alias("distinct_pages"),
        F.sum(F.col("links_count").cast("bigint")).alias("total_links_count"),
    )
    totals = appearances.groupBy("run_id").agg(F.sum("appearances").alias("total_appearances"))
    joined = pages.join(totals, "run_id", "left").withColumn(
        "total_appearances", F.coalesce("total_appearances", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "run_id",
        "pages",
        "distinct_pages",
        "total_links_count",
        "total_appearances",
        ((F.col("total_links_count") == F.col("total_appearances"))
         & (F.col("pages") == F.col("distinct_pages"))).alias("holds"),
    )


def crawl_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's pages and links checked against its appearances."""
    out = run_crawl(spark, folder)
    return invariants(out.features, out.appearances)
