"""Depth-bounded breadth-first crawls of many runs at once, over a snapshot.

Every run (``run_id``, comma-separated seed ``urls``, ``depth``) fetches
levels ``0..depth-1``; level 0 is its distinct normalised seeds, and level
k+1 is the distinct link targets of level k's ok pages that the run has not
visited yet. Every attempted URL, ok or failed, is visited, so no URL is
fetched twice in a run. A run stops early when a level is empty.

All runs advance together, one Spark job per level. Each level is written to
a state folder before the next is planned, which keeps every plan the size
of one level (the lineage never grows with depth) and makes the crawl
restartable: calling :func:`crawl` again with the same state folder skips
every level already committed and continues from the last one. Each distinct
URL is fetched, scanned and stored once, however many runs reached it and at
whatever level; the runs' own tables hold URLs without their pages.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import seed_items
from ..schemas import FEATURE_COLUMNS
from ..sources.files import Files
from ..sources.snapshot import fetch_urls, latest_outcomes
from .pages import features_from_scan, scan_pages

FRONTIER_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

LEVEL_SCHEMA = T.StructType([
    *FRONTIER_SCHEMA.fields,
    T.StructField("level", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("links", T.ArrayType(T.StringType())),
    ]
    + [T.StructField(c, T.IntegerType()) for c in FEATURE_COLUMNS]
)

CRAWL_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("links", T.ArrayType(T.StringType())),
    ]
    + [T.StructField(c, T.IntegerType()) for c in FEATURE_COLUMNS]
)

CRAWL_APPEARANCES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("appearances", T.LongType()),
])

ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("pages", T.ArrayType(T.StringType())),
])


def seed_urls(requests: DataFrame) -> DataFrame:
    """run_id, depth and url of every distinct normalised seed of every run."""
    return (
        requests.select("run_id", "depth", F.explode(seed_items("urls")).alias("url"))
        .distinct()
    )


def measure_urls(urls: DataFrame, fetch, link_rule: str = "project") -> DataFrame:
    """Fetch and measure distinct URLs: one row each, without links and measures where it failed.

    ``fetch`` maps a table of distinct URLs to ``url, status, html, error, ok``.
    """
    measured = features_from_scan(scan_pages(fetch(urls)), link_rule)
    return measured.select(
        "url", "ok", "status", "error",
        *[F.when(F.col("ok"), F.col(c)).alias(c) for c in ["html", "links", *FEATURE_COLUMNS]],
    )


def next_frontier(level_rows: DataFrame, pages: DataFrame, visited: DataFrame, next_level: int) -> DataFrame:
    """Distinct unvisited link targets of a level's ok pages, for runs deep enough."""
    targets = (
        level_rows.where(F.col("ok") & (F.col("depth") > next_level))
        .join(pages.select("url", "links"), "url")
        .select("run_id", "depth", F.explode("links").alias("url"))
        .distinct()
    )
    return targets.join(visited.select("run_id", "url"), ["run_id", "url"], "left_anti").select(
        *FRONTIER_SCHEMA.fieldNames()
    )


@dataclass
class CrawlOutput:
    """Tables a crawl wrote, as read back from storage."""

    features: DataFrame
    appearances: DataFrame
    attempts: DataFrame


def crawl(
    spark: SparkSession,
    requests: DataFrame,
    fetches: DataFrame | None,
    out_root: str,
    state_root: str,
    link_rule: str = "project",
    fetcher=None,
) -> CrawlOutput:
    """Crawl every request over a log of fetches; write and return the results.

    With ``fetcher`` (a function from a table of URLs to ``url, status, html,
    error, ok``, such as :func:`linkscope.sources.http.fetch_pages`) the crawl
    fetches live instead of reading the log; every level is written as soon
    as it is fetched, so no page is fetched again when later stages rerun.

    Every call adds an attempt to ``<out_root>/appearances`` and ``attempts``,
    in as many files as Spark has tasks, however many runs there are; for each run, readers take the newest attempt
    that holds it, so crawling a run again replaces its rows and leaves other
    runs alone. ``state_root`` holds the per-level state of each set of requests
    and the pages fetched, which the output refers to, so it must stay. Pass the
    same requests and folder again to resume a stopped crawl, and a new folder
    to fetch afresh.
    """
    files = Files(spark)
    marks = requests.agg(F.count("*"), F.bit_xor(F.xxhash64("run_id", "urls", "depth"))).first()
    state_root = f"{state_root}/requests-{marks[0]}-{(marks[1] or 0) & (1 << 64) - 1:016x}"
    if fetcher is None:
        outcomes = spark.read.parquet(
            files.write_once(f"{state_root}/outcomes", lambda path: latest_outcomes(fetches).write.parquet(path))
        )

        def fetcher(urls: DataFrame) -> DataFrame:
            return fetch_urls(urls, fetches, outcomes)

    runs_path = files.write_once(
        f"{state_root}/requests",
        lambda path: requests.select("run_id", "urls", "depth").write.parquet(path),
    )
    runs = spark.read.parquet(runs_path)
    max_depth = runs.agg(F.max("depth")).first()[0] or 0

    def read(schema: T.StructType, paths: list[str]) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    levels: list[str] = []
    pages: list[str] = []
    k = 0
    while k < max_depth:
        if k == 0:
            frontier = seed_urls(runs).where(F.col("depth") > 0)
        else:
            frontier = next_frontier(read(LEVEL_SCHEMA, levels[-1:]), read(PAGES_SCHEMA, pages), read(LEVEL_SCHEMA, levels), k)
        frontier_path = files.write_once(
            f"{state_root}/frontier/{k:05d}",
            lambda path: frontier.select(*FRONTIER_SCHEMA.fieldNames()).write.parquet(path),
        )
        frontier = spark.read.schema(FRONTIER_SCHEMA).parquet(frontier_path)
        if frontier.isEmpty():
            break
        urls = frontier.select("url").distinct().join(read(PAGES_SCHEMA, pages).select("url"), "url", "left_anti")
        pages.append(files.write_once(
            f"{state_root}/pages/{k:05d}", lambda path: measure_urls(urls, fetcher, link_rule).write.parquet(path)
        ))
        fetched = read(PAGES_SCHEMA, pages).select("url", "ok", "status", "error")
        level = frontier.join(fetched, "url").withColumn("level", F.lit(k))
        levels.append(files.write_once(
            f"{state_root}/levels/{k:05d}",
            lambda path: level.select(*LEVEL_SCHEMA.fieldNames()).write.parquet(path),
        ))
        k += 1

    attempts = read(LEVEL_SCHEMA, levels).select(*ATTEMPTS_SCHEMA.fieldNames())
    appearances = (
        attempts.where("ok")
        .join(read(PAGES_SCHEMA, pages).select("url", "links"), "url")
        .select("run_id", F.explode("links").alias("url"))
        .groupBy("run_id", "url")
        .agg(F.count("*").alias("appearances"))
    )

    earlier = [int(a.split("-")[0]) for a in _attempts(spark, out_root)]
    attempt = f"{max(earlier, default=0) + 1:06d}-{uuid.uuid4().hex[:12]}"
    for name, df in (("appearances", appearances), ("attempts", attempts)):
        df.write.parquet(f"{out_root}/{name}/attempt={attempt}")
    # An attempt counts once its list of runs, and of the folders with their pages, is there.
    listed = runs.select("run_id").distinct().withColumn("pages", F.array(*map(F.lit, pages)).cast("array<string>"))
    listed.write.parquet(f"{out_root}/runs/attempt={attempt}")
    return read_output(spark, out_root)


def _attempts(spark: SparkSession, out_root: str) -> list[str]:
    """The committed attempts under ``out_root``, oldest first."""
    files = Files(spark)
    found = files.children(f"{out_root}/runs")
    return [name.partition("=")[2] for name in found if files.committed(f"{out_root}/runs/{name}")]


def read_output(spark: SparkSession, out_root: str) -> CrawlOutput:
    """The newest rows of every run crawled to ``out_root`` (empty where none)."""
    attempts = _attempts(spark, out_root)

    def table(name: str, schema: T.StructType) -> DataFrame:
        paths = [f"{out_root}/{name}/attempt={a}" for a in attempts]
        marked = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])
        return spark.read.schema(marked).option("basePath", f"{out_root}/{name}").parquet(*paths)

    if not attempts:
        schemas = (CRAWL_FEATURES_SCHEMA, CRAWL_APPEARANCES_SCHEMA, ATTEMPTS_SCHEMA)
        return CrawlOutput(*(spark.createDataFrame([], schema) for schema in schemas))
    runs = table("runs", RUNS_SCHEMA)

    def read(name: str, schema: T.StructType) -> DataFrame:
        rows = table(name, schema)
        if len(attempts) > 1:
            rows = rows.join(runs.groupBy("run_id").agg(F.max("attempt").alias("attempt")), ["run_id", "attempt"])
        return rows

    tried = read("attempts", ATTEMPTS_SCHEMA)
    features = [spark.createDataFrame([], CRAWL_FEATURES_SCHEMA)]
    # One row per attempt that fetched anything.
    for kept in runs.where(F.size("pages") > 0).select("attempt", "pages").distinct().collect():
        pages = spark.read.schema(PAGES_SCHEMA).parquet(*kept.pages).drop("ok", "status", "error")
        reached = tried.where(F.col("ok") & (F.col("attempt") == kept.attempt)).select("run_id", "url", "level")
        features.append(reached.join(pages, "url").select(*CRAWL_FEATURES_SCHEMA.fieldNames()))
    return CrawlOutput(
        reduce(DataFrame.unionByName, features[1:] or features),
        read("appearances", CRAWL_APPEARANCES_SCHEMA).select(*CRAWL_APPEARANCES_SCHEMA.fieldNames()),
        tried.select(*ATTEMPTS_SCHEMA.fieldNames()),
    )
