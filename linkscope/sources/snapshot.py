"""The fetch snapshot: the latest fetch of every URL.

A URL's latest fetch is its row with the greatest ``fetched_at``, then the
greatest ``fetch_id``; copies of one delivery share a ``fetch_id`` and are
identical, so they collapse. The URL is ok when that row has status 200 and a
non-null body (an empty body counts).

The newest fetch_id of every URL is found without touching the markup; partial
aggregation sends at most one row per URL and input partition, however often a
URL was polled. Bodies are then looked up by fetch_id, so the fetches of one
URL spread over all tasks and only the wanted bodies are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

NO_SNAPSHOT_ROW = "no snapshot row"


def is_ok(status: str = "status", html: str = "html"):
    return (F.col(status) == 200) & F.col(html).isNotNull()


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """One row per distinct url: its latest fetch and ``ok``."""
    newest = fetches.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("newest"))
    columns = ["fetch_id", "url", "fetched_at", "status", "html", "error"]
    found = with_fetch_id(fetches.select(*columns), newest.select("newest.fetch_id"))
    return found.withColumn("ok", F.coalesce(is_ok(), F.lit(False)))


def with_fetch_id(fetches: DataFrame, ids: DataFrame) -> DataFrame:
    """The fetches whose fetch_id is in ``ids``, repeated deliveries removed."""
    return fetches.join(ids.select("fetch_id"), "fetch_id", "left_semi").dropDuplicates(["fetch_id"])


def latest_outcomes(fetches: DataFrame) -> DataFrame:
    """Latest fetch of every URL without the body: url, fetch_id, status, error, has_body, ok.

    Carries only whether a body exists, so jobs that need outcomes but not
    markup never shuffle HTML.
    """
    slim = fetches.select(
        "url", "fetch_id", "fetched_at", "status", "error",
        F.col("html").isNotNull().alias("has_body"),
    )
    latest = slim.groupBy("url").agg(
        F.max_by(
            F.struct("fetch_id", "status", "error", "has_body"), F.struct("fetched_at", "fetch_id")
        ).alias("latest")
    )
    return latest.select(
        "url",
        F.col("latest.fetch_id").alias("fetch_id"),
        F.col("latest.status").alias("status"),
        F.col("latest.error").alias("error"),
        F.col("latest.has_body").alias("has_body"),
        F.coalesce((F.col("latest.status") == 200) & F.col("latest.has_body"), F.lit(False)).alias("ok"),
    )


def ok_pages(fetches: DataFrame) -> DataFrame:
    """url and html of every URL whose latest fetch is ok."""
    return pages_of(latest_outcomes(fetches), fetches)


def pages_of(outcomes: DataFrame, fetches: DataFrame) -> DataFrame:
    """url and html of the ok rows of ``outcomes``, latest fetches without their bodies."""
    bodies = fetches.where(is_ok()).select("fetch_id", "url", "html")
    return with_fetch_id(bodies, outcomes.where("ok")).select("url", "html")


def fetch_urls(urls: DataFrame, fetches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """url, status, html, error and ok of each distinct URL's latest fetch.

    A URL that was never fetched fails with null status and the error
    'no snapshot row'. ``outcomes`` are the latest outcomes of ``fetches``.
    """
    found = urls.join(outcomes, "url", "left")
    bodies = fetches.where(is_ok()).select("fetch_id", "url", "status", "html", "error")
    pages = with_fetch_id(bodies, found.where("ok"))
    failed = found.where(~F.coalesce("ok", F.lit(False))).select(
        "url", "status", F.lit(None).cast("string").alias("html"),
        F.when(F.col("ok").isNull(), NO_SNAPSHOT_ROW).otherwise(F.col("error")).alias("error"),
        F.lit(False).alias("ok"),
    )
    return pages.select("url", "status", "html", "error", F.lit(True).alias("ok")).unionByName(failed)


#: Replies that ask for another attempt, as with a Retry-After header.
RETRY_STATUSES = [413, 429, 503]


def replay_retries(fetches: DataFrame, retries: int = 3) -> DataFrame:
    """url, attempts, status, html, error and ok had every URL been fetched with retries.

    A URL's fetches, oldest first, stand for the replies to its attempts; the
    last one repeats. Another attempt follows no response or a status that asks
    for one; URLs other than http and https get a single attempt.
    """
    most = retries + 1
    slim = fetches.select("url", "fetched_at", "fetch_id", "status").distinct()
    place = F.row_number().over(Window.partitionBy("url").orderBy("fetched_at", "fetch_id"))
    first = slim.withColumn("place", place).where(F.col("place") <= most)
    final = F.col("status").isNotNull() & ~F.col("status").isin(RETRY_STATUSES)
    replies = first.groupBy("url").agg(
        F.min(F.when(final, F.col("place"))).alias("answered"),
        F.map_from_entries(F.collect_list(F.struct("place", "fetch_id"))).alias("ids"),
    )
    web = F.lower(F.ltrim("url")).rlike("^https?://")
    tried = replies.withColumn("attempts", F.when(web, F.coalesce("answered", F.lit(most))).otherwise(1))
    last = tried.select("attempts", F.col("ids")[F.least("attempts", F.size("ids"))].alias("fetch_id"))
    ok = F.coalesce(is_ok(), F.lit(False))
    bodies = fetches.select("fetch_id", "url", "status", F.when(ok, F.col("html")).alias("html"), "error", ok.alias("ok"))
    return bodies.join(last, "fetch_id").dropDuplicates(["fetch_id"]).select("url", "attempts", "status", "html", "error", "ok")


def fetch_status_counts(fetches: DataFrame) -> DataFrame:
    """Per status of latest fetches (null its own group): urls and with_body."""
    outcomes = latest_outcomes(fetches)
    return outcomes.groupBy("status").agg(
        F.count("*").alias("urls"),
        F.count(F.when(F.col("has_body"), 1)).alias("with_body"),
    )


QUARANTINE_REASONS = ["repeated_delivery", "bad_url", "no_response", "empty_body"]


def quarantine_fetches(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw fetch log into usable rows and quarantined rows.

    Every copy after the first of a ``fetch_id`` is a repeated delivery; the
    first copy gets the first of 'bad_url' (url starts with neither
    'http://' nor 'https://'), 'no_response' (null status) and 'empty_body'
    (status 200 with null body) that applies. Returns ``(passed, quarantined)``:
    passed rows keep every column unchanged; quarantined rows are
    ``(fetch_id, url, reason)``, one per (fetch_id, reason).
    """
    u = F.col("url")
    first_reason = (
        F.when(~(u.startswith("http://") | u.startswith("https://")), F.lit("bad_url"))
        .when(F.col("status").isNull(), F.lit("no_response"))
        .when((F.col("status") == 200) & F.col("html").isNull(), F.lit("empty_body"))
    )
    # Copies of a fetch_id are identical, so the first copy is any one of them.
    # Counting per fetch_id is a partial-then-final aggregate on a bigint key.
    copies = (
        fetches.select("fetch_id", "url", first_reason.alias("reason"))
        .groupBy("fetch_id", "url", "reason")
        .agg(F.count("*").alias("copies"))
    )
    repeated = copies.where(F.col("copies") > 1).select(
        "fetch_id", "url", F.lit("repeated_delivery").alias("reason")
    )
    flagged = copies.where(F.col("reason").isNotNull()).select("fetch_id", "url", "reason")
    quarantined = repeated.unionByName(flagged)
    passed = (
        fetches.withColumn("reason", first_reason)
        .where(F.col("reason").isNull())
        .drop("reason")
        .dropDuplicates(["fetch_id"])
    )
    return passed, quarantined


def _two_newest_per_batch(batches):
    """The two newest distinct fetches of each url in every Arrow batch.

    A map-side reduction: the two newest fetches of a url overall are among
    the two newest of the batches holding them, so a url fetched constantly
    sends at most two rows per batch into the url-keyed join that follows.
    """
    for pdf in batches:
        distinct = pdf.drop_duplicates(["url", "fetch_id"])
        yield distinct.sort_values(["fetched_at", "fetch_id"]).groupby("url", sort=False).tail(2)


def latest_two_ok_fetches(fetches: DataFrame) -> DataFrame:
    """url, html of its latest ok fetch and html of the ok fetch before it.

    Only URLs with at least two distinct ok fetches appear. Both fetch keys
    are found with slim aggregates (no markup moves) after a map-side cut to
    the two newest fetches per url and batch, and only the two wanted
    bodies of each URL are then joined in by fetch_id, so a URL fetched
    constantly is never gathered into one task and no other body moves twice.
    """
    slim = fetches.where(is_ok()).select("url", "fetch_id", F.unix_micros("fetched_at").alias("fetched_at"))
    key = F.struct("fetched_at", "fetch_id")
    newest = slim.groupBy("url").agg(F.max(key).alias("k1"))
    older = (
        slim.mapInPandas(_two_newest_per_batch, slim.schema)
        .join(newest, "url")
        .where(key < F.col("k1"))
        .groupBy("url")
        .agg(F.max(key).alias("k0"))
    )
    pairs = newest.join(older, "url")
    wanted = pairs.select(
        "url",
        F.explode(F.array(
            F.struct(F.col("k1.fetch_id").alias("fetch_id"), F.lit(True).alias("is_latest")),
            F.struct(F.col("k0.fetch_id").alias("fetch_id"), F.lit(False).alias("is_latest")),
        )).alias("w"),
    ).select("url", "w.fetch_id", "w.is_latest")
    # One join moves each wanted body once; copies of a delivery are identical,
    # so any copy serves. Every url then has at most a few rows to regroup.
    bodies = fetches.where(is_ok()).select("fetch_id", "html")
    found = wanted.join(bodies, "fetch_id")
    return found.groupBy("url").agg(
        F.max_by("html", F.when(F.col("is_latest"), F.col("fetch_id"))).alias("latest_html"),
        F.max_by("html", F.when(~F.col("is_latest"), F.col("fetch_id"))).alias("previous_html"),
    )
