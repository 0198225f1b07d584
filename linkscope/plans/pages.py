"""Jobs over the fetch snapshot: latest fetches, page measures and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import measures as M
from ..operators import pages as P
from ..operators.requests import requested_keys
from ..schemas import FEATURE_COLUMNS, FEATURES
from ..session import scratch_dir
from ..sources import snapshot as S
from ..sources.tables import lookup_requests, web_fetches


def _ok_pages(spark: SparkSession, folder: str) -> DataFrame:
    return S.ok_pages(web_fetches(spark, folder))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return P.page_features(_ok_pages(spark, folder))


LATEST_FETCH_SQL = """
SELECT url, fetch_id, fetched_at, status, html, error,
       coalesce(status = 200 AND html IS NOT NULL, false) AS ok
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM web_fetches) t
WHERE rn = 1
"""


def latest_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """The latest fetch of every URL, repeated deliveries removed."""
    return S.latest_fetches(web_fetches(spark, folder)).select(
        "url", "fetch_id", "fetched_at", "status", "html", "error", "ok"
    )


OK_PAGES_SQL = f"SELECT url, html FROM ({LATEST_FETCH_SQL}) l WHERE ok"


def ok_pages(spark: SparkSession, folder: str) -> DataFrame:
    """url and html of every URL whose latest fetch succeeded."""
    return _ok_pages(spark, folder)


FETCH_WITH_RETRIES_SQL = r"""
WITH replies AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS n,
         status IS NOT NULL AND status NOT IN (413, 429, 503) AS final
  FROM (SELECT DISTINCT * FROM web_fetches)),
tried AS (
  SELECT url, count(*) AS replies,
         CASE WHEN regexp_matches(lower(ltrim(url)), '^https?://')
              THEN coalesce(min(n) FILTER (WHERE final AND n <= 4), 4) ELSE 1 END AS attempts
  FROM replies GROUP BY url)
SELECT t.url, t.attempts, r.status, CASE WHEN r.status = 200 THEN r.html END AS html, r.error,
       coalesce(r.status = 200 AND r.html IS NOT NULL, false) AS ok
FROM tried t JOIN replies r ON r.url = t.url AND r.n = least(t.attempts, t.replies)
"""


def fetch_with_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and outcome of every URL under the retry rules, the fetch log standing for the replies."""
    return S.replay_retries(web_fetches(spark, folder))


FETCH_STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS urls, count(html) AS with_body
FROM ({LATEST_FETCH_SQL}) l GROUP BY status
"""


def fetch_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """URLs per HTTP status of their latest fetch, and how many had a body."""
    return S.fetch_status_counts(web_fetches(spark, folder))


FETCH_QUARANTINE_SQL = """
WITH copies AS (
  SELECT fetch_id, count(*) AS copies, any_value(url) AS url,
         any_value(CASE WHEN NOT (url LIKE 'http://%' OR url LIKE 'https://%') THEN 'bad_url'
                        WHEN status IS NULL THEN 'no_response'
                        WHEN status = 200 AND html IS NULL THEN 'empty_body' END) AS reason
  FROM web_fetches GROUP BY fetch_id)
SELECT fetch_id, url, 'repeated_delivery' AS reason FROM copies WHERE copies > 1
UNION ALL
SELECT fetch_id, url, reason FROM copies WHERE reason IS NOT NULL
"""


def fetch_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch-log rows set aside with a reason; the passed rows go on unchanged.

    Writes the quarantined rows and the passed rows as two separate tables
    and returns the quarantined table as read back.
    """
    passed, quarantined = S.quarantine_fetches(web_fetches(spark, folder))
    out = scratch_dir(spark, "fetch-quarantine")
    quarantined.write.parquet(f"{out}/quarantined")
    passed.write.parquet(f"{out}/passed")
    return spark.read.parquet(f"{out}/quarantined")


def page_features(spark: SparkSession, folder: str) -> DataFrame:
    """The features row of every ok page, written as a table and read back."""
    out = scratch_dir(spark, "page-features")
    _features(spark, folder).write.parquet(out)
    return spark.read.schema(FEATURES).parquet(out)


CHARACTERS_COUNT_SQL = f"SELECT url, CAST(length(html) AS INTEGER) AS characters_count FROM ({OK_PAGES_SQL}) p"


def characters_count(spark: SparkSession, folder: str) -> DataFrame:
    """Code points of each ok page's raw markup."""
    return _ok_pages(spark, folder).select("url", M.characters_count("html").alias("characters_count"))


URL_LENGTH_SQL = f"SELECT url, CAST(length(url) AS INTEGER) AS url_length FROM ({OK_PAGES_SQL}) p"


def url_length(spark: SparkSession, folder: str) -> DataFrame:
    """Code points of each ok page's URL."""
    latest = S.latest_outcomes(web_fetches(spark, folder))
    return latest.where("ok").select("url", M.url_length("url").alias("url_length"))


WORDS_COUNT_SQL = f"""
SELECT url, CAST(length(html) - length(replace(html, ' ', '')) + 1 AS INTEGER) AS words_count
FROM ({OK_PAGES_SQL}) p
"""


def words_count(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of each ok page's markup split at U+0020 (spaces plus one)."""
    return _ok_pages(spark, folder).select("url", M.words_count("html").alias("words_count"))


def images_count(spark: SparkSession, folder: str) -> DataFrame:
    """<img> elements of each ok page, outside comments, scripts and styles."""
    scanned = P.scan_pages(_ok_pages(spark, folder))
    return scanned.select("url", F.coalesce("scan.images", F.lit(0)).alias("images_count"))


def links_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each ok page's out-degree: elements of its link list, repeats included."""
    return P.page_links(_ok_pages(spark, folder)).select(
        "url", F.size("links").alias("links_count")
    )


def feature_array(spark: SparkSession, folder: str) -> DataFrame:
    """The five model inputs of every ok page as one ordered int array."""
    return P.feature_array(_features(spark, folder))


def feature_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ok page count and the 64-bit sums of the five measures."""
    return P.feature_totals(_features(spark, folder))


def results_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each ok page's features answer as compact JSON, written as JSON lines."""
    docs = P.results_json(_features(spark, folder))
    out = scratch_dir(spark, "results-json")
    docs.select(F.col("json").alias("value")).write.text(out)
    written = spark.read.text(out)
    parsed = F.from_json("value", "url string")
    return written.select(parsed.getField("url").alias("url"), F.col("value").alias("json"))


def features_for_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of the URLs requested at the features endpoint, from the snapshot."""
    keys = requested_keys(lookup_requests(spark, folder), ["features"])
    fetches = web_fetches(spark, folder)
    wanted = S.latest_outcomes(fetches).join(keys.select(F.col("key").alias("url")), "url", "left_semi")
    return P.page_features(S.pages_of(wanted, fetches)).select("url", *FEATURE_COLUMNS)
