"""Jobs over the lookup request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import requests as R
from ..sources import snapshot as S
from ..sources.tables import lookup_requests, stored_appearances, stored_features, web_fetches

# Requests deduplicated by request_id, with their lookup key.
REQUESTS_SQL = """
SELECT request_id, endpoint, url, requested_at,
       CASE WHEN url IS NULL OR url = '' THEN NULL ELSE rtrim(url, '/') END AS key
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY requested_at) AS rn
      FROM lookup_requests) t
WHERE rn = 1
"""

NORMALIZE_REQUESTS_SQL = f"""
SELECT request_id, endpoint, url, key, requested_at,
       endpoint = 'storage-count' OR coalesce(key <> '', false) AS valid
FROM ({REQUESTS_SQL}) r
"""


def normalize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request: its key and whether it can be answered at all."""
    return R.normalize_requests(lookup_requests(spark, folder))


HOT_REQUESTED_URLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, url) AS INTEGER) AS rank, url, requests
FROM (SELECT key AS url, count(*) AS requests FROM ({REQUESTS_SQL}) r
      WHERE key <> '' GROUP BY key ORDER BY requests DESC, url LIMIT 10) t
"""


def hot_requested_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most requested keys across all endpoints."""
    return R.hot_requested_urls(lookup_requests(spark, folder), 10)


LOOKUP_URLS_SQL = f"""
WITH k AS (SELECT DISTINCT key AS url FROM ({REQUESTS_SQL}) r WHERE key <> ''),
f AS (SELECT url, count(*) AS n FROM stored_features GROUP BY url),
a AS (SELECT url, count(*) AS n FROM stored_appearances GROUP BY url)
SELECT k.url, f.n IS NOT NULL AS in_features, a.n IS NOT NULL AS in_appearances,
       coalesce(f.n, 0) AS feature_rows, coalesce(a.n, 0) AS appearance_rows
FROM k LEFT JOIN f ON f.url = k.url LEFT JOIN a ON a.url = k.url
"""


def lookup_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which requested keys each stored table can answer directly."""
    return R.lookup_urls(
        lookup_requests(spark, folder), stored_features(spark, folder), stored_appearances(spark, folder)
    )


LOOKUP_MISSES_TO_FETCH_SQL = f"""
SELECT key AS url, count(*) AS requests FROM ({REQUESTS_SQL}) r
WHERE endpoint IN ('features', 'prediction') AND key <> ''
  AND key NOT IN (SELECT url FROM stored_features)
GROUP BY key
"""


def lookup_misses_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requested keys storage cannot answer, with their demand."""
    return R.lookup_misses(lookup_requests(spark, folder), stored_features(spark, folder))


_CLASSIFIED_SQL = f"""
WITH lf AS (SELECT url, status, html, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
            FROM web_fetches),
ok AS (SELECT url FROM lf WHERE rn = 1 AND status = 200 AND html IS NOT NULL),
r AS (SELECT * FROM ({REQUESTS_SQL}) r WHERE endpoint IN ('features', 'prediction'))
SELECT r.request_id, r.endpoint, r.url,
       CASE WHEN key IS NULL OR key = '' THEN 'missing'
            WHEN key IN (SELECT url FROM stored_features)
              OR (endpoint = 'prediction' AND key IN (SELECT url FROM stored_appearances)) THEN 'stored'
            WHEN key IN (SELECT url FROM ok) THEN 'fetched'
            ELSE 'failed' END AS outcome
FROM r
"""

REJECTED_REQUESTS_SQL = f"""
SELECT request_id, endpoint, url,
       CASE outcome WHEN 'missing' THEN 'missing_url' ELSE 'fetch_failed' END AS reason
FROM ({_CLASSIFIED_SQL}) c WHERE outcome IN ('missing', 'failed')
"""

REQUEST_HIT_RATE_SQL = f"""
SELECT endpoint, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'missing') AS missing,
       count(*) FILTER (WHERE outcome = 'stored') AS stored,
       count(*) FILTER (WHERE outcome = 'fetched') AS fetched,
       count(*) FILTER (WHERE outcome = 'failed') AS failed
FROM ({_CLASSIFIED_SQL}) c GROUP BY endpoint
"""


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup requests refused, with the reason, instead of failing the batch."""
    return R.rejected_requests(
        lookup_requests(spark, folder),
        stored_features(spark, folder),
        stored_appearances(spark, folder),
        S.latest_outcomes(web_fetches(spark, folder)),
    )


def request_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint: requests answered by storage, by a fetch, or failed."""
    return R.request_hit_rate(
        lookup_requests(spark, folder),
        stored_features(spark, folder),
        stored_appearances(spark, folder),
        S.latest_outcomes(web_fetches(spark, folder)),
    )
