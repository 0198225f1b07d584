"""Request-log operators: cleaning, keys, demand and storage hits.

Requests are deduplicated by ``request_id`` (repeated deliveries are exact
copies). A request's key is its URL with all trailing '/' stripped; a null
or empty URL has no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import has_key, request_key
from .links import ranked

LOOKUP_ENDPOINTS = ["features", "prediction"]


def deduplicated(requests: DataFrame, columns: list[str]) -> DataFrame:
    """One row per request_id, keeping ``columns``.

    Repeated deliveries of a request are identical rows, so a hash distinct
    over the kept columns removes them; filters on those columns (such as an
    endpoint list) are pushed below it to the scan.
    """
    return requests.select(*columns).distinct()


def normalize_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: endpoint, url, key, requested_at and valid."""
    once = deduplicated(requests, ["request_id", "endpoint", "url", "requested_at"])
    key = request_key("url")
    return once.select(
        "request_id",
        "endpoint",
        "url",
        key.alias("key"),
        "requested_at",
        ((F.col("endpoint") == "storage-count") | F.coalesce(has_key(key), F.lit(False))).alias("valid"),
    )


def requested_keys(requests: DataFrame, endpoints: list[str] | None = None) -> DataFrame:
    """request_id, endpoint and key of every distinct request with a non-empty key."""
    if endpoints is not None:
        requests = requests.where(F.col("endpoint").isin(endpoints))
    once = deduplicated(requests, ["request_id", "endpoint", "url"])
    return once.select("request_id", "endpoint", request_key("url").alias("key")).where(has_key("key"))


def key_demand(keys: DataFrame) -> DataFrame:
    """url (the key) and requests: distinct request_ids per key."""
    return keys.groupBy(F.col("key").alias("url")).agg(F.count("*").alias("requests"))


def hot_requested_urls(requests: DataFrame, n: int = 10) -> DataFrame:
    """The n keys with most requests across all endpoints, ties by key."""
    demand = key_demand(requested_keys(requests))
    top = demand.orderBy(F.col("requests").desc(), F.col("url").asc()).limit(n)
    return ranked(top, ["requests", "url"], [True, False]).select("rank", "url", "requests")


def url_row_counts(table: DataFrame) -> DataFrame:
    """url and the number of rows of a stored table carrying it."""
    return table.groupBy("url").agg(F.count("*").alias("rows"))


def lookup_urls(requests: DataFrame, features: DataFrame, appearances: DataFrame) -> DataFrame:
    """Per distinct key: whether and how often each stored table holds it."""
    keys = requested_keys(requests).select(F.col("key").alias("url")).distinct()
    f = url_row_counts(features).withColumnRenamed("rows", "feature_rows")
    a = url_row_counts(appearances).withColumnRenamed("rows", "appearance_rows")
    joined = keys.join(f, "url", "left").join(a, "url", "left")
    return joined.select(
        "url",
        F.col("feature_rows").isNotNull().alias("in_features"),
        F.col("appearance_rows").isNotNull().alias("in_appearances"),
        F.coalesce("feature_rows", F.lit(0)).alias("feature_rows"),
        F.coalesce("appearance_rows", F.lit(0)).alias("appearance_rows"),
    )


def lookup_misses(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Keys of features and prediction requests with no stored features row."""
    demand = key_demand(requested_keys(requests, LOOKUP_ENDPOINTS))
    return demand.join(features.select("url"), "url", "left_anti")


def with_outcome(keyed: DataFrame, features: DataFrame, answers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Adds ``outcome`` to rows carrying ``endpoint`` and ``key``.

    ``answers`` holds the URLs with a stored count (observed or predicted),
    ``outcomes`` the latest fetch of every URL with ``ok``. A stored answer is
    a features row for 'features', and a features row or a stored count for
    'prediction'. Outcome is 'missing' (no key), 'stored', 'fetched' (no
    stored answer, latest fetch ok) or 'failed'.
    """
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("url").alias("key")).distinct().withColumn(name, F.lit(True))

    joined = (
        keyed.join(flag(features, "has_features"), "key", "left")
        .join(flag(answers, "has_count"), "key", "left")
        .join(flag(outcomes.where("ok"), "fetch_ok"), "key", "left")
    )
    stored = F.coalesce("has_features", F.lit(False)) | (
        (F.col("endpoint") == "prediction") & F.coalesce("has_count", F.lit(False))
    )
    outcome = (
        F.when(~F.coalesce(has_key("key"), F.lit(False)), F.lit("missing"))
        .when(stored, F.lit("stored"))
        .when(F.coalesce("fetch_ok", F.lit(False)), F.lit("fetched"))
        .otherwise(F.lit("failed"))
    )
    return joined.withColumn("outcome", outcome).drop("has_features", "has_count", "fetch_ok")


def _lookup_requests(requests: DataFrame) -> DataFrame:
    lookups = requests.where(F.col("endpoint").isin(LOOKUP_ENDPOINTS))
    once = deduplicated(lookups, ["request_id", "endpoint", "url"])
    return once.withColumn("key", request_key("url"))


def rejected_requests(requests: DataFrame, features: DataFrame, answers: DataFrame,
                      outcomes: DataFrame) -> DataFrame:
    """request_id, endpoint, url and reason of every refused features or prediction request.

    Storage and fetches are looked up once per distinct key, however often it
    was requested; only refused keys meet the requests again.
    """
    once = _lookup_requests(requests)
    keyed = F.coalesce(has_key("key"), F.lit(False))
    demand = once.where(keyed).select("endpoint", "key").distinct()
    failed = with_outcome(demand, features, answers, outcomes).where("outcome = 'failed'").select("endpoint", "key")
    columns = ["request_id", "endpoint", "url"]
    missing = once.where(~keyed).select(*columns, F.lit("missing_url").alias("reason"))
    refused = once.where(keyed).join(failed, ["endpoint", "key"], "left_semi")
    return missing.unionByName(refused.select(*columns, F.lit("fetch_failed").alias("reason")))


def unanswered_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """request_id, endpoint, url and reason of the requests whose key has no row in ``answers``."""
    once = _lookup_requests(requests)
    keyed = F.coalesce(has_key("key"), F.lit(False))
    columns = ["request_id", "endpoint", "url"]
    missing = once.where(~keyed).select(*columns, F.lit("missing_url").alias("reason"))
    failed = once.where(keyed).join(answers.select(F.col("url").alias("key")), "key", "left_anti")
    return missing.unionByName(failed.select(*columns, F.lit("fetch_failed").alias("reason")))


def request_hit_rate(requests: DataFrame, features: DataFrame, answers: DataFrame,
                     outcomes: DataFrame) -> DataFrame:
    """Per endpoint: requests and how many were missing, stored, fetched, failed.

    Requests are counted per (endpoint, key) before the storage lookups, so
    the joins see one row per distinct key however often a URL was requested.
    """
    demand = _lookup_requests(requests).groupBy("endpoint", "key").agg(F.count("*").alias("n"))
    judged = with_outcome(demand, features, answers, outcomes)

    def n(outcome: str):
        return F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col("n"))), F.lit(0)).alias(outcome)

    return judged.groupBy("endpoint").agg(
        F.sum("n").alias("requests"), n("missing"), n("stored"), n("fetched"), n("failed")
    )
