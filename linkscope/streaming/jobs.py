"""Streaming jobs over a table folder, run until the tables are consumed.

Each job reads its table as a file stream (new files are picked up as they
land), runs with an ``availableNow`` trigger, and returns the final result
read from the job's sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root, scratch_dir
from ..sources.tables import stored_features, stream_table, web_fetches
from . import crawl_requests, link_appearances, lookup_features, request_counts
from .common import run_to_end


def streaming_link_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """In-link counts maintained from the fetch stream, latest fetch per page."""
    out = scratch_dir(spark, "stream-link-appearances")
    run_to_end(link_appearances.start(stream_table(spark, folder, "web_fetches"), out))
    return link_appearances.current_counts(spark, out)


def streaming_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per key per UTC hour from the request stream."""
    out = scratch_dir(spark, "stream-request-counts")
    run_to_end(request_counts.start(stream_table(spark, folder, "lookup_requests"), out))
    return request_counts.current_counts(spark, out)


def streaming_lookup_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features requests answered from the request stream, misses fetched once."""
    checkpoint_root(spark)
    out = scratch_dir(spark, "stream-lookup-features")
    query = lookup_features.start(
        stream_table(spark, folder, "lookup_requests"), stored_features(spark, folder), web_fetches(spark, folder), out
    )
    run_to_end(query)
    return lookup_features.answers(spark, out)


def streaming_crawl_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl requests run from the request stream; the in-link counts per run."""
    checkpoint_root(spark)
    out = scratch_dir(spark, "stream-crawl-requests")
    run_to_end(crawl_requests.start(stream_table(spark, folder, "crawl_requests"), web_fetches(spark, folder), out))
    return crawl_requests.results(spark, out).appearances
