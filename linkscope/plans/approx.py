"""Cheap, bounded-memory estimates over the snapshot's link lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sketches as K
from ..operators.links import link_appearances
from ..operators.pages import page_links
from ..sources import snapshot as S
from ..sources.tables import web_fetches


def _page_links(spark: SparkSession, folder: str) -> DataFrame:
    return page_links(S.ok_pages(web_fetches(spark, folder)))


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct link targets, next to the exact link count."""
    return K.approx_distinct_targets(_page_links(spark, folder))


def approx_appearance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of in-link counts per target."""
    return K.approx_quantiles(link_appearances(_page_links(spark, folder)))


def approx_top_linked(spark: SparkSession, folder: str) -> DataFrame:
    """The most linked-to targets, estimated in one bounded-memory pass."""
    return K.approx_top_linked(_page_links(spark, folder), 10)


def host_target_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many link targets each pair of the hundred largest sites has in common, estimated."""
    return K.host_target_overlap(_page_links(spark, folder))
