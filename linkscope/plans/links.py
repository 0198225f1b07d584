"""Jobs over the link lists of the snapshot's ok pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import links as L
from ..operators.pages import page_links as links_of_pages
from ..sources import snapshot as S
from ..sources.tables import web_fetches


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return S.ok_pages(web_fetches(spark, folder))


def _page_links(spark: SparkSession, folder: str, link_rule: str = "project") -> DataFrame:
    return links_of_pages(_pages(spark, folder), link_rule)


def _appearances(spark: SparkSession, folder: str) -> DataFrame:
    return L.link_appearances(_page_links(spark, folder))


def extract_hrefs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw href of every anchor of every ok page, with its document ordinal."""
    return L.anchor_hrefs(_pages(spark, folder))


def resolve_references(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute URL of every anchor of every ok page by the web's own standard, base elements included."""
    return L.resolved_references(_pages(spark, folder))


def strip_query_fragment(spark: SparkSession, folder: str) -> DataFrame:
    """Present hrefs cut at their first '?' or '#'."""
    return L.cut_hrefs(L.anchor_hrefs(_pages(spark, folder)))


def valid_links(spark: SparkSession, folder: str) -> DataFrame:
    """Cut hrefs starting with 'http' or '/'."""
    return L.valid_cut_links(L.cut_hrefs(L.anchor_hrefs(_pages(spark, folder))))


def dedupe_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid values per page, before normalisation, with occurrences."""
    valid = L.valid_cut_links(L.cut_hrefs(L.anchor_hrefs(_pages(spark, folder))))
    return L.distinct_page_links(valid)


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid value of a page and the link it resolves to."""
    valid = L.valid_cut_links(L.cut_hrefs(L.anchor_hrefs(_pages(spark, folder))))
    return L.resolved_page_links(L.distinct_page_links(valid))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted link list of every ok page under the project's link rules."""
    return _page_links(spark, folder)


def page_links_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted link list of every ok page under the standard link rules."""
    return _page_links(spark, folder, "standard")


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One (src, dst) row per link element of every ok page."""
    return L.link_edges(_page_links(spark, folder))


def link_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """In-link count of every link target of the snapshot's ok pages."""
    return _appearances(spark, folder)


def link_appearances_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Pages linking to each target under the standard rules (once per page)."""
    return L.link_appearances(_page_links(spark, folder, "standard"))


def distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct link targets, flagged when the exact string was ever fetched."""
    fetches = web_fetches(spark, folder)
    return L.distinct_targets(links_of_pages(S.ok_pages(fetches)), fetches.select("url"))


def top_linked_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most linked-to URLs, ties by url."""
    return L.top_linked(_appearances(spark, folder), 10)


def appearance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many targets have each in-link count."""
    return L.appearance_histogram(_appearances(spark, folder))


def host_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """In-links and distinct targets per target host."""
    return L.host_appearances(_appearances(spark, folder))


def self_links(spark: SparkSession, folder: str) -> DataFrame:
    """Ok pages linking to themselves, with how often."""
    return L.self_links(_page_links(spark, folder))


def duplicate_link_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ok pages whose link list names a target more than once."""
    return L.duplicate_link_pages(_page_links(spark, folder))


def dangling_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets never fetched at all, with their in-link counts."""
    fetches = web_fetches(spark, folder)
    appearances = L.link_appearances(links_of_pages(S.ok_pages(fetches)))
    return appearances.join(fetches.select("url").distinct(), "url", "left_anti")


def failed_linked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Linked-to URLs whose latest fetch failed: status, error, in-links."""
    fetches = web_fetches(spark, folder)
    appearances = L.link_appearances(links_of_pages(S.ok_pages(fetches)))
    failed = S.latest_outcomes(fetches).where(~F.col("ok")).select("url", "status", "error")
    return appearances.join(failed, "url").select("url", "status", "error", "appearances")


def host_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Site-level link graph: links and linking pages per (source host, target host)."""
    return L.host_link_graph(_page_links(spark, folder))


def page_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Links added and removed between each URL's previous and latest ok fetch.

    One row per (url, link, change) with change 'added' or 'removed'; a link
    whose multiplicity changed appears with the difference as ``times``.
    """
    from ..functions.links import project_links
    from ..functions.markup import scan_markup

    pairs = S.latest_two_ok_fetches(web_fetches(spark, folder))
    both = pairs.select(
        "url",
        project_links(F.col("url"), scan_markup("latest_html").getField("hrefs")).alias("new"),
        project_links(F.col("url"), scan_markup("previous_html").getField("hrefs")).alias("old"),
    )
    # One pass over each pair: +1 for every element of the new list, -1 for
    # every element of the old one.
    signed = F.concat(
        F.transform("new", lambda x: F.struct(x.alias("link"), F.lit(1).alias("d"))),
        F.transform("old", lambda x: F.struct(x.alias("link"), F.lit(-1).alias("d"))),
    )
    counted = L.explode_elements(both, ["url"], signed, "e").select("url", "e.link", "e.d")
    net = counted.groupBy("url", "link").agg(F.sum("d").alias("net")).where(F.col("net") != 0)
    return net.select(
        "url",
        "link",
        F.when(F.col("net") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs("net").cast("bigint").alias("times"),
    )
