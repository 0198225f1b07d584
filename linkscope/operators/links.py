"""Link tables: every stage of link extraction, edges and in-link counts.

The stage tables (hrefs, cut values, valid values, per-page distinct values,
resolved values) expose the project's link rules one step at a time; the
edge table and the in-link counts build on the finished link lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.links import cut_query_fragment, is_valid_link, link_host, resolve_link
from ..functions.references import link_parts, resolve, url_parts
from .pages import scan_pages


def anchor_hrefs(pages: DataFrame) -> DataFrame:
    """url, ordinal (1-based document order) and raw href of every anchor."""
    scanned = scan_pages(pages.select("url", "html"))
    return scanned.select(
        "url", F.posexplode("scan.hrefs").alias("pos", "href")
    ).select("url", (F.col("pos") + 1).cast("int").alias("ordinal"), "href")


def resolved_references(pages: DataFrame) -> DataFrame:
    """url, ordinal and absolute target of every anchor with an href, as browsers resolve it.

    The page's first ``<base href>`` counts, itself resolved against the page.
    The target is null where neither the href nor the base has a scheme.
    """
    # Each step names its result, so that Spark splits every URL only once.
    scanned = scan_pages(pages.select("url", "html")).select(
        "url", "scan", url_parts(F.col("url")).alias("page"), link_parts(F.coalesce("scan.base", F.lit(""))).alias("own")
    )
    above = F.when(F.col("scan.base").isNull(), F.col("url")).otherwise(F.coalesce(resolve(F.col("page"), F.col("own")), F.lit("")))
    based = scanned.select("url", "scan", above.alias("above")).select("url", "scan", url_parts(F.col("above")).alias("base"))
    anchors = based.select("url", "base", F.posexplode("scan.hrefs").alias("pos", "href")).where("href IS NOT NULL")
    split = anchors.select("url", (F.col("pos") + 1).cast("int").alias("ordinal"), "base", link_parts(F.col("href")).alias("link"))
    return split.select("url", "ordinal", resolve(F.col("base"), F.col("link")).alias("target"))


def cut_hrefs(hrefs: DataFrame) -> DataFrame:
    """Present hrefs cut at their first '?' or '#': url, ordinal, cut."""
    h = F.col("href")
    return hrefs.where(h.isNotNull() & (h != "")).select(
        "url", "ordinal", cut_query_fragment(h).alias("cut")
    )


def valid_cut_links(cuts: DataFrame) -> DataFrame:
    """Cut values that count as links: starting with 'http' or '/'."""
    return cuts.where(is_valid_link(F.col("cut")))


def distinct_page_links(valid: DataFrame) -> DataFrame:
    """url, cut and how many valid links of the page have exactly that cut."""
    return valid.groupBy("url", "cut").agg(F.count("*").alias("occurrences"))


def resolved_page_links(distinct: DataFrame) -> DataFrame:
    """url, cut and the resolved link of every distinct valid value."""
    return distinct.select("url", "cut", resolve_link(F.col("url"), F.col("cut")).alias("link"))


def explode_elements(df: DataFrame, keep: list, array, alias: str) -> DataFrame:
    """The ``keep`` columns and one row per element of ``array``, as ``explode``.

    Built on ``posexplode_outer`` and a filter on the position, which keeps
    repeats and null elements exactly as ``explode`` does. A plain
    ``explode`` makes Catalyst infer an "array not empty" filter and push it
    below the projection that computes the array, so link rules computed on
    the fly would be evaluated twice per page.
    """
    pos = f"{alias}_pos"
    return (
        df.select(*keep, F.posexplode_outer(array).alias(pos, alias))
        .where(F.col(pos).isNotNull())
        .drop(pos)
    )


def link_edges(page_links: DataFrame) -> DataFrame:
    """src (page url) and dst (link element): one row per element, repeats kept."""
    return explode_elements(page_links, [F.col("url").alias("src")], "links", "dst")


def link_appearances(page_links: DataFrame) -> DataFrame:
    """url and appearances: how many link elements across all pages equal it.

    Partial counts are taken before the shuffle, so a target linked from
    everywhere costs one row per input partition, not one per link.
    """
    return (
        link_edges(page_links)
        .groupBy(F.col("dst").alias("url"))
        .agg(F.count("*").alias("appearances"))
    )


def distinct_page_link_appearances(page_links: DataFrame) -> DataFrame:
    """url and the number of pages whose link list contains it."""
    once = page_links.select("url", F.array_distinct("links").alias("links"))
    return link_appearances(once)


def distinct_targets(page_links: DataFrame, fetched_urls: DataFrame) -> DataFrame:
    """Distinct link elements, with fetched = the string is a fetched url."""
    targets = link_edges(page_links).select(F.col("dst").alias("url")).distinct()
    known = fetched_urls.select("url").distinct().withColumn("fetched", F.lit(True))
    return targets.join(known, "url", "left").select(
        "url", F.coalesce("fetched", F.lit(False)).alias("fetched")
    )


def appearance_histogram(appearances: DataFrame) -> DataFrame:
    """appearances and targets: how many targets have exactly that count."""
    return appearances.groupBy("appearances").agg(F.count("*").alias("targets"))


def top_linked(appearances: DataFrame, n: int = 10) -> DataFrame:
    """The n targets with most appearances, ties by url; ranked 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one
    merge of at most n rows per partition.
    """
    top = appearances.orderBy(F.col("appearances").desc(), F.col("url").asc()).limit(n)
    return ranked(top, ["appearances", "url"], [True, False]).select("rank", "url", "appearances")


def ranked(top: DataFrame, order_cols: list[str], descending: list[bool]) -> DataFrame:
    """Adds a 1-based rank to an already limited (small) frame."""
    from pyspark.sql import Window

    order = [F.col(c).desc() if d else F.col(c).asc() for c, d in zip(order_cols, descending)]
    # The frame holds at most n rows after limit(), so one window partition is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def host_appearances(appearances: DataFrame) -> DataFrame:
    """host, targets and summed appearances per target host (null host kept)."""
    return (
        appearances.withColumn("host", link_host("url"))
        .groupBy("host")
        .agg(F.count("*").alias("targets"), F.sum("appearances").alias("appearances"))
    )


def self_links(page_links: DataFrame) -> DataFrame:
    """Pages whose links contain their own url: url and how many times."""
    times = F.size(F.filter("links", lambda l: l == F.col("url")))
    return page_links.select("url", times.cast("int").alias("times")).where(F.col("times") > 0)


def duplicate_link_pages(page_links: DataFrame) -> DataFrame:
    """Pages whose link list repeats a value: url, links_count, distinct_links."""
    return (
        page_links.select(
            "url",
            F.size("links").alias("links_count"),
            F.size(F.array_distinct("links")).alias("distinct_links"),
        )
        .where(F.col("distinct_links") < F.col("links_count"))
    )


def host_link_graph(page_links: DataFrame) -> DataFrame:
    """Links aggregated to host pairs: src_host, dst_host, links and pages.

    ``links`` counts link elements from pages of src_host to targets on
    dst_host; ``pages`` counts the distinct source pages among them. Hosts
    follow :func:`link_host` (null without '://'). The per-page partial
    counts are taken first, so the second aggregate sees one row per
    (page, host pair).
    """
    edges = link_edges(page_links).select(
        "src", link_host("src").alias("src_host"), link_host("dst").alias("dst_host")
    )
    per_page = edges.groupBy("src_host", "dst_host", "src").agg(F.count("*").alias("n"))
    return per_page.groupBy("src_host", "dst_host").agg(
        F.sum("n").alias("links"), F.count("*").alias("pages")
    )
