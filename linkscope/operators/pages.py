"""Page measurement: the eight-column features row of every page.

Input is a table of pages ``(url, html)``. Each page's markup is scanned once
(see :mod:`linkscope.functions.markup`); links and the five measures are then
native expressions over the scan and the raw strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.links import project_links, standard_links
from ..functions.markup import scan_markup
from ..functions.measures import characters_count, url_length, words_count
from ..schemas import FEATURE_COLUMNS

LINK_RULES = {"project": project_links, "standard": standard_links}


def scan_pages(pages: DataFrame) -> DataFrame:
    """Adds ``scan: struct<hrefs, images>``; keeps every input column."""
    return pages.withColumn("scan", scan_markup("html"))


def links_from_scan(scanned: DataFrame, link_rule: str = "project") -> DataFrame:
    """Adds the sorted ``links`` array of each scanned page."""
    rule = LINK_RULES[link_rule]
    return scanned.withColumn("links", rule(F.col("url"), F.col("scan.hrefs")))


def page_links(pages: DataFrame, link_rule: str = "project") -> DataFrame:
    """url and the page's sorted link list (empty when it has none)."""
    return links_from_scan(scan_pages(pages.select("url", "html")), link_rule).select("url", "links")


def features_from_scan(scanned: DataFrame, link_rule: str = "project") -> DataFrame:
    """The features row from a scanned page; extra input columns are kept first."""
    with_links = links_from_scan(scanned, link_rule)
    extra = [c for c in scanned.columns if c not in ("url", "html", "scan")]
    return with_links.select(
        *extra,
        "url",
        "html",
        "links",
        characters_count("html").alias("characters_count"),
        F.coalesce(F.col("scan.images"), F.lit(0)).alias("images_count"),
        F.size("links").alias("links_count"),
        url_length("url").alias("url_length"),
        words_count("html").alias("words_count"),
    )


def page_features(pages: DataFrame, link_rule: str = "project") -> DataFrame:
    """url, html, links and the five measures of every page."""
    return features_from_scan(scan_pages(pages), link_rule)


def feature_array(features: DataFrame) -> DataFrame:
    """url and the five model inputs as one ordered int array."""
    return features.select("url", F.array(*FEATURE_COLUMNS).alias("features"))


def feature_totals(features: DataFrame) -> DataFrame:
    """One row: page count and the 64-bit sum of each measure."""
    names = {
        "characters_count": "characters",
        "images_count": "images",
        "links_count": "links",
        "url_length": "url_length",
        "words_count": "words",
    }
    return features.agg(
        F.count("*").alias("pages"),
        *[F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).alias(n) for c, n in names.items()],
    )


def results_json(features: DataFrame) -> DataFrame:
    """url and the compact JSON answer {"url":..., "features":[c,i,l,u,w]}."""
    doc = F.struct(F.col("url").alias("url"), F.array(*FEATURE_COLUMNS).alias("features"))
    return features.select("url", F.to_json(doc).alias("json"))


def validate_features(stored: DataFrame) -> DataFrame:
    """Stored features rows whose measures disagree with a recomputation.

    Recomputes links and the five measures from each row's own url and html.
    One row per distinct (url, measure, stored, computed) that differs; for
    links the values are sizes and the row appears when the link multisets
    differ.
    """
    recomputed = page_features(
        stored.select(
            "url",
            "html",
            F.array_sort("links").alias("stored_links"),
            *[F.col(c).alias(f"stored_{c}") for c in FEATURE_COLUMNS],
        )
    )
    checks = [
        F.struct(
            F.lit("links").alias("measure"),
            F.size("stored_links").alias("stored"),
            F.size("links").alias("computed"),
            (~F.coalesce(F.col("stored_links") == F.col("links"), F.lit(False))).alias("differs"),
        )
    ] + [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"stored_{c}").alias("stored"),
            F.col(c).alias("computed"),
            (~F.col(f"stored_{c}").eqNullSafe(F.col(c))).alias("differs"),
        )
        for c in FEATURE_COLUMNS
    ]
    exploded = recomputed.select("url", F.explode(F.array(*checks)).alias("check"))
    return (
        exploded.where("check.differs")
        .select("url", "check.measure", "check.stored", "check.computed")
        .distinct()
    )
