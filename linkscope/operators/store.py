"""Operators over the stored tables: counts, conflicts, compaction, upserts.

Stored tables were appended without a key check, so a URL can hold several
rows: exact repeats, rows measured under a slashed URL, or a crawl total next
to appended predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FEATURE_COLUMNS
from ..sources.snapshot import pages_of
from .links import link_appearances
from .pages import page_features


def storage_counts(appearances: DataFrame, features: DataFrame) -> DataFrame:
    """One row: rows of the appearances table and of the features table.

    Both counts come from one aggregate over a tagged union of the two tables,
    so no join is needed to put them side by side.
    """
    tagged = appearances.select(F.lit(1).alias("a"), F.lit(0).alias("f")).unionByName(
        features.select(F.lit(0).alias("a"), F.lit(1).alias("f"))
    )
    return tagged.agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("appearances"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("features"),
    )


def appearance_conflicts(appearances: DataFrame) -> DataFrame:
    """URLs with several stored counts: rows, distinct values, min and max."""
    return (
        appearances.groupBy("url")
        .agg(
            F.count("*").alias("rows"),
            F.countDistinct("appearances").alias("distinct_values"),
            F.min("appearances").alias("min_appearances"),
            F.max("appearances").alias("max_appearances"),
        )
        .where(F.col("rows") >= 2)
    )


def _canonical_features(features: DataFrame) -> DataFrame:
    """Features rows with links sorted, so equal multisets compare equal."""
    return features.withColumn("links", F.array_sort("links"))


def duplicate_features(features: DataFrame) -> DataFrame:
    """URLs with several stored features rows: rows and distinct rows.

    Two rows are the same when all eight columns match, links compared as
    multisets. Exact repeats collapse in a first aggregate keyed by the whole
    row (partial counts before the shuffle); a second aggregate by url counts
    rows and distinct rows.
    """
    cols = ["url", "html", "links", *FEATURE_COLUMNS]
    per_row = _canonical_features(features).groupBy(*cols).agg(F.count("*").alias("n"))
    return (
        per_row.groupBy("url")
        .agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def next_frontier(features: DataFrame) -> DataFrame:
    """Link targets of stored pages that are no stored page's url, with in_links."""
    targets = link_appearances(features.select("url", "links")).withColumnRenamed(
        "appearances", "in_links"
    )
    return targets.join(features.select("url"), "url", "left_anti")


def merge_appearances(totals: DataFrame, batch_links: DataFrame) -> DataFrame:
    """Running totals plus the in-links of a new batch of page link lists."""
    new = link_appearances(batch_links)
    return (
        totals.select("url", "appearances")
        .unionByName(new)
        .groupBy("url")
        .agg(F.sum("appearances").alias("appearances"))
    )


def compact_features(features: DataFrame) -> DataFrame:
    """One features row per URL.

    Prefers a row measured under its own URL (its url_length equals the
    URL's length; rows measured under a slashed URL are one longer), then the
    row with the most links, then the greatest row, so the choice is
    deterministic and independent of file order.
    """
    canon = _canonical_features(features)
    rank = F.struct(
        (F.col("url_length") == F.length("url")).alias("own_url"),
        F.col("links_count").alias("links_count"),
    )
    row = F.struct(*[F.col(c) for c in ["html", "links", *FEATURE_COLUMNS]])
    best = canon.groupBy("url").agg(F.max_by(row, F.struct(rank, row)).alias("row"))
    return best.select("url", "row.*")


def compact_appearances(appearances: DataFrame) -> DataFrame:
    """One count per URL: the largest stored value.

    Repeats collapse; of conflicting values the largest is kept, because
    appended predictions are truncated model output while crawl totals count
    every observed link.
    """
    return appearances.groupBy("url").agg(F.max("appearances").alias("appearances"))


def refresh_features(stored: DataFrame, outcomes: DataFrame, fetches: DataFrame) -> DataFrame:
    """Upsert the features table from the snapshot.

    Every stored URL whose latest fetch is ok gets exactly one row measured
    from that fetch, replacing all its stored rows; other stored rows stay as
    they are, repeats included. Snapshot pages absent from the store are not
    added. ``outcomes`` are the latest outcomes of ``fetches``, for the stored URLs at least.
    """
    known = outcomes.where("ok").join(stored.select("url"), "url", "left_semi")
    kept = stored.join(known.select("url"), "url", "left_anti")
    return kept.unionByName(page_features(pages_of(known, fetches)).select(*stored.columns))


def training_set(features: DataFrame, appearances: DataFrame) -> DataFrame:
    """Inner join on exact url: url, appearances (label) and the five measures.

    Repeated rows on either side multiply, as an inner join does.
    """
    return features.select("url", *FEATURE_COLUMNS).join(
        appearances.select("url", "appearances"), "url"
    ).select("url", "appearances", *FEATURE_COLUMNS)
