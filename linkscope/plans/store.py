"""Jobs over the stored tables a page store accumulated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import store as O
from ..operators.pages import page_features, validate_features
from ..operators.pages import page_links as links_of_pages
from ..schemas import FEATURE_COLUMNS, FEATURES
from ..session import materialised, scratch_dir
from ..sources import snapshot as S
from ..sources.store import PageStore
from ..sources.tables import stored_appearances, stored_features, web_fetches

STORAGE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM stored_appearances) AS appearances,
       (SELECT count(*) FROM stored_features) AS features
"""


def storage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the two stored tables, repeats and predictions included."""
    return O.storage_counts(stored_appearances(spark, folder), stored_features(spark, folder))


STORED_APPEARANCE_CONFLICTS_SQL = """
SELECT url, count(*) AS rows, count(DISTINCT appearances) AS distinct_values,
       min(appearances) AS min_appearances, max(appearances) AS max_appearances
FROM stored_appearances GROUP BY url HAVING count(*) >= 2
"""


def stored_appearance_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """URLs holding more than one stored in-link count."""
    return O.appearance_conflicts(stored_appearances(spark, folder))


DUPLICATE_STORED_FEATURES_SQL = """
WITH r AS (
  SELECT url, html, list_sort(links) AS links, characters_count, images_count,
         links_count, url_length, words_count, count(*) AS n
  FROM stored_features GROUP BY ALL)
SELECT url, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM r GROUP BY url HAVING sum(n) >= 2
"""


def duplicate_stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """URLs with several stored features rows: all rows vs distinct rows."""
    return O.duplicate_features(stored_features(spark, folder))


NEXT_FRONTIER_SQL = """
SELECT l AS url, count(*) AS in_links
FROM (SELECT unnest(links) AS l FROM stored_features) e
WHERE l NOT IN (SELECT url FROM stored_features)
GROUP BY l
"""


def next_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets of stored pages not crawled yet, with their in-links."""
    return O.next_frontier(stored_features(spark, folder))


def validate_stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose measures disagree with a recomputation from url and html."""
    return validate_features(stored_features(spark, folder))


def merge_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals plus the snapshot's links, written back as the new totals."""
    store = PageStore(spark, scratch_dir(spark, "merge-appearances"), {"appearances": stored_appearances(spark, folder)})
    batch = links_of_pages(S.ok_pages(web_fetches(spark, folder)))
    merged = O.merge_appearances(store.read("appearances"), batch)
    store.replace("appearances", merged)
    return store.read("appearances")


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored tables rewritten with one row per URL.

    Returns one row per table: table name, rows before and rows after.
    """
    given = {"features": stored_features(spark, folder), "appearances": stored_appearances(spark, folder)}
    store = PageStore(spark, scratch_dir(spark, "compact-store"), given)
    before = {t: store.read(t) for t in ("features", "appearances")}
    store.replace("features", O.compact_features(before["features"]))
    store.replace("appearances", O.compact_appearances(before["appearances"]))
    summary = None
    for table in ("features", "appearances"):
        old = before[table].select(F.lit(1).alias("before"), F.lit(0).alias("after"))
        new = store.read(table).select(F.lit(0).alias("before"), F.lit(1).alias("after"))
        counts = old.unionByName(new).agg(
            F.coalesce(F.sum("before"), F.lit(0)).cast("bigint").alias("rows_before"),
            F.coalesce(F.sum("after"), F.lit(0)).cast("bigint").alias("rows_after"),
        ).select(F.lit(table).alias("table"), "rows_before", "rows_after")
        summary = counts if summary is None else summary.unionByName(counts)
    return summary


def refresh_stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features store upserted from the snapshot, committed as one new version."""
    store = PageStore(spark, scratch_dir(spark, "refresh-features"), {"features": stored_features(spark, folder)})
    stored, fetches = store.read("features"), web_fetches(spark, folder)
    # Saved, so the log is reduced once for the rows replaced and the rows kept.
    outcomes = materialised(S.latest_outcomes(fetches))
    store.replace("features", O.refresh_features(stored, outcomes, fetches))
    return store.read("features").select(*FEATURES.fieldNames())


TRAINING_SET_SQL = """
SELECT f.url, a.appearances, f.characters_count, f.images_count, f.links_count,
       f.url_length, f.words_count
FROM stored_features f JOIN stored_appearances a ON a.url = f.url
"""


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Stored features joined with stored in-link counts: the labelled rows."""
    return O.training_set(stored_features(spark, folder), stored_appearances(spark, folder))


def extend_stored_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """The stored crawl continued by one level: every link target not crawled yet.

    Pages fetched well are appended to the stored features, and their links are
    added to the stored in-link totals. One row per URL attempted: status, ok,
    the page's measures and the URL's new total.
    """
    given = {"features": stored_features(spark, folder), "appearances": stored_appearances(spark, folder)}
    store = PageStore(spark, scratch_dir(spark, "extend-crawl"), given)
    fetches = web_fetches(spark, folder)
    frontier = O.next_frontier(store.read("features")).select("url")
    attempted = materialised(
        frontier.join(S.latest_outcomes(fetches), "url", "left")
        .select("url", "fetch_id", "status", F.coalesce("ok", F.lit(False)).alias("ok"))
    )
    pages = materialised(page_features(S.pages_of(attempted, fetches)))
    store.append("features", pages)
    store.replace("appearances", O.merge_appearances(store.read("appearances"), pages))
    return (
        attempted.drop("fetch_id").join(pages.select("url", *FEATURE_COLUMNS), "url", "left")
        .join(store.read("appearances"), "url", "left").fillna(0, ["appearances"])
    )
