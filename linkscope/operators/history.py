"""What was known about pages and links at the start of each month.

The state at a time is the snapshot of the fetches before it. A page keeps one version
for each month in which it was fetched, so each version is measured once, however
many later states hold it. In-link counts are kept as changes: a version adds its
links in its month and takes them back in the month of the next version.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import FEATURE_COLUMNS
from ..session import materialised
from ..sources.snapshot import is_ok, with_fetch_id
from .links import explode_elements
from .pages import page_features


class History(NamedTuple):
    """``pages``: measures of each ok version, with its ``month``, the month ``until`` which it
    holds (null: still) and the URL's ``first`` month; ``changes``: url, month and change of in-links."""

    pages: DataFrame
    changes: DataFrame

    def state(self, start: date) -> DataFrame:
        """url, measures, appearances and first month of the ok pages that were link targets at ``start``, the first day of a month."""
        held = (F.col("month") < F.lit(start)) & (F.col("until").isNull() | (F.col("until") >= F.lit(start)))
        counts = self.changes.where(F.col("month") < F.lit(start)).groupBy("url").agg(F.sum("change").alias("appearances"))
        return self.pages.where(held).select("url", "first", *FEATURE_COLUMNS).join(counts.where("appearances > 0"), "url")


def page_history(fetches: DataFrame) -> History:
    """The history in a log of fetches, by calendar months in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))
    newest = fetches.groupBy("url", F.trunc(day, "MM").alias("month")).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("newest"))
    # One row per URL and month, however often the URL was fetched.
    months = Window.partitionBy("url").orderBy("month")
    versions = materialised(newest.select(
        F.col("newest.fetch_id").alias("fetch_id"), "month", F.lead("month").over(months).alias("until"), F.first("month").over(months).alias("first")
    ))
    bodies = with_fetch_id(fetches.where(is_ok()).select("fetch_id", "url", "html"), versions)
    pages = materialised(page_features(bodies).drop("html").join(versions, "fetch_id"))
    changes = F.array(F.struct("month", F.lit(1).alias("change")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")))
    linked = explode_elements(pages, ["month", "until"], "links", "url").groupBy("url", "month", "until").agg(F.count("*").alias("links"))
    moved = linked.select("url", "links", F.explode(changes).alias("at")).where("at.month IS NOT NULL")
    summed = moved.groupBy("url", "at.month").agg(F.sum(F.col("links") * F.col("at.change")).alias("change"))
    return History(pages, materialised(summed.where("change != 0")))
