"""Numbers that stand for URLs, so that graph jobs shuffle and compare 8 bytes each.

A URL's id is a 64-bit hash, which any task can compute without a join. Hashes of
different URLs may be equal, in large tables even a few will be. So all distinct
URLs are checked once, and those that share a hash get another id, except the first
of them. That list is nearly always empty or a few rows long.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialised

Hash = Callable[[Column, int], Column]


def url_hash(url: Column, attempt: int) -> Column:
    return F.xxhash64(url, F.lit(attempt))


class UrlIds(NamedTuple):
    """``known`` has every distinct ``url`` with its ``id``; ``changed`` those whose id is not their hash, or is None."""

    known: DataFrame
    changed: DataFrame | None
    hashed: Hash

    def number(self, rows: DataFrame, *columns: str) -> DataFrame:
        """``rows`` with ids in place of the URLs in ``columns``; all of these URLs must be known."""
        for name in columns:
            number = self.hashed(F.col(name), 0)
            if self.changed is None:
                rows = rows.withColumn(name, number)
                continue
            other = self.changed.select(F.col("url").alias("changed_url"), F.col("id").alias("changed_id"))
            joined = rows.join(other, F.col(name) == F.col("changed_url"), "left")
            rows = joined.withColumn(name, F.coalesce("changed_id", number)).drop("changed_url", "changed_id")
        return rows

    def name(self, rows: DataFrame, column: str) -> DataFrame:
        """``rows`` with the URLs of the ids in ``column`` as ``url``, in place of ``column``."""
        return rows.join(self.known.select(F.col("id").alias(column), "url"), column).drop(column)


def url_ids(urls: DataFrame, hashed: Hash = url_hash) -> UrlIds:
    """An id for each distinct non-null ``url`` of ``urls``; the same URLs always get the same ids."""
    hashes = materialised(urls.where("url IS NOT NULL").select("url").distinct().withColumn("id", hashed(F.col("url"), 0)))
    shared = hashes.groupBy("id").agg(F.count("*").alias("n"), F.min("url").alias("first")).where("n > 1")
    others = materialised(hashes.join(shared, "id").where("url != first").select("url"))
    if others.isEmpty():
        return UrlIds(hashes, None, hashed)
    attempt = 1
    while True:
        changed = materialised(others.withColumn("id", hashed(F.col("url"), attempt)))
        repeated = changed.groupBy("id").count().where("count > 1").select("id")
        if repeated.union(changed.join(hashes, "id", "left_semi").select("id")).isEmpty():
            break
        attempt += 1
    moved = changed.select("url", F.col("id").alias("changed_id"))
    known = hashes.join(moved, "url", "left").select("url", F.coalesce("changed_id", "id").alias("id"))
    return UrlIds(materialised(known), changed, hashed)
