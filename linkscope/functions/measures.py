"""Page measures as native expressions.

Characters and URL length count Unicode code points; words are the pieces of
the raw markup split at every U+0020 space, empty pieces included, so the
count is the number of spaces plus one (an empty page has one word).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def characters_count(html: Column | str) -> Column:
    return F.length(_col(html))


def url_length(url: Column | str) -> Column:
    return F.length(_col(url))


def words_count(html: Column | str) -> Column:
    h = _col(html)
    return (F.length(h) - F.length(F.replace(h, F.lit(" "), F.lit(""))) + 1).cast("int")
