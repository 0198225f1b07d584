"""URL keys of requests and seeds.

Lookup keys and crawl seeds lose all trailing '/' and nothing else: a leading
space, an upper-case scheme, a query string or a fragment stay, because the
whole string is the key everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .links import strip_trailing_slashes


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def request_key(url: Column | str) -> Column:
    """The lookup key of a requested URL; null for a null or empty URL."""
    u = _col(url)
    return F.when(u.isNotNull() & (u != ""), strip_trailing_slashes(u))


def has_key(key: Column | str) -> Column:
    k = _col(key)
    return k.isNotNull() & (k != "")


def seed_items(urls: Column | str) -> Column:
    """Seed URLs of a comma-separated string: stripped, empty items dropped."""
    items = F.transform(F.split(_col(urls), ",", -1), strip_trailing_slashes)
    return F.filter(items, lambda s: s != "")
