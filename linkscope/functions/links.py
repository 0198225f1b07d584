"""Link rules as native array expressions over the scanned hrefs.

Project rules, applied to the hrefs of page ``u`` in this order:

1. drop null and empty hrefs;
2. cut each at its first ``?`` or ``#``;
3. keep values starting with ``http`` or ``/`` (case-sensitive, untrimmed);
4. remove repeated values;
5. strip all trailing ``/`` and prefix ``u`` to values that began with ``/``.

Because repeats are removed before step 5, ``x`` and ``x/`` on one page give
``x`` twice. Standard rules instead resolve ``//host`` against the page's
scheme and ``/path`` against its origin, and remove repeats last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and authority at the start of a URL, as written.
ORIGIN_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*)://[^/?#]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present_hrefs(hrefs: Column | str) -> Column:
    """Hrefs that are neither null nor empty."""
    return F.filter(_col(hrefs), lambda h: h.isNotNull() & (h != ""))


def cut_query_fragment(value: Column) -> Column:
    """The value up to, not including, its first '?' or '#'."""
    return F.regexp_extract(value, r"^[^?#]*", 0)


def is_valid_link(cut: Column) -> Column:
    """The project's validity test: starts with 'http' or '/'."""
    return cut.startswith("http") | cut.startswith("/")


def strip_trailing_slashes(value: Column) -> Column:
    return F.rtrim(value, F.lit("/"))


def resolve_link(page_url: Column, cut: Column) -> Column:
    """Project resolution of one distinct valid value on a page."""
    stripped = strip_trailing_slashes(cut)
    return F.when(cut.startswith("/"), F.concat(page_url, stripped)).otherwise(stripped)


def valid_cuts(hrefs: Column | str) -> Column:
    """Steps 1-3: the cut values that count as links, in document order."""
    cuts = F.transform(present_hrefs(hrefs), cut_query_fragment)
    return F.filter(cuts, is_valid_link)


def project_links(page_url: Column | str, hrefs: Column | str) -> Column:
    """The project's link list of a page, sorted ascending by code point."""
    url = _col(page_url)
    distinct = F.array_distinct(valid_cuts(hrefs))
    return F.array_sort(F.transform(distinct, lambda c: resolve_link(url, c)))


def page_origin(page_url: Column | str) -> Column:
    """scheme://host[:port] of a URL as written; empty when it has none."""
    return F.regexp_extract(_col(page_url), ORIGIN_PATTERN, 0)


def page_scheme(page_url: Column | str) -> Column:
    return F.regexp_extract(_col(page_url), ORIGIN_PATTERN, 1)


def standard_links(page_url: Column | str, hrefs: Column | str) -> Column:
    """Link list under the documented standard rules, each target once."""
    url = _col(page_url)
    origin = page_origin(url)
    scheme = page_scheme(url)

    def resolve(c: Column) -> Column:
        absolute = (
            F.when(c.startswith("//"), F.concat(scheme, F.lit(":"), c))
            .when(c.startswith("/"), F.concat(origin, c))
            .otherwise(c)
        )
        return strip_trailing_slashes(absolute)

    return F.array_sort(F.array_distinct(F.transform(valid_cuts(hrefs), resolve)))


def link_host(target: Column | str) -> Column:
    """Text after the first '://' up to the next '/' or the end; null without '://'."""
    t = _col(target)
    after_scheme = F.element_at(F.split(t, "://", 2), 2)
    return F.when(F.instr(t, "://") > 0, F.substring_index(after_scheme, "/", 1))
