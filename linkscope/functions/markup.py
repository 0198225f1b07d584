"""The one HTML scan per page.

Each page is read once and yields the raw ``href`` of every ``<a>`` element, in
document order, the number of ``<img>`` elements, and the first ``href`` of a
``<base>``. Tag and attribute names match in any case, values may be quoted or
not, character references are decoded, the last of repeated ``href`` attributes
wins, and nothing inside comments, ``<script>`` or ``<style>`` counts. An anchor
without ``href`` yields null; one with a bare ``href`` yields the empty string.

Pages whose markup is well formed throughout are read by two patterns, which parse
only the elements that matter. In all others, a lenient HTML tokenizer (the standard
library's ``html.parser``) decides what the markup means.

The scan runs as an Arrow UDF returning one struct, so every other link rule and
measure stays a native Spark expression. A task turns one page at a time into text, and
a few pages' links at a time into a column.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shipping import ship_with_tasks

ship_with_tasks(__name__)

SCAN_TYPE = T.StructType([
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("images", T.IntegerType()),
    T.StructField("base", T.StringType()),
])
#: Pages whose links are held as Python objects at a time.
PAGES = 64

_SPACE = r"[ \t\n\r\f]"
_VALUE = r"""(?:"[^"<>]*+"|'[^'<>]*+'|[^\s"'<>=`\x00-\x1f\x7f-\U0010ffff][^\s"'<>`\x00-\x1f\x7f-\U0010ffff]*+)"""
_ATTRIBUTES = rf"(?:{_SPACE}++[a-z_:@][a-z0-9_:@.-]*+(?:{_SPACE}*+={_SPACE}*+{_VALUE})?+)*+{_SPACE}*+"
#: Elements in which tags may be plain text.
_TEXT_ONLY = r"(?:script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)\b"
_COMMENT = "<!--(?!-?>)(?:[^-]++|-(?!-))*+-->"
_RAW_ELEMENT = "(?:" + "|".join(
    rf"<{name}{_ATTRIBUTES}(?<!/)>[^<]*+(?:<(?!/{name}|!)[^<]*+)*+</{name}>" for name in ("script", "style")
) + ")"

#: A page in which every "<" starts a complete tag, comment or doctype, and no attribute holds "<" or ">".
WELL_FORMED = re.compile(
    rf"(?:[^<]++|<(?!{_TEXT_ONLY})[a-z][a-z0-9]*+{_ATTRIBUTES}/?>|</(?!{_TEXT_ONLY})[a-z][a-z0-9]*+{_SPACE}*+>"
    rf"|<title>[^<]*+</title>|{_RAW_ELEMENT}|{_COMMENT}|<!doctype{_SPACE}[^<>]*+>)*+",
    re.IGNORECASE | re.ASCII,
)
#: In a well-formed page: what to skip, or the name and attributes of an element that counts.
ELEMENTS = re.compile(rf"{_COMMENT}|{_RAW_ELEMENT}|<(a|img|base)(?![a-z0-9])([^>]*+)>", re.IGNORECASE | re.ASCII)
ATTRIBUTE = re.compile(rf"([a-z_:@][a-z0-9_:@.-]*+)(?:{_SPACE}*+={_SPACE}*+({_VALUE}))?+", re.IGNORECASE | re.ASCII)


class _MarkupScanner(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str | None] = []
        self.images = 0
        self.base: str | None = None

    def handle_starttag(self, tag, attrs):
        if tag in ("a", "base"):
            href = None
            for name, value in attrs:
                if name == "href":
                    href = "" if value is None else value
            if tag == "a":
                self.hrefs.append(href)
            elif self.base is None:
                self.base = href
        elif tag == "img":
            self.images += 1

    def scan(self, html: str) -> tuple[list[str | None], int]:
        self.hrefs = []
        self.images = 0
        self.base = None
        if WELL_FORMED.fullmatch(html):
            self._scan_elements(html)
        else:
            self._tokenize(html)
        return self.hrefs, self.images

    def _scan_elements(self, html: str) -> None:
        for name, attributes in ELEMENTS.findall(html):
            if len(name) == 3:
                self.images += 1
            elif "&" in attributes:
                self._tokenize(f"<{name}{attributes}>")
            elif name:
                pairs = ATTRIBUTE.findall(attributes)
                self.handle_starttag(name.lower(), [(n.lower(), v[1:-1] if v[:1] in ("'", '"') else v) for n, v in pairs])

    def _tokenize(self, html: str) -> None:
        while html:
            self.reset()
            try:
                self.feed(html)
                self.close()
                break
            except (AssertionError, ValueError):
                # The tokenizer gives up on some malformed declarations, such as
                # <![x[y]]>; reading goes on behind the declaration's end.
                html = html[self._position(html):].partition(">")[2]

    def _position(self, html: str) -> int:
        """Where in ``html`` the tokenizer stands."""
        line, column = self.getpos()
        return len(html) - len(html.split("\n", line - 1)[-1]) + column


def scan_documents(documents) -> tuple[list, list]:
    """Hrefs and image counts of an iterable of HTML strings (None allowed)."""
    return scan_with_bases(documents)[:2]


def scan_with_bases(documents) -> tuple[list, list, list]:
    """Hrefs, image counts and base hrefs of an iterable of HTML strings; used by the UDF."""
    scanner = _MarkupScanner()
    hrefs: list = []
    images: list = []
    bases: list = []
    for doc in documents:
        if doc is None or (isinstance(doc, float) and doc != doc):
            hrefs.append(None)
            images.append(None)
            bases.append(None)
            continue
        h, i = scanner.scan(doc)
        hrefs.append(h)
        images.append(i)
        bases.append(scanner.base)
    return hrefs, images, bases


def scan_column(html: pa.Array) -> pa.Array:
    """The scan of every page of a column, as SCAN_TYPE."""
    types = {"hrefs": pa.list_(pa.string()), "images": pa.int32(), "base": pa.string()}
    parts = []
    for at in range(0, max(len(html), 1), PAGES):
        found = scan_with_bases(page.as_py() for page in html.slice(at, PAGES))
        parts.append(pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(found, types.values())], list(types)))
    return pa.concat_arrays(parts)


@F.arrow_udf(SCAN_TYPE)
def _scan_udf(html: pa.Array) -> pa.Array:
    return scan_column(html)


# Marked nondeterministic so the optimizer never duplicates the scan into two
# places of a plan (for example a filter and a projection over its output).
scan_udf = _scan_udf.asNondeterministic()


def scan_markup(html: Column | str) -> Column:
    """struct<hrefs: array<string>, images: int, base: string> for an HTML column."""
    return scan_udf(F.col(html) if isinstance(html, str) else html)
