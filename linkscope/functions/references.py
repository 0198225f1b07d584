"""Full reference resolution (RFC 3986, section 5.2, strict) as column expressions.

A URL is split into scheme, authority, path, query and fragment. All but the
scheme keep their leading delimiter, so that an empty part differs from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"
NAMES = ("scheme", "authority", "path", "query", "fragment")
#: White space that HTML drops at both ends of a link.
AROUND = " \t\n\f\r"


def link_parts(href: Column) -> Column:
    """The parts of a link as written in a page."""
    return url_parts(F.btrim(href, F.lit(AROUND)))


def url_parts(url: Column) -> Column:
    """The parts of a URL or reference as a struct; missing ones are empty."""
    return F.struct(*[F.regexp_extract(url, PARTS, i).alias(name) for i, name in enumerate(NAMES, 1)])


def remove_dot_segments(path: Column) -> Column:
    """The path with its '.' and '..' segments applied, folding over its segments."""
    relative = F.regexp_replace(path, r"^(\.\.?/)+", "")
    segments = F.regexp_extract_all(F.when(relative.isin(".", ".."), "").otherwise(relative), F.lit(r"(^[^/]+|/[^/]*)"), F.lit(1))

    def step(kept: Column, segment: Column) -> Column:
        shorter = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(segment == "/.", kept).when(segment == "/..", shorter).otherwise(F.concat(kept, F.array(segment)))

    kept = F.aggregate(segments, F.array().cast("array<string>"), step)
    ends_in_folder = F.when(path.rlike(r"/\.\.?$"), "/").otherwise("")
    return F.concat(F.array_join(kept, ""), ends_in_folder)


def resolve(base: Column, link: Column) -> Column:
    """The absolute URL of a link from the parts of both and of its page's base URL; null if neither has a scheme."""
    path, above = link["path"], base["path"]
    folder = F.when((base["authority"] != "") & (above == ""), "/").otherwise(F.regexp_extract(above, r"(?s)^.*/", 0))
    own = (link["scheme"] != "") | (link["authority"] != "")
    scheme = F.when(link["scheme"] != "", link["scheme"]).otherwise(base["scheme"])
    authority = F.when(own, link["authority"]).otherwise(base["authority"])
    full = F.when(own | path.startswith("/"), remove_dot_segments(path)).when(path == "", above)
    full = full.otherwise(remove_dot_segments(F.concat(folder, path)))
    query = F.when(own | (path != "") | (link["query"] != ""), link["query"]).otherwise(base["query"])
    return F.when(scheme != "", F.concat(scheme, F.lit(":"), authority, full, query, link["fragment"]))
