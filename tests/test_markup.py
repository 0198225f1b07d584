"""The HTML scan and the link rules on hand-made markup."""

import tracemalloc
from random import Random
from time import process_time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkscope.functions import markup
from linkscope.functions.markup import scan_documents
from linkscope.operators.links import resolved_references
from linkscope.operators.pages import page_features, page_links
from tests import brute

P = "https://s.test/p"

# Markup made up for these tests, some of it deliberately malformed:
# (html, expected links under the project rules, expected images)
CASES = [
    ('<a href="https://x.test/a?q=1#f"></a><a href="https://x.test/a#g"></a>', ["https://x.test/a"], 0),
    ('<a href="https://x.test"></a><a href="https://x.test/"></a>', ["https://x.test", "https://x.test"], 0),
    ('<a href="/b/">', [P + "/b"], 0),
    ('<a href="/">', [P], 0),
    ('<a href="//cdn.test/z">', [P + "//cdn.test/z"], 0),
    ('<a href="#"><a href=""><a><a href="?q">', [], 0),
    ('<a href="b.html"><a href="../b"><a href="mailto:a@x.test"><a href="HTTP://X.TEST"><a href=" /b">', [], 0),
    ('<a href="httpd.html">', ["httpd.html"], 0),
    ("<A HREF='/b'><a href=/c><IMG SRC=x><img/>", [P + "/b", P + "/c"], 2),
    ('<!-- <a href="/b"><img> --><script>"<a href=\'/c\'><img>"</script>', [], 0),
    ('<a title="1>0" href="/b"><article href="/c"><link href="/d"><a data-href="/e">', [P + "/b"], 0),
    ('<a href="/b" href="/c">', [P + "/c"], 0),
    ('<a href="/a&amp;b"><a href="&#47;c">', [P + "/a&b", P + "/c"], 0),
    ('<a href="/b" title="see href=/c">', [P + "/b"], 0),
    ('<style>a{}</style><a href="/s">x</a><img src="1"><img src="2"/>', [P + "/s"], 2),
    ("", [], 0),
]


@pytest.mark.parametrize("html,links,images", CASES)
def test_scan_and_project_links(html, links, images):
    hrefs, imgs = scan_documents([html])
    assert imgs == [images]
    assert brute.project_links(P, hrefs[0]) == sorted(links)


def test_links_in_spark_match_cases(spark):
    rows = [(f"{P}{i}", html) for i, (html, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "url string, html string")
    got = {r.url: (list(r.links), r.images_count) for r in page_features(df).collect()}
    for i, (html, links, images) in enumerate(CASES):
        url = f"{P}{i}"
        expected = sorted(l.replace(P, url, 1) if l.startswith(P) else l for l in links)
        assert got[url] == (expected, images), html


def test_anchor_without_href_is_null_and_bare_href_is_empty():
    hrefs, _ = scan_documents(['<a>x</a><a href>y</a><a href="">z</a>'])
    assert hrefs[0] == [None, "", ""]


def test_scalar_measures(spark):
    df = spark.createDataFrame(
        [("u1", ""), ("u2", " a  b\n c "), ("u3", "a\U0001F600é")], "url string, html string"
    )
    got = {r.url: (r.characters_count, r.words_count) for r in page_features(df).collect()}
    assert got == {"u1": (0, 1), "u2": (9, 6), "u3": (3, 1)}


def test_standard_rules(spark):
    html = '<a href="/b/"><a href="/b"><a href="//cdn.test/z/"><a href="/"><a href="https://x.test/">'
    df = spark.createDataFrame([("https://s.test:8080/p/q?x=1", html)], "url string, html string")
    got = page_links(df, "standard").first().links
    assert list(got) == ["https://cdn.test/z", "https://s.test:8080", "https://s.test:8080/b", "https://x.test"]


def test_compact_page_with_scripts_entities_and_unquoted_attributes(spark):
    # A recipe page made up for this test.
    html = (
        "<!doctype html><title>Soup</title><style>p{margin:0}</style>"
        "<script>let hidden = \"<a href='/never'>\";</script>"
        "<a href=https://spices.test/buy?item=cumin&amp;n=2>cumin</a><a class=next href='/stews?page=2'>more</a>"
        "<img src=bowl.jpg alt=Bowl><a href=\"mailto:cook@soup.test\">write</a><IMG SRC='pot.jpg'/>"
        "<p>cr&egrave;me, œuf</p><a href=/print/#top>print</a>"
    )
    url = "https://www.soup.test"
    row = page_features(spark.createDataFrame([(url, html)], "url string, html string")).first()
    assert list(row.links) == ["https://spices.test/buy", url + "/print", url + "/stews"]
    assert row.images_count == 2
    assert row.characters_count == len(html)
    assert row.words_count == html.count(" ") + 1
    assert row.url_length == len(url)


def test_reading_goes_on_after_a_malformed_declaration():
    # Deliberately broken markup, made up for this test.
    pages = ['<a href="/1"><![foo[x]]><a href="/2">', '<img>\n<a href="/1">\n x<![a[b]]><img><![a[b]]>\n<a href="/3">', "<![foo[x"]
    hrefs, images = scan_documents(pages)
    assert hrefs == [["/1", "/2"], ["/1", "/3"], []]
    assert images == [0, 2, 0]


#: Examples of RFC 3986, section 5.4, on http://a/b/c/d;p?q.
REFERENCES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s", "g#s": "http://a/b/c/g#s",
    "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x", "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g",
    "../..": "http://a/", "../../": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g", "../../../../g": "http://a/g",
    "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
    "g;x=1/./y": "http://a/b/c/g;x=1/y", "g;x=1/../y": "http://a/b/c/y", "g?y/./x": "http://a/b/c/g?y/./x", "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x", "g#s/../x": "http://a/b/c/g#s/../x", "http:g": "http:g",
    # White space around a link, empty segments, and paths without an authority.
    " \t/g\n": "http://a/g", "//c.test/d/./e": "http://c.test/d/e", "mailto:u": "mailto:u", "/g//h/../i": "http://a/g//i", "x:h/../i": "x:/i", "x:../i": "x:i",
}


def references(spark, pages):
    table = spark.createDataFrame(pages, "url string, html string")
    return {(r.url, r.ordinal): r.target for r in resolved_references(table).collect()}


def test_references_resolve_as_the_standard_says(spark):
    html = "<a>none</a>" + "".join(f'<a href="{r}"></a>' for r in REFERENCES)
    page = "http://a/b/c/d;p?q"
    assert references(spark, [(page, html)]) == {(page, i): t for i, t in enumerate(REFERENCES.values(), 2)}


def test_base_elements_and_pages_without_a_scheme(spark):
    link = '<a href="x?y"></a><a href="#f"></a><a href="http://o.test"></a>'
    pages = {
        "https://a.test": ["https://a.test/x?y", "https://a.test#f", "http://o.test"],
        "https://b.test/p#q": ["https://b.test/d/x?y", "https://b.test/d/e#f", "http://o.test"],
        "https://c.test/p/": ["https://c.test/p/x?y", "https://c.test/p/#f", "http://o.test"],
        "no/scheme": [None, None, "http://o.test"],
    }
    head = {"https://b.test/p#q": '<base target="_top"><BASE HREF=" /d/e#g "><base href="/late/">', "https://c.test/p/": '<!-- <base href="/no/"> -->'}
    found = references(spark, [(url, head.get(url, "") + link) for url in pages])
    assert found == {(url, i): t for url, targets in pages.items() for i, t in enumerate(targets, 1)}


class Tokenizer(markup._MarkupScanner):
    """The scan with the tokenizer alone."""

    def _scan_elements(self, html):
        self._tokenize(html)


#: Pieces of markup, some broken, made up for the test below.
PIECES = [
    '<a href="/x">', "<a", " href", " href=", "'", '"', "/", ">", "<", "=", " ", "<!--", "-->", "--", "!", "<script>", "</script>", "<style>", "</style>",
    "<img src=x/>", "<title>", "</title>", "&amp;", "&copy=1", '<base href="b">', '<p title="a>b">', "</p>", "<![CDATA[", "]]>", "<!doctype html>", "<?",
    "<textarea>", "</textarea>", "\n", "<A HREF=/q?a=1&b>", "<br/>", "<svg>", "é", "\xa0", "\x00", "\x0b", "<script src=a/>", "<a href = \"k\" href='l\"m'>",
    "</script >", "<a/>", '<a-b href="n">', "<noscript>",
]


def test_well_formed_pages_are_read_as_the_tokenizer_reads_them(data_root):
    random = Random(5)
    pages = ["".join(random.choices(PIECES, k=random.randint(1, 9))) for _ in range(60_000)]
    for folder in ("odd", "sf0.01", "sf0.1"):
        table = pq.read_table(f"{data_root}/{folder}/web_fetches.parquet", columns=["html"])
        pages += table["html"].drop_null().to_pylist()
    fast, slow, well_formed = markup._MarkupScanner(), Tokenizer(), 0
    for html in pages:
        assert (*fast.scan(html), fast.base) == (*slow.scan(html), slow.base), html
        well_formed += markup.WELL_FORMED.fullmatch(html) is not None
    assert well_formed > 10_000


def test_time_to_read_a_broken_page_grows_with_its_length():
    # Deliberately broken markup, made up for this test: each piece could be tried from many places.
    for piece in ("<a ", "<a b=", '<a b="', "<!--", "<script>", "<!-- -", "<p a a a"):
        start = process_time()
        markup.WELL_FORMED.fullmatch(piece * 50_000)
        assert process_time() - start < 2, piece


def test_a_column_is_scanned_a_few_pages_at_a_time():
    # Made-up pages with characters that Python keeps in two bytes each.
    page = "<base href='/x/'><img>" + "".join(f'<a href="/{i}">лес</a>' for i in range(500))
    column = pa.array([None, "", *[page] * 300])
    tracemalloc.start()
    found = markup.scan_column(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[:2].to_pylist() == [{"hrefs": None, "images": None, "base": None}, {"hrefs": [], "images": 0, "base": None}]
    assert found[-1].as_py() == {"hrefs": [f"/{i}" for i in range(500)], "images": 1, "base": "/x/"}
    assert len(found) == 302 and peak < 5 << 20
