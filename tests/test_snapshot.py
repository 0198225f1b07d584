"""Latest fetches and the fetch-log quarantine on hand-made rows."""

import datetime

from linkscope.sources import snapshot as S

T = datetime.datetime(2026, 1, 10)
SCHEMA = "fetch_id long, url string, fetched_at timestamp, status int, html string, error string"


def test_latest_fetch_rules(spark):
    rows = [
        (1, "https://a.test", T, 200, "old", None),
        (9, "https://a.test", T - datetime.timedelta(hours=1), 200, "late but older", None),
        (5, "https://a.test", T + datetime.timedelta(hours=1), 500, "error page", None),
        (2, "https://b.test", T, 200, "x", None),
        (3, "https://b.test", T, 200, "y", None),          # same time, greater fetch_id wins
        (4, "https://c.test", T, 200, "", None),           # empty body is ok
        (6, "https://d.test", T, 200, None, None),         # 200 without body is not ok
        (6, "https://d.test", T, 200, None, None),         # repeated delivery
    ]
    got = {r.url: (r.fetch_id, r.status, r.html, r.ok) for r in S.latest_fetches(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        "https://a.test": (5, 500, "error page", False),
        "https://b.test": (3, 200, "y", True),
        "https://c.test": (4, 200, "", True),
        "https://d.test": (6, 200, None, False),
    }
    ok = {r.url for r in S.ok_pages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert ok == {"https://b.test", "https://c.test"}


def test_quarantine_reasons_and_passed_rows(spark):
    rows = [
        (1, "https://a.test", T, 200, "a", None),
        (1, "https://a.test", T, 200, "a", None),
        (1, "https://a.test", T, 200, "a", None),
        (2, "a.test", T, None, None, "bad url"),
        (3, "https://b.test", T, None, None, "timeout"),
        (4, "https://c.test", T, 200, None, None),
        (5, "https://d.test", T, 404, "nf", None),
        (2, "a.test", T, None, None, "bad url"),
    ]
    passed, quarantined = S.quarantine_fetches(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.fetch_id, r.reason) for r in quarantined.collect())
    assert got == [(1, "repeated_delivery"), (2, "bad_url"), (2, "repeated_delivery"), (3, "no_response"), (4, "empty_body")]
    assert sorted(tuple(r) for r in passed.collect()) == sorted([rows[0], rows[6]])


def test_latest_two_ok_fetches_of_a_url_fetched_constantly(spark):
    import datetime
    import random

    t0 = datetime.datetime(2026, 3, 1)
    hot = "https://hot.test/"
    rows = [(i, hot, t0 + datetime.timedelta(minutes=i), 200, f"<p>{i}</p>", None) for i in range(60)]
    rows += [rows[59], rows[58], rows[58]]  # repeated deliveries of the two newest
    rows.append((99, hot, t0 + datetime.timedelta(hours=5), 500, "<p>error page</p>", None))
    rows.append((100, "https://once.test/", t0, 200, "<p>only</p>", None))
    random.Random(7).shuffle(rows)
    fetches = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in S.latest_two_ok_fetches(fetches).collect()]
    assert got == [(hot, "<p>59</p>", "<p>58</p>")]
