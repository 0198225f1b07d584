"""Live HTTP fetching of a table of URLs.

URLs are spread evenly over tasks, and each task fetches its URLs through one
transport (connection reuse, a timeout, bounded retries with backoff, no
redirects). The task keeps its URLs in a queue by the time they are due, so a URL
that has to wait holds up no other, and a host is asked only every so often.

No response is tried again, and so is a reply with status 413, 429 or 503 that
carries ``Retry-After``, after that time; every other reply is final. A host that
asks for too long a wait is not asked again: the URL has failed. A URL that is
neither http nor https gets a single attempt. The result has the fetch snapshot's
shape, ``url, status, html, error, ok``: only status 200 succeeds, and a transport
failure is an ``error`` with a null status instead of a failed job.

The transport is injectable: any callable ``(url, timeout) -> (status, body,
retry_after)`` that raises on a transport error; ``retry_after`` is in seconds,
or null. The default uses the ``requests`` package
when it is installed.
"""

from __future__ import annotations

import heapq
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from typing import NamedTuple
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame

from ..functions.shipping import ship_with_tasks
from .snapshot import RETRY_STATUSES

ship_with_tasks(__name__)

FETCH_SCHEMA = "url string, status int, html string, error string, ok boolean"

Transport = Callable[[str, float], tuple[int, str, float | None]]

#: Bodies a task holds before it passes them on, and URLs that wait in its queue.
GROUP, WAITING = 16, 100_000


class Pace(NamedTuple):
    """How often and how long to try: retries of a URL, seconds before the first one (doubled each time),
    the longest wait that a host may ask for, and seconds between two requests of a task to one host."""

    retries: int = 3
    backoff: float = 1.0
    longest_wait: float = 300.0
    between: float = 0.0


class Reply(NamedTuple):
    url: str
    status: int | None
    html: str | None
    error: str | None
    ok: bool


def seconds_until(retry_after: str | None) -> float | None:
    """Seconds named by a Retry-After header: a number or an HTTP date; null if neither."""
    if not retry_after:
        return None
    if retry_after.strip().isdigit():
        return float(retry_after)
    try:
        when = parsedate_to_datetime(retry_after)
    except ValueError:
        return None
    return max(0.0, (when.replace(tzinfo=when.tzinfo or timezone.utc) - datetime.now(timezone.utc)).total_seconds())


def requests_transport() -> Transport:
    """A transport over one ``requests`` session per task; redirects are not followed."""
    state: dict = {}

    def get(url: str, timeout: float) -> tuple[int, str, float | None]:
        import requests

        session = state.get("session")
        if session is None:
            session = state["session"] = requests.Session()
        reply = session.get(url, timeout=timeout, allow_redirects=False)
        return reply.status_code, reply.text, seconds_until(reply.headers.get("Retry-After"))

    return get


def host_of(url: str) -> str:
    try:
        return urlsplit(url.strip()).netloc.lower()
    except ValueError:
        return ""


def fetch_in_turn(urls: Iterator[str], transport: Transport, timeout: float, pace: Pace, clock=time) -> Iterator[Reply]:
    """The final reply of every URL, in the order they come to an end.

    ``clock`` has ``monotonic`` and ``sleep``, as the module ``time``.
    """
    queue: list[tuple[float, int, str, int]] = []  # due, order of arrival, URL, attempts made
    free: dict[str, float] = {}  # when a host may be asked again
    arrived, more = 0, True
    while True:
        # URLs that have not been tried come before waiting for one that has.
        while more and len(queue) < WAITING and (not queue or queue[0][0] > clock.monotonic()):
            url = next(urls, None)
            more = url is not None
            if more:
                heapq.heappush(queue, (clock.monotonic(), arrived, url, 0))
                arrived += 1
        if not queue:
            return
        due, order, url, made = heapq.heappop(queue)
        host, now = host_of(url), clock.monotonic()
        if free.get(host, now) > max(due, now):
            heapq.heappush(queue, (free[host], order, url, made))
            continue
        if due > now:
            clock.sleep(due - now)
        status, body, error, wait = None, None, None, pace.backoff * 2**made
        try:
            status, body, asked = transport(url, timeout)
            wait = asked if status in RETRY_STATUSES else None
        except Exception as failure:
            error = f"{type(failure).__name__}: {failure}"
        now = clock.monotonic()
        if len(free) > WAITING:
            free = {name: at for name, at in free.items() if at > now}
        if pace.between:
            free[host] = now + pace.between
        web = url.lstrip().lower().startswith(("http://", "https://"))
        if wait is not None and made < pace.retries and web:
            if wait <= pace.longest_wait:
                if status is not None:  # the host itself asked to be left alone
                    free[host] = max(free.get(host, 0.0), now + wait)
                heapq.heappush(queue, (now + wait, order, url, made + 1))
                continue
            error = f"asked to wait {wait:.0f} seconds"
        ok = status == 200 and body is not None
        yield Reply(url, status, body if ok else None, error, ok)


def _fetch_partition(transport_factory, timeout: float, pace: Pace, clock):
    def table(replies: list[Reply]) -> pd.DataFrame:
        return pd.DataFrame(replies, columns=list(Reply._fields)).astype({"status": "Int32"})

    def run(batches):
        urls = (url for batch in batches for url in batch["url"])
        group = []
        for reply in fetch_in_turn(urls, transport_factory(), timeout, pace, clock):
            group.append(reply)
            if len(group) == GROUP:
                yield table(group)
                group = []
        if group:
            yield table(group)

    return run


def fetch_pages(urls: DataFrame, transport_factory: Callable[[], Transport] = requests_transport,
                timeout: float = 10.0, retries: int = 3, backoff: float = 1.0,
                partitions: int | None = None, longest_wait: float = 300.0, between: float = 0.0, clock=time) -> DataFrame:
    """Fetch each distinct URL once: url, status, html, error, ok.

    URLs are hash-partitioned over ``partitions`` tasks, so a site with most
    of the URLs keeps them all busy; each task leaves ``between`` seconds from one
    request to a host to the next. A host that asks for more than ``longest_wait``
    seconds of patience fails the URL.
    """
    spark = urls.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = urls.select("url").distinct().repartition(n, "url")
    pace = Pace(retries, backoff, longest_wait, between)
    return spread.mapInPandas(_fetch_partition(transport_factory, timeout, pace, clock), FETCH_SCHEMA)
