"""In-link counts maintained as fetches arrive, each page by its latest fetch.

Of each batch of rows only a page's newest fetch is scanned, and a per-page
state (``applyInPandasWithState`` keyed by page url) remembers the page's
latest fetch and its link list. When
a newer fetch of the page arrives, the state emits -1 for each old link
element and +1 for each new one; a late row with an older ``fetched_at`` or a
repeated delivery changes nothing. A page whose latest fetch is not ok
contributes no links. The deltas go to an exactly-once file sink; summing
them per target gives the current in-link counts.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.links import project_links
from ..functions.markup import scan_markup
from ..functions.shipping import ship_with_tasks
from ..sources.snapshot import is_ok

ship_with_tasks(__name__)

DELTA_SCHEMA = "target string, delta long"
STATE_SCHEMA = "fetched_at long, fetch_id long, links array<string>"


def _apply_fetches(key, batches, state: GroupState):
    best = None
    for pdf in batches:
        top = pdf.sort_values(["fetched_at", "fetch_id"]).iloc[-1]
        candidate = (int(top["fetched_at"]), int(top["fetch_id"]), top["links"])
        if best is None or candidate[:2] > best[:2]:
            best = candidate
    old_key, old_links = None, []
    if state.exists:
        fetched_at, fetch_id, links = state.get
        old_key, old_links = (fetched_at, fetch_id), list(links)
    if best is None or (old_key is not None and best[:2] <= old_key):
        return
    new_links = [] if best[2] is None else list(best[2])
    change = Counter(new_links)
    change.subtract(Counter(old_links))
    state.update((best[0], best[1], new_links))
    rows = [(t, d) for t, d in change.items() if d != 0]
    if rows:
        yield pd.DataFrame(rows, columns=["target", "delta"])


def _newest_per_url(batches):
    """The newest fetch of each url in every Arrow batch.

    Only a page's newest fetch can change its links, so a page polled constantly
    sends one row, and one body to scan, per batch to the per-page state. Bodies stay
    in Arrow's memory; as Python text they would take up to four times as much.
    """
    for batch in batches:
        keys = batch.select(["url", "fetched_at", "fetch_id"]).to_pandas()
        newest = keys.sort_values(["fetched_at", "fetch_id"]).drop_duplicates("url", keep="last")
        yield batch.take(pa.array(newest.index))


def link_deltas(fetches: DataFrame) -> DataFrame:
    """Streaming (target, delta) rows from a stream of web fetches."""
    slim = fetches.select(
        "url",
        F.unix_micros("fetched_at").alias("fetched_at"),
        "fetch_id",
        "status",
        "html",
    )
    newest = slim.mapInArrow(_newest_per_url, slim.schema)
    links = F.when(is_ok(), project_links(F.col("url"), scan_markup("html").getField("hrefs")))
    parsed = newest.select("url", "fetched_at", "fetch_id", links.alias("links"))
    return parsed.groupBy("url").applyInPandasWithState(
        _apply_fetches, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start(fetches: DataFrame, out_root: str, available_now: bool = True) -> StreamingQuery:
    """Start the query; deltas land in ``<out_root>/deltas``."""
    writer = (
        link_deltas(fetches)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .option("path", f"{out_root}/deltas")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """url and appearances summed from the committed deltas; zero counts dropped."""
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(f"{out_root}/deltas")
    return (
        deltas.groupBy(F.col("target").alias("url"))
        .agg(F.sum("delta").alias("appearances"))
        .where(F.col("appearances") > 0)
    )
