"""Crawl requests run as they are submitted, each run exactly once.

Every micro-batch crawls its requests whose ``run_id`` no earlier batch
completed (a ledger of completed runs, written once per batch), with the
batch crawl of :mod:`linkscope.operators.crawl`. Each batch writes its
outputs and its resumable level state under folders of its own. A batch
replayed after a crash finds its committed levels and outputs and goes on
from there, so every run's pages and counts are written once, across
restarts and resubmissions, and nothing is ever overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import crawl as C
from ..sources.files import Files
from .common import read_batches, write_batch

LEDGER_SCHEMA = "run_id long, batch_id long"


def start(requests: DataFrame, fetches: DataFrame, out_root: str, available_now: bool = True) -> StreamingQuery:
    """Start the query; crawl outputs land in ``<out_root>/runs``.

    Each batch crawls the pages in ``fetches`` as they are when it first runs.
    """
    spark = requests.sparkSession
    ledger = f"{out_root}/ledger"

    def run(batch: DataFrame, batch_id: int) -> None:
        todo = batch.dropDuplicates(["run_id"])
        done = read_batches(spark, ledger, LEDGER_SCHEMA, before=batch_id)
        todo = todo.join(done.select("run_id"), "run_id", "left_anti")
        todo = todo.checkpoint(eager=True)
        C.crawl(
            spark,
            todo,
            fetches,
            out_root=f"{out_root}/runs/{batch_id:012d}",
            state_root=f"{out_root}/state/{batch_id:08d}",
        )
        write_batch(todo.select("run_id"), ledger, batch_id)

    writer = (
        requests.writeStream.option("checkpointLocation", f"{out_root}/_checkpoint")
        .foreachBatch(run)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def results(spark: SparkSession, out_root: str) -> C.CrawlOutput:
    """Pages, counts and attempts of every run crawled so far."""
    batches = [C.read_output(spark, f"{out_root}/runs/{name}") for name in Files(spark).children(f"{out_root}/runs")]
    schemas = {
        "features": C.CRAWL_FEATURES_SCHEMA,
        "appearances": C.CRAWL_APPEARANCES_SCHEMA,
        "attempts": C.ATTEMPTS_SCHEMA,
    }

    def union(name: str) -> DataFrame:
        frames = [getattr(b, name) for b in batches]
        return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schemas[name])

    return C.CrawlOutput(union("features"), union("appearances"), union("attempts"))
