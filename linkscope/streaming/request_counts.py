"""Requests per URL per UTC hour, counted continuously, late rows included.

Requests are deduplicated by ``request_id`` and keyed as in batch lookups;
counts are kept per (hour window, key) in streaming state with no watermark,
so a row however late still updates its window. Every micro-batch's updated
counts are written as that batch's folder of a change table; a window's
current count is its row in the latest batch that updated it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.keys import has_key, request_key
from .common import read_batches, write_batch


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Streaming counts per (hour window, key) of distinct request_ids."""
    slim = requests.select("request_id", "url", "requested_at")
    keyed = slim.dropDuplicates(["request_id"]).withColumn("key", request_key("url"))
    return (
        keyed.where(has_key("key"))
        .groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), F.col("key").alias("url"))
        .agg(F.count("*").alias("requests"))
    )


def start(requests: DataFrame, out_root: str, available_now: bool = True) -> StreamingQuery:
    changes = f"{out_root}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    writer = (
        hourly_counts(requests)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """window_start, url and requests as of the latest committed batch."""
    changes = read_batches(
        spark, f"{out_root}/changes", "window_start timestamp, url string, requests long, batch_id long"
    )
    latest = changes.groupBy("window_start", "url").agg(
        F.max_by("requests", "batch_id").alias("requests")
    )
    return latest
