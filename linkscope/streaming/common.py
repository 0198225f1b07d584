"""Helpers shared by the streaming jobs.

Micro-batch outputs are write-once: every attempt at batch N writes a new
folder ``batch-<N>-<id>`` holding a ``batch_id`` column, and readers take one
committed attempt per batch. A batch replayed after a failure produces the
same rows again (it reads only earlier batches), so whichever attempt is read
gives the same result, and nothing written earlier is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write ``df`` with its ``batch_id`` as a new attempt folder of the table."""
    path = f"{table_path}/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(path)


def committed_batches(spark: SparkSession, table_path: str, before: int | None = None) -> list[str]:
    """One committed attempt folder per batch (optionally only batches < ``before``)."""
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    chosen: dict[int, str] = {}
    for status in sorted(fs.listStatus(p), key=lambda st: st.getPath().getName()):
        name = status.getPath().getName()
        if not name.startswith("batch-"):
            continue
        batch = int(name.split("-")[1])
        if before is not None and batch >= before:
            continue
        if batch not in chosen and fs.exists(status.getPath().suffix("/_SUCCESS")):
            chosen[batch] = f"{table_path}/{name}"
    return [chosen[b] for b in sorted(chosen)]


def read_batches(spark: SparkSession, table_path: str, schema, before: int | None = None) -> DataFrame:
    """Rows of every committed batch of a table (optionally only batches < ``before``)."""
    paths = committed_batches(spark, table_path, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
