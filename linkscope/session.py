"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "linkscope") -> SparkSession:
    """A session with the settings linkscope's plans are tuned for.

    AQE stays on so shuffle partitions coalesce toward 128 MiB and skewed
    join partitions split at run time, and joins hash a side measured small
    enough instead of sorting both; timestamps are handled in UTC.
    Streaming state lives in RocksDB, so per-key state (such as every
    request id already counted) spills to local disk instead of filling
    executor memory, and is checkpointed with the query.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "128m")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep restartable state write there, so that the
    files survive the loss of any executor. A local session without the
    setting gets a fresh temporary folder; a cluster session must set it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="linkscope-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's files."""
    return f"{checkpoint_root(spark)}/linkscope/{purpose}-{uuid.uuid4().hex[:12]}"


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from shared storage, which outlives any executor.

    Readers load only the columns they use.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "rows")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
