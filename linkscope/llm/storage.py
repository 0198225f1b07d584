"""Reading corpus tables, keeping intermediate ones in shared storage, and choosing rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from ..session import scratch_dir
from ..sources.tables import table_path

#: Name of the row key inside the operators, which work on their own columns.
ROW_KEY = "row_key"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, purpose: str, group_rows: int | None = None) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read from there.

    Later steps do not repeat its work, and a lost executor costs nothing. Where
    rows hold megabytes, ``group_rows`` limits how many are read at a time.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    options = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    df.write.options(compression="zstd", **options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def query_blocks(queries: DataFrame, size: Column, most: int) -> Iterator[pa.Table]:
    """``queries`` in blocks of about ``most`` bytes by ``size``, each small enough to hand to all tasks; one at least."""
    keyed, key = with_row_key(queries)
    parts = max(1, -(-(keyed.agg(F.sum(size)).first()[0] or 0) // most))
    for part in range(parts):
        yield keyed.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part).drop(key).toArrow()


def where_text(docs: DataFrame, keep: Callable[[bytes | None], bool]) -> DataFrame:
    """The rows of ``docs`` for whose UTF-8 text ``keep`` is true, with all their columns."""
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([keep(t) for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored, with a new column that numbers its rows, and that column's name.

    The number tells all rows apart, also where doc_id is null or repeats.
    """
    name = ROW_KEY
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "keyed-rows"), name


def where_row(keyed: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose number in ``key`` is a row key of ``rows``, without that column."""
    return keyed.join(rows.select(F.col(ROW_KEY).alias(key)), key, "left_semi").drop(key)


ship_with_tasks(__name__)
