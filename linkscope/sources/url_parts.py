"""Tables cut into folders by a hash of their URL, for looking up a few URLs.

Looking up a small batch then reads only the folders that its URLs fall into: Spark
finds them at run time from the batch itself (dynamic partition pruning). The
number of folders is part of their column's name, so tables with different numbers
can be read side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .files import Files

PART = "url_part_of_"


def _with_part(df: DataFrame, column: str) -> DataFrame:
    parts = int(column.removeprefix(PART))
    return df.withColumn(column, F.pmod(F.xxhash64("url"), F.lit(parts)).cast("int"))


def part_column(spark: SparkSession, path: str) -> str | None:
    """The column that the table at ``path`` is cut by, or None."""
    return next((child.split("=")[0] for child in Files(spark).children(path) if child.startswith(PART)), None)


def write_parts(df: DataFrame, path: str, parts: int | None = None) -> None:
    """Add ``df``, which has a ``url``, to the table at ``path``.

    A new table gets ``parts`` folders, by default as many as shuffles have
    partitions. Rows move once, and Spark splits a folder's rows over tasks where
    one URL has very many.
    """
    spark = df.sparkSession
    column = part_column(spark, path) or f"{PART}{parts or int(spark.conf.get('spark.sql.shuffle.partitions'))}"
    _with_part(df, column).hint("rebalance", column).write.mode("append").partitionBy(column).parquet(path)


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``: ``schema`` and, if it is cut, the column it is cut by."""
    column = part_column(spark, path)
    return spark.read.schema(StructType([*schema.fields, StructField(column, IntegerType())]) if column else schema).parquet(path)


def rows_of(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` whose url is among the ``url`` of ``keys``, without the column it is cut by.

    ``keys`` should be stored, so that Spark knows its size and can prune by it.
    """
    columns = [c for c in table.columns if c.startswith(PART)]
    # Spark prunes only by tables that some comparison has filtered; every URL passes this one.
    keys = keys.select("url").where(F.length("url") >= 0)
    for column in columns:
        keys = _with_part(keys, column)
    return table.join(keys, ["url", *columns], "left_semi").drop(*columns)
