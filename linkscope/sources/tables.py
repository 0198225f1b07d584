"""Reading the input tables of a table folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from .files import Files


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the schema declared for ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def web_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_fetches")


def crawl_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_requests")


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_requests")


def stored_features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_features")


def stored_appearances(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_appearances")


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` read as a stream, new files as they land.

    A table is either a folder of part files, streamed as it is, or one file
    that shares its folder with others and is picked out by its name.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if Files(spark).is_folder(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
