"""Features requests answered continuously, each missing page fetched once.

Streaming state holds every key seen so far, so each key reaches a micro-batch
once, when it is first requested. It is then answered from the initial store when
that holds the key (source 'stored'), otherwise from an ok snapshot fetch (source
'fetched'), whose features row is kept as an addition to the store. Requests for
keys that neither has are refused, each time they come.

The initial store and the outcomes of all fetches are written once, cut by URL
(``sources.url_parts``), and a batch reads only the parts that hold its keys. It
never reads what earlier batches wrote, so its work does not grow with them.

Appended rows, answers and rejected requests are written as the batch's own
write-once folders. A batch replayed after a crash gets the same keys from the
restored state and produces the same rows, and readers take one attempt per
batch: each fetched key lands in the store exactly once, across restarts and
repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.keys import has_key, request_key
from ..operators.pages import page_features
from ..operators.requests import unanswered_requests
from ..plans.lookup import one_features_row
from ..schemas import FEATURE_COLUMNS
from ..session import materialised
from ..sources.files import Files
from ..sources.snapshot import latest_outcomes, pages_of
from ..sources.url_parts import read_parts, rows_of, write_parts
from .common import read_batches, write_batch

ANSWERS_SCHEMA = (
    "url string, characters_count int, images_count int, links_count int, "
    "url_length int, words_count int, source string, batch_id long"
)
REJECTED_SCHEMA = "request_id long, endpoint string, url string, reason string, batch_id long"


def _appended_schema():
    return T.StructType(schemas.FEATURES.fields + [T.StructField("batch_id", T.LongType())])


def _kept_by_url(table: DataFrame, path: str) -> DataFrame:
    """``table`` as it was when ``path`` was first used, cut by URL."""
    spark = table.sparkSession
    return read_parts(spark, Files(spark).write_once(path, lambda attempt: write_parts(table, attempt)), table.schema)


def with_new_keys(requests: DataFrame) -> DataFrame:
    """The stream's features requests, and a row with just the ``key`` when a key is first requested."""
    asked = requests.where(F.col("endpoint") == "features").select("request_id", "endpoint", "url")
    keys = asked.select(request_key("url").alias("key")).where(has_key("key")).dropDuplicates(["key"])
    return asked.unionByName(keys, allowMissingColumns=True)


def start(requests: DataFrame, initial_features: DataFrame, fetches: DataFrame, out_root: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the query. ``initial_features`` and ``fetches`` are batch frames.

    Both are read as they were when the output folder was first used.
    """
    initial = _kept_by_url(one_features_row(initial_features), f"{out_root}/initial_features")
    outcomes = _kept_by_url(latest_outcomes(fetches), f"{out_root}/outcomes")

    def answer(batch: DataFrame, batch_id: int) -> None:
        rows = materialised(batch)  # the state behind the batch is worked out once
        asked = rows.where("key IS NULL").select("request_id", "endpoint", "url")
        fresh = rows.where("key IS NOT NULL").select(F.col("key").alias("url"))
        keys = materialised(asked.select(request_key("url").alias("url")).where(has_key("url")).distinct())

        known = materialised(rows_of(initial, keys))
        fetched_well = materialised(rows_of(outcomes, keys).where("ok").join(known, "url", "left_anti"))
        answerable = known.select("url").unionByName(fetched_well.select("url"))
        write_batch(unanswered_requests(asked, answerable), f"{out_root}/rejected", batch_id)

        fetched = materialised(page_features(pages_of(fetched_well.join(fresh, "url", "left_semi"), fetches)))
        write_batch(fetched, f"{out_root}/appended_features", batch_id)
        stored = known.join(fresh, "url", "left_semi").withColumn("source", F.lit("stored"))
        measured = fetched.select("url", *FEATURE_COLUMNS).withColumn("source", F.lit("fetched"))
        write_batch(stored.unionByName(measured), f"{out_root}/answers", batch_id)

    writer = (
        with_new_keys(requests).writeStream.option("checkpointLocation", f"{out_root}/_checkpoint")
        .foreachBatch(answer)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def answers(spark: SparkSession, out_root: str) -> DataFrame:
    """Every answered key with its first answer."""
    rows = read_batches(spark, f"{out_root}/answers", ANSWERS_SCHEMA)
    first = rows.groupBy("url").agg(
        F.min_by(F.struct(*FEATURE_COLUMNS, "source"), "batch_id").alias("a")
    )
    return first.select("url", *[F.col(f"a.{c}").alias(c) for c in [*FEATURE_COLUMNS, "source"]])


def rejected(spark: SparkSession, out_root: str) -> DataFrame:
    """Every rejected request once, however often it was delivered."""
    rows = read_batches(spark, f"{out_root}/rejected", REJECTED_SCHEMA)
    return rows.groupBy("request_id").agg(
        F.min_by(F.struct("endpoint", "url", "reason"), "batch_id").alias("r")
    ).select("request_id", "r.endpoint", "r.url", "r.reason")


def appended_features(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/appended_features", _appended_schema())
