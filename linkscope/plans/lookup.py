"""Answering whole tables of lookup requests against a page store.

Each batch of requests sees the store as it was when the batch started:
answers are computed and checkpointed first, then fetched pages and model
answers are appended. A rerun of the same batch therefore finds every key it
fetched before in the store, and fetches and appends nothing.

"Fetching" reads a URL's latest fetch from the fetch log.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import model as M
from ..operators.pages import page_features
from ..operators.requests import deduplicated, requested_keys, unanswered_requests
from ..operators.store import storage_counts
from ..functions.keys import has_key, request_key
from ..schemas import FEATURE_COLUMNS
from ..session import materialised, scratch_dir
from ..sources import snapshot as S
from ..sources.store import PageStore
from ..sources.tables import lookup_requests, stored_appearances, stored_features, web_fetches
from .model import train_model


def _distinct_keys(requests: DataFrame, endpoint: str) -> DataFrame:
    return materialised(requested_keys(requests, [endpoint]).select(F.col("key").alias("url")).distinct())


def one_features_row(features: DataFrame) -> DataFrame:
    """url and the five measures of one stored row per URL (the smallest)."""
    best = features.groupBy("url").agg(F.min(F.struct(*FEATURE_COLUMNS)).alias("m"))
    return best.select("url", *[F.col(f"m.{c}").alias(c) for c in FEATURE_COLUMNS])


def features_for_keys(keys: DataFrame, store: PageStore, fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Measures for each key: stored if present, else measured from an ok fetch.

    Returns ``(answers, fetched)``: answers are url, five measures and
    source ('stored' or 'fetched'); fetched are the full features rows
    measured from the log, to be appended to the store. Of a store cut by URL,
    only the parts that hold a key are read.
    """
    hits = materialised(one_features_row(store.find("features", keys)).withColumn("source", F.lit("stored")))
    misses = keys.join(hits.select("url"), "url", "left_anti")
    pages = S.pages_of(S.latest_outcomes(fetches).join(misses, "url", "left_semi"), fetches)
    # Saved before anything is derived from them, so no page is fetched or parsed twice.
    fetched = materialised(page_features(pages))
    answers = hits.unionByName(
        fetched.select("url", *FEATURE_COLUMNS).withColumn("source", F.lit("fetched"))
    )
    return answers, fetched


def answer_feature_requests(requests: DataFrame, store: PageStore, fetches: DataFrame) -> DataFrame:
    """Answer every 'features' request of the batch; append fetched pages.

    One row per distinct non-empty key that can be answered; keys that are
    neither stored nor fetched well are refused, and their requests are
    written with the reason as the store's ``rejections``.
    """
    keys = _distinct_keys(requests, "features")
    answers, fetched = features_for_keys(keys, store, fetches)
    answers = materialised(answers)
    refused = unanswered_requests(requests.where(F.col("endpoint") == "features"), answers)
    store.replace("rejections", refused)
    store.append("features", fetched)
    return answers


def one_answer(answers: DataFrame) -> DataFrame:
    """url and one stored count per URL (the largest)."""
    return answers.groupBy("url").agg(F.max("appearances").alias("appearances"))


def answer_prediction_requests(requests: DataFrame, store: PageStore, fetches: DataFrame) -> DataFrame:
    """Answer every 'prediction' request of the batch.

    A stored count (observed or predicted) wins, with source 'stored';
    otherwise the key's features (stored or fetched) are scored by the
    store's model, with source 'model'. The model is loaded only when some
    key needs it. Fetched features rows are appended to the features table;
    each model answer is appended, truncated toward zero, to the predictions
    table, never to the observed counts.
    """
    keys = _distinct_keys(requests, "prediction")
    counted = materialised(one_answer(store.find_answers(keys)))
    stored = counted.select(
        "url", F.col("appearances").cast("double").alias("prediction"), F.lit("stored").alias("source")
    )
    uncounted = materialised(keys.join(counted.select("url"), "url", "left_anti"))
    measured, fetched = features_for_keys(uncounted, store, fetches)
    measured = materialised(measured)
    if measured.isEmpty():
        result = materialised(stored)
    else:
        model = store.load_model()
        scored = M.score(model, measured).select(
            "url", "prediction", F.lit("model").alias("source")
        )
        result = materialised(stored.unionByName(scored))
    store.append("features", fetched)
    store.append("predictions", prediction_rows(result))
    return result


def prediction_rows(answers: DataFrame) -> DataFrame:
    """Model answers as stored counts: url and the prediction truncated to bigint."""
    return answers.where(F.col("source") == "model").select(
        "url", F.col("prediction").cast("bigint").alias("appearances")
    )


def _lookup_store(spark: SparkSession, folder: str, purpose: str) -> PageStore:
    given = {"features": stored_features(spark, folder), "appearances": stored_appearances(spark, folder)}
    return PageStore(spark, scratch_dir(spark, purpose), given)


def lookup_features(spark: SparkSession, folder: str) -> DataFrame:
    """All features requests answered in one batch; new rows are kept beside the store."""
    store = _lookup_store(spark, folder, "lookup-features")
    return answer_feature_requests(lookup_requests(spark, folder), store, web_fetches(spark, folder))


def _predict(spark: SparkSession, folder: str, purpose: str) -> tuple[DataFrame, PageStore]:
    store = _lookup_store(spark, folder, purpose)
    train_model(store.read("features"), store.read("appearances"), store)
    answers = answer_prediction_requests(lookup_requests(spark, folder), store, web_fetches(spark, folder))
    return answers, store


def lookup_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """All prediction requests answered in one batch: stored count or model."""
    answers, _ = _predict(spark, folder, "lookup-predictions")
    return answers


def prediction_writeback(spark: SparkSession, folder: str) -> DataFrame:
    """The truncated model answers, as stored in the predictions table."""
    _, store = _predict(spark, folder, "prediction-writeback")
    return store.read("predictions")


def answer_requests(requests: DataFrame, store: PageStore, fetches: DataFrame) -> DataFrame:
    """One reply per request: request_id, endpoint, status, JSON body and error.

    'features' and 'prediction' requests are answered as by the functions above
    or refused with status 400; 'storage-count' gives the rows stored before the
    batch; other endpoints give 404. A page that several endpoints ask for is
    fetched once. Fetched pages and model answers are then appended to the store.
    """
    asked, guessed = (_distinct_keys(requests, endpoint) for endpoint in ("features", "prediction"))
    counted = materialised(one_answer(store.find_answers(guessed)))
    uncounted = materialised(guessed.join(counted, "url", "left_anti"))
    measured, fetched = features_for_keys(materialised(asked.union(uncounted).distinct()), store, fetches)
    measured = materialised(measured)
    unknown = measured.join(uncounted, "url", "left_semi")
    if unknown.isEmpty():
        scored = unknown.select("url", F.lit(None).cast("double").alias("prediction"))
    else:
        scored = materialised(M.score(store.load_model(), unknown).select("url", "prediction"))

    def replies(endpoint: str, rows: DataFrame, **body) -> DataFrame:
        text = F.to_json(F.struct(*[column.alias(name) for name, column in body.items()]))
        return rows.select(F.lit(endpoint).alias("endpoint"), F.col("url").alias("key"), text.alias("body"))

    answers = materialised(
        replies("features", measured.join(asked, "url", "left_semi"), url=F.col("url"), features=F.array(*FEATURE_COLUMNS))
        .union(replies("prediction", counted, prediction=F.col("appearances")))
        .union(replies("prediction", scored, prediction=F.col("prediction")))
    )
    stored = F.lit(json.dumps(storage_counts(store.read("appearances"), store.read("features")).first().asDict()))

    once = deduplicated(requests, ["request_id", "endpoint", "url"]).withColumn("key", request_key("url"))
    lookup = F.col("endpoint").isin("features", "prediction")
    keyed = F.coalesce(lookup & has_key("key"), F.lit(False))
    found = F.col("body").isNotNull()
    looked_up = once.where(keyed).join(answers, ["endpoint", "key"], "left").select(
        "request_id", "endpoint", F.when(found, 200).otherwise(400).alias("status"), "body",
        F.when(~found, "Error: url did not return status code 200").alias("error"),
    )
    counts = F.col("endpoint") == "storage-count"
    others = once.where(~keyed).select(
        "request_id", "endpoint", F.when(counts, 200).when(lookup, 400).otherwise(404).alias("status"),
        F.when(counts, stored).alias("body"), F.when(lookup, "Error: `url` querystring parameter missing").alias("error"),
    )
    result = materialised(looked_up.union(others))
    store.append("features", fetched)
    store.append("predictions", scored.select("url", F.col("prediction").cast("bigint").alias("appearances")))
    return result


def answer_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """The whole request log answered in one batch, refusals included."""
    store = _lookup_store(spark, folder, "answer-requests")
    train_model(store.read("features"), store.read("appearances"), store)
    return answer_requests(lookup_requests(spark, folder), store, web_fetches(spark, folder))
