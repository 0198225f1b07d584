"""Declared schemas of the input tables and of the tables linkscope writes.

Reads always use these schemas, so a missing or extra Parquet column is an
error at plan time instead of a silent change of meaning.
"""

from pyspark.sql import types as T

WEB_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
])

CRAWL_REQUESTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("urls", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

# The five model inputs, in the order the model and the JSON export use.
FEATURE_COLUMNS = [
    "characters_count",
    "images_count",
    "links_count",
    "url_length",
    "words_count",
]

REJECTIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("reason", T.StringType()),
])

EVALUATIONS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("test_rmse", T.DoubleType()),
])

FEATURES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("links", T.ArrayType(T.StringType())),
    ]
    + [T.StructField(c, T.IntegerType()) for c in FEATURE_COLUMNS]
)

APPEARANCES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("appearances", T.LongType()),
])

TABLES = {
    "web_fetches": WEB_FETCHES,
    "crawl_requests": CRAWL_REQUESTS,
    "lookup_requests": LOOKUP_REQUESTS,
    "stored_features": FEATURES,
    "stored_appearances": APPEARANCES,
}
