"""The in-link count model: split, fit, score and evaluate.

A regression random forest maps the five page measures (unscaled, in the
order of ``FEATURE_COLUMNS``) to the in-link count. The split is a hash of
the URL, so it is reproducible and independent of partitioning: a URL is for
training when the first 8 hex digits of md5(url || ':' || seed), read as an
unsigned integer, modulo 10 are below 7.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FEATURE_COLUMNS

LABEL = "appearances"


class EmptyTrainingSetError(ValueError):
    """Raised instead of fitting a model on no rows."""


def split_tenth(url: str = "url", seed: int = 42):
    """The tenth, 0 to 9, that a URL belongs to, from the md5 hash rule."""
    digest = F.md5(F.concat(F.col(url), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 10


def split_part(url: str = "url", seed: int = 42, train_tenths: int = 7):
    """'train' or 'test' for a URL."""
    return F.when(split_tenth(url, seed) < train_tenths, F.lit("train")).otherwise(F.lit("test"))


def assign_split(rows: DataFrame, seed: int = 42) -> DataFrame:
    return rows.withColumn("part", split_part("url", seed))


def split_summary(rows: DataFrame, seed: int = 42) -> DataFrame:
    """url, part and the number of rows with that url."""
    return (
        assign_split(rows, seed)
        .groupBy("url", "part")
        .agg(F.count("*").alias("rows"))
    )


def forest_pipeline(num_trees: int = 20, max_depth: int = 5, seed: int = 42,
                    feature_cols: list[str] | None = None) -> Pipeline:
    cols = feature_cols or FEATURE_COLUMNS
    assembler = VectorAssembler(inputCols=cols, outputCol="features_vector")
    forest = RandomForestRegressor(
        featuresCol="features_vector",
        labelCol=LABEL,
        predictionCol="prediction",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
    )
    return Pipeline(stages=[assembler, forest])


def _stable_order(rows: DataFrame, partitions: int) -> DataFrame:
    """Fix partitioning and row order so bootstrapping is reproducible.

    Rows are hashed on every training column, not on url alone, so the
    many rows of one heavily repeated url spread over all partitions.
    """
    cols = ["url", LABEL, *FEATURE_COLUMNS]
    return rows.repartition(partitions, *cols).sortWithinPartitions(*cols)


def fit_forest(train: DataFrame, num_trees: int = 20, max_depth: int = 5, seed: int = 42,
               partitions: int | None = None, feature_cols: list[str] | None = None) -> PipelineModel:
    """Fit the forest on training rows; an empty training part is an error.

    Rows are hash-partitioned on all their columns into ``partitions``
    (default: the session's shuffle partitions) and sorted, so bootstrapping, and with it
    the forest, is reproducible for a fixed partition count.
    """
    if partitions is None:
        partitions = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if train.isEmpty():
        raise EmptyTrainingSetError(
            "the training part is empty: no stored features row has a stored in-link count"
        )
    prepared = _stable_order(train.withColumn(LABEL, F.col(LABEL).cast("double")), partitions)
    return forest_pipeline(num_trees, max_depth, seed, feature_cols).fit(prepared)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds a double ``prediction``; drops the assembled vector."""
    return model.transform(rows).drop("features_vector")


def rmse(predictions: DataFrame, prediction: str = "prediction", label: str = LABEL) -> DataFrame:
    """One row: rows and the root mean squared error."""
    err = F.col(prediction) - F.col(label)
    return predictions.agg(
        F.count("*").alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def mean_model_rmse(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Baseline: predict every test count with the mean training label.

    One row: train_rows, test_rows, train_mean and rmse (null when either
    part is empty). The training count and mean are one aggregate brought
    to the driver and applied to the test rows as literals, so no join is
    needed.
    """
    parts = assign_split(rows, seed)
    y = F.col(LABEL).cast("double")
    train = parts.where(F.col("part") == "train").agg(F.count("*"), F.avg(y)).first()
    train_rows, train_mean = int(train[0]), train[1]
    mean = F.lit(train_mean).cast("double")
    test = parts.where(F.col("part") == "test").agg(
        F.count("*").alias("test_rows"),
        F.sqrt(F.avg((mean - y) ** 2)).alias("rmse"),
    )
    both = (F.lit(train_rows) > 0) & (F.col("test_rows") > 0)
    return test.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        "test_rows",
        F.when(both, mean).alias("train_mean"),
        F.when(both, F.col("rmse")).alias("rmse"),
    )


def conformal_bounds(scored: DataFrame, calibration: DataFrame, share: float = 0.9) -> DataFrame:
    """Adds ``lower`` and ``upper``, between which the true count lies for about ``share`` of new rows.

    Split-conformal prediction: ``calibration`` has the model's predictions for
    labelled rows that it was not fitted on. Their errors, relative to one more than
    the prediction, tell how far a new row may be off. With too few of them for the
    share, both bounds are null.
    """
    size = F.col("prediction") + 1
    far = calibration.select((F.abs(F.col(LABEL) - F.col("prediction")) / size).alias("far"))
    n = far.count()
    rank = math.ceil(share * (n + 1))
    # The summary may miss the rank by n / accuracy, so that much is added.
    accuracy = 10_000
    reach = far.agg(F.percentile_approx("far", min(1.0, rank / n + 1 / accuracy), accuracy)).first()[0] if 0 < rank <= n else None
    off = F.lit(reach).cast("double") * size
    none_below = F.greatest(F.col("prediction") - off, F.least(F.col("prediction"), F.lit(0.0)))
    return scored.withColumn("lower", F.when(off.isNotNull(), none_below)).withColumn("upper", F.col("prediction") + off)


#: Chances that a row occurs at most 0, 1, 2, ... times in a resample: a Poisson distribution with mean 1.
OCCURS = [math.exp(-1) * sum(1 / math.factorial(i) for i in range(k + 1)) for k in range(16)]


def bootstrap_rmse(scored: DataFrame, predictions: list[str], resamples: int = 1000, level: float = 0.95) -> dict[str, tuple]:
    """(rmse, low, high) of each prediction column against the label, with a confidence interval.

    Every resample gives each row a weight drawn from a hash of its url, so one pass
    makes them all, with the same result for any order and partitioning, and all
    columns meet the same resamples. Without rows, all three are None.
    """
    number = F.explode(F.sequence(F.lit(0), F.lit(resamples)))
    errors = [((F.col(p) - F.col(LABEL)) ** 2).alias(f"error{i}") for i, p in enumerate(predictions)]
    drawn = F.pmod(F.xxhash64("url", "resample"), F.lit(1 << 52)) / float(1 << 52)
    times = sum(((drawn >= chance).cast("int") for chance in OCCURS[1:]), (drawn >= OCCURS[0]).cast("int"))
    weighted = scored.select("url", *errors, number.alias("resample")).withColumn("times", F.when(F.col("resample") == 0, 1).otherwise(times))
    means = [F.sqrt(F.sum(F.col("times") * F.col(f"error{i}")) / F.nullif(F.sum("times"), F.lit(0))) for i in range(len(predictions))]
    rows = weighted.groupBy("resample").agg(*[m.alias(f"rmse{i}") for i, m in enumerate(means)]).orderBy("resample").collect()
    if not rows:
        return {p: (None, None, None) for p in predictions}
    tails = [(1 - level) / 2, (1 + level) / 2]
    found = {}
    for i, name in enumerate(predictions):
        drawn = [r[f"rmse{i}"] for r in rows[1:] if r[f"rmse{i}"] is not None] or [rows[0][f"rmse{i}"]]
        found[name] = (rows[0][f"rmse{i}"], *(float(q) for q in np.quantile(drawn, tails)))
    return found
