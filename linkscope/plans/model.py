"""Jobs that train, save, reload and apply the in-link count model."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import model as M
from ..operators.crawl import crawl
from ..operators.history import page_history
from ..operators.links import link_appearances
from ..operators.pages import page_features
from ..operators.store import training_set as join_training_set
from ..schemas import EVALUATIONS, FEATURE_COLUMNS
from ..session import materialised, scratch_dir
from ..sources import snapshot as S
from ..sources.store import PageStore
from ..sources.tables import crawl_requests, stored_appearances, stored_features, web_fetches

SPLIT_SQL = """
CASE WHEN ('0x' || substr(md5(url || ':42'), 1, 8))::BIGINT % 10 < 7 THEN 'train' ELSE 'test' END
"""

_TRAINING_SET_SQL = """
SELECT f.url, a.appearances FROM stored_features f JOIN stored_appearances a ON a.url = f.url
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT url, {SPLIT_SQL} AS part, count(*) AS rows FROM ({_TRAINING_SET_SQL}) t GROUP BY url
"""

MEAN_MODEL_RMSE_SQL = f"""
WITH t AS (SELECT appearances, {SPLIT_SQL} AS part FROM ({_TRAINING_SET_SQL}) s),
m AS (SELECT count(*) AS train_rows, avg(appearances::DOUBLE) AS train_mean FROM t WHERE part = 'train'),
e AS (SELECT count(*) AS test_rows, sqrt(avg(power((SELECT train_mean FROM m) - appearances, 2))) AS rmse
      FROM t WHERE part = 'test')
SELECT train_rows, test_rows,
       CASE WHEN train_rows > 0 AND test_rows > 0 THEN train_mean END AS train_mean,
       CASE WHEN train_rows > 0 AND test_rows > 0 THEN rmse END AS rmse
FROM m, e
"""


@dataclass
class TrainingReport:
    """A fitted model, where it was saved, its test predictions and error."""

    model: PipelineModel
    model_path: str
    test_predictions: DataFrame
    test_rmse: float | None


def train_model(features: DataFrame, appearances: DataFrame, store: PageStore,
                num_trees: int = 20, max_depth: int = 5, seed: int = 42,
                feature_cols: list[str] | None = None) -> TrainingReport:
    """Fit on the training part of the stored rows, save, and score the test part.

    The model sees ``feature_cols``, all five measures unless given. Its test
    error is kept in the store's ``evaluations``.
    """
    rows = M.assign_split(join_training_set(features, appearances), seed)
    model = M.fit_forest(rows.where(F.col("part") == "train").drop("part"),
                         num_trees=num_trees, max_depth=max_depth, seed=seed, feature_cols=feature_cols)
    path = store.save_model(model)
    test = rows.where(F.col("part") == "test").drop("part")
    predictions = M.score(model, test).select("url", "appearances", "prediction")
    err = M.rmse(predictions).first()
    store.append("evaluations", features.sparkSession.createDataFrame([(path, *err)], EVALUATIONS))
    logging.getLogger("linkscope").info(
        "forest saved to %s; test rows %s, test RMSE %s", path, err["rows"], err["rmse"]
    )
    return TrainingReport(model, path, predictions, err["rmse"])


def _train(spark: SparkSession, folder: str, purpose: str) -> tuple[TrainingReport, PageStore]:
    store = PageStore(spark, scratch_dir(spark, purpose))
    report = train_model(stored_features(spark, folder), stored_appearances(spark, folder), store)
    return report, store


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each training URL's part (train/test) and its number of rows."""
    rows = join_training_set(stored_features(spark, folder), stored_appearances(spark, folder))
    return M.split_summary(rows).select("url", "part", "rows")


def mean_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of predicting every test count with the mean training label."""
    rows = join_training_set(stored_features(spark, folder), stored_appearances(spark, folder))
    return M.mean_model_rmse(rows)


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save the model, and return its predictions on the test rows."""
    report, _ = _train(spark, folder, "train-forest")
    return report.test_predictions


def evaluate_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the forest next to the mean predictor's error."""
    report, _ = _train(spark, folder, "evaluate-rmse")
    rows = join_training_set(stored_features(spark, folder), stored_appearances(spark, folder))
    mean_rmse = M.mean_model_rmse(rows).first()["rmse"]
    return M.rmse(report.test_predictions).select(
        F.col("rows").alias("test_rows"), "rmse", F.lit(mean_rmse).cast("double").alias("mean_rmse")
    )


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the test rows by the fitted model and by its reloaded copy."""
    report, store = _train(spark, folder, "model-roundtrip")
    loaded = store.load_model()
    rows = M.assign_split(
        join_training_set(stored_features(spark, folder), stored_appearances(spark, folder))
    ).where(F.col("part") == "test").drop("part")
    before = M.score(report.model, rows).withColumnRenamed("prediction", "prediction_before")
    after = M.score(loaded, before).withColumnRenamed("prediction", "prediction_after")
    return after.select("url", "appearances", "prediction_before", "prediction_after")


def score_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model's in-link estimate for every ok page of the snapshot."""
    _, store = _train(spark, folder, "score-pages")
    model = store.load_model()
    features = page_features(S.ok_pages(web_fetches(spark, folder)))
    return M.score(model, features).select("url", "prediction")


def training_set_labels(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Smallest and largest label of the training part."""
    rows = M.assign_split(
        join_training_set(stored_features(spark, folder), stored_appearances(spark, folder))
    ).where(F.col("part") == "train")
    row = rows.agg(F.min("appearances"), F.max("appearances")).first()
    return row[0], row[1]


def select_forest(rows: DataFrame, store: PageStore, depths: tuple[int, ...] = (5, 10), seed: int = 42) -> DataFrame:
    """Try all measures and all but one at each depth; save the forest with the least validation error.

    Half of the URLs fit the candidates and a fifth validate them. The best is
    refitted on both and tested on the rest, which influence nothing else. One
    row per candidate: left_out, max_depth, fit_rows, validation_rows,
    validation_rmse, chosen and, for the chosen one, test_rmse.
    """
    rows = materialised(rows.withColumn("tenth", M.split_tenth("url", seed)))
    fit, validation, test = (rows.where(F.col("tenth").between(*t)).drop("tenth") for t in ((0, 4), (5, 6), (7, 9)))
    fit_rows, validation_rows = fit.count(), validation.count()
    if not fit_rows or not validation_rows:
        raise M.EmptyTrainingSetError(f"cannot choose a model from {fit_rows} fit rows and {validation_rows} validation rows")

    def fitted(train: DataFrame, left_out: str, depth: int) -> PipelineModel:
        return M.fit_forest(train, max_depth=depth, seed=seed, feature_cols=[c for c in FEATURE_COLUMNS if c != left_out])

    candidates = [(left_out, depth) for left_out in ["none", *FEATURE_COLUMNS] for depth in depths]
    errors = [M.rmse(M.score(fitted(fit, *c), validation)).first()["rmse"] for c in candidates]
    best = errors.index(min(errors))
    model = fitted(fit.union(validation), *candidates[best])
    path = store.save_model(model)
    tested = M.rmse(M.score(model, test)).first()
    spark = rows.sparkSession
    store.append("evaluations", spark.createDataFrame([(path, *tested)], EVALUATIONS))
    return spark.createDataFrame(
        [(*c, fit_rows, validation_rows, e, i == best, tested["rmse"] if i == best else None)
         for i, (c, e) in enumerate(zip(candidates, errors))],
        "left_out string, max_depth int, fit_rows long, validation_rows long, validation_rmse double, chosen boolean, test_rmse double",
    )


def choose_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Input measures and tree depth of the in-link model, chosen by validation error."""
    rows = join_training_set(stored_features(spark, folder), stored_appearances(spark, folder))
    return select_forest(rows, PageStore(spark, scratch_dir(spark, "choose-forest")))


def rebuild_store_and_model(spark: SparkSession, folder: str, depth: int = 3) -> DataFrame:
    """A fresh start: crawl from every requested seed, replace the store, train on it and score every page.

    One row per crawled page: url, level, appearances (null where no crawled
    page links to it), part (train or test, if it has a label) and prediction.
    """
    store = PageStore(spark, scratch_dir(spark, "rebuilt-store"), {
        "features": stored_features(spark, folder), "appearances": stored_appearances(spark, folder),
    })
    seeds = crawl_requests(spark, folder).select(F.lit(1).cast("long").alias("run_id"), "urls", F.lit(depth).alias("depth"))
    root = scratch_dir(spark, "rebuilding-crawl")
    crawled = crawl(spark, seeds, web_fetches(spark, folder), out_root=f"{root}/out", state_root=f"{root}/state")
    store.replace("features", crawled.features)
    store.replace("appearances", crawled.appearances)
    report = train_model(store.read("features"), store.read("appearances"), store)
    pages = crawled.features.select("url", "level", *FEATURE_COLUMNS).join(store.read("appearances"), "url", "left")
    part = F.when(F.col("appearances").isNotNull(), M.split_part("url"))
    return M.score(report.model, pages).select("url", "level", "appearances", part.alias("part"), "prediction")


def predict_with_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """In-link estimate of every stored page, with bounds that hold for about nine pages in ten.

    Half of the labelled URLs fit the model, a fifth calibrate its bounds, and the
    rest are only predicted, as are pages without a stored count.
    """
    features, counts = stored_features(spark, folder), stored_appearances(spark, folder)
    rows = features.select("url", *FEATURE_COLUMNS).join(counts.select("url", "appearances"), "url", "left")
    tenth = M.split_tenth("url")
    part = F.when(tenth < 5, "fit").when(tenth < 7, "calibrate").otherwise("test")
    rows = materialised(rows.withColumn("part", F.when(F.col("appearances").isNotNull(), part)))
    model = M.fit_forest(rows.where("part = 'fit'").drop("part"))
    scored = M.score(model, rows)
    bounded = M.conformal_bounds(scored, scored.where("part = 'calibrate'"))
    return bounded.select("url", "appearances", "part", "prediction", "lower", "upper")


def replace_if_better(rows: DataFrame, store: PageStore, seed: int = 42) -> DataFrame:
    """Fit a forest on the training part of ``rows``; save it in ``store`` if it beats the saved one on the test part.

    One row per model, 'saved' and 'new': test_rows, rmse, its 95 % confidence
    interval (low, high) and in_use. Without test rows the saved model stays.
    """
    rows = materialised(M.assign_split(rows, seed))
    saved, new = store.load_model(), M.fit_forest(rows.where("part = 'train'").drop("part"), seed=seed)
    test = rows.where("part = 'test'")
    scored = M.score(new, M.score(saved, test).withColumnRenamed("prediction", "saved")).withColumnRenamed("prediction", "new")
    scored = materialised(scored.select("url", M.LABEL, "saved", "new"))
    errors, count = M.bootstrap_rmse(scored, ["saved", "new"]), scored.count()
    better = count > 0 and errors["new"][0] < errors["saved"][0]
    if better:
        store.save_model(new)
    return rows.sparkSession.createDataFrame(
        [(name, count, *errors[name], better == (name == "new")) for name in ("saved", "new")],
        "model string, test_rows long, rmse double, low double, high double, in_use boolean",
    )


def retrain_if_better(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the saved model and of one fitted on the current snapshot; the better one stays in use."""
    _, store = _train(spark, folder, "retrain-if-better")
    pages = materialised(page_features(S.ok_pages(web_fetches(spark, folder))))
    rows = pages.select("url", *FEATURE_COLUMNS).join(link_appearances(pages.select("url", "links")), "url")
    return replace_if_better(rows, store)


def backtest(fetches: DataFrame) -> DataFrame:
    """Error of the in-link model had it been fitted at the start of each month, on pages first fetched in that month.

    One row per UTC month with both kinds of rows: month, train_rows, test_rows, rmse,
    and mean_rmse, the error of predicting the mean training count. Only link targets
    have a count to learn or to predict. Fetches after a month don't change its row.
    """
    history = page_history(fetches)
    found = []
    # One model per calendar month in which new pages appeared.
    for (month,) in history.pages.select("first").distinct().orderBy("first").collect():
        train = materialised(history.state(month))
        test = materialised(history.state((month + timedelta(days=31)).replace(day=1)).where(F.col("first") == F.lit(month)))
        train_rows, mean = train.agg(F.count("*"), F.avg(M.LABEL)).first()
        if not train_rows or test.isEmpty():
            continue
        scored = M.score(M.fit_forest(train), test).withColumn("mean", F.lit(mean))
        errors = M.rmse(scored).first()
        found.append((month, train_rows, errors["rows"], errors["rmse"], M.rmse(scored, "mean").first()["rmse"]))
    return fetches.sparkSession.createDataFrame(found, "month date, train_rows long, test_rows long, rmse double, mean_rmse double")


def backtest_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The in-link model's error month by month, each time learned from earlier fetches only."""
    return backtest(web_fetches(spark, folder))
