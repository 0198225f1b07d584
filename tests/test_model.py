"""Training, evaluation, save and reload of the in-link count model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscope.operators import model as M
from linkscope.plans import model as plans
from linkscope.sources.store import PageStore


def test_forest_beats_the_mean_and_stays_in_label_range(spark, sf001):
    preds = plans.train_forest(spark, sf001)
    row = plans.evaluate_rmse(spark, sf001).first()
    assert row.test_rows == preds.count() > 0
    assert row.rmse < row.mean_rmse
    labels = plans.training_set_labels(spark, sf001)
    lo, hi = labels
    assert all(lo <= r.prediction <= hi for r in preds.collect())


def test_roundtrip_scores_identically(spark, sf001):
    rows = plans.model_roundtrip(spark, sf001).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)


def test_scoring_does_not_depend_on_partitioning(spark, sf001):
    scored = plans.score_pages(spark, sf001)
    a = {r.url: r.prediction for r in scored.collect()}
    b = {r.url: r.prediction for r in scored.repartition(3).collect()}
    assert a == b


def test_empty_training_part_is_a_clear_error(spark, tmp_dir):
    empty = spark.createDataFrame([], "url string, appearances long, characters_count int, images_count int, links_count int, url_length int, words_count int")
    with pytest.raises(M.EmptyTrainingSetError):
        M.fit_forest(empty)


def test_split_is_stable_under_repartitioning(spark, sf001):
    a = {(r.url, r.part) for r in plans.train_test_split(spark, sf001).collect()}
    b = {(r.url, r.part) for r in plans.train_test_split(spark, sf001).repartition(5).collect()}
    assert a == b


def test_error_jobs_plan_no_cross_join(spark, sf001):
    for df in (plans.mean_model_rmse(spark, sf001), plans.evaluate_rmse(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
    row = plans.mean_model_rmse(spark, sf001).first()
    assert row.train_rows > 0 and row.test_rows > 0 and row.rmse >= 0


def test_bounds_hold_for_about_nine_pages_in_ten(spark):
    random = np.random.default_rng(1)
    rows = [(f"u{i}", float(p), int(max(0, p + random.normal(0, 1 + p / 5)))) for i, p in enumerate(random.uniform(0, 100, 6000))]
    table = spark.createDataFrame(rows, "url string, prediction double, appearances long")
    calibration, test = table.limit(2000), table.offset(2000)
    for part, least, most in ((calibration, 0.9, 0.92), (test, 0.88, 0.92)):
        bounded = M.conformal_bounds(part, calibration).collect()
        inside = sum(r.lower <= r.appearances <= r.upper for r in bounded) / len(bounded)
        assert least <= inside <= most and all(0 <= r.lower <= r.prediction <= r.upper for r in bounded)
    assert M.conformal_bounds(test, calibration.limit(8)).first().lower is None
    assert M.conformal_bounds(test, calibration.limit(9)).first().lower is not None


def test_confidence_interval_matches_plain_resampling(spark):
    random = np.random.default_rng(2)
    errors = random.standard_t(4, 500)
    rows = [(f"u{i}", 10, 10 + float(e), 10 + float(e), 10.0) for i, e in enumerate(errors)]
    table = spark.createDataFrame(rows, "url string, appearances long, one double, same double, exact double")
    found = M.bootstrap_rmse(table, ["one", "same", "exact"])
    plain = np.sqrt((random.choice(errors, (4000, 500)) ** 2).mean(1))
    low, high = np.quantile(plain, [0.025, 0.975])
    assert abs(found["one"][0] - np.sqrt((errors**2).mean())) < 1e-9
    assert abs(found["one"][1] - low) < (high - low) / 5 and abs(found["one"][2] - high) < (high - low) / 5
    assert found["same"] == found["one"] and found["exact"] == (0.0, 0.0, 0.0)
    again = M.bootstrap_rmse(table.repartition(7, "one"), ["one"])["one"]
    assert np.allclose(again, found["one"])
    assert M.bootstrap_rmse(table.limit(0), ["one"]) == {"one": (None, None, None)}


def test_only_a_better_model_replaces_the_saved_one(spark, tmp_dir):
    columns = "url string, characters_count int, images_count int, links_count int, url_length int, words_count int, appearances long"
    rows = spark.createDataFrame([(f"https://{i}.test", i % 50, 0, 0, 0, 0, 3 * (i % 50)) for i in range(400)], columns)
    store = PageStore(spark, tmp_dir)
    store.save_model(M.fit_forest(rows.withColumn("appearances", F.lit(7))))
    first = {r.model: r for r in plans.replace_if_better(rows, store).collect()}
    assert first["new"].in_use and not first["saved"].in_use and first["new"].high < first["saved"].low
    again = {r.model: r for r in plans.replace_if_better(rows, store).collect()}
    assert again["saved"].in_use and again["saved"].rmse == again["new"].rmse == first["new"].rmse
    untested = plans.replace_if_better(M.assign_split(rows).where("part = 'train'").drop("part"), store).collect()
    assert [(r.model, r.test_rows, r.rmse, r.in_use) for r in untested] == [("saved", 0, None, True), ("new", 0, None, False)]
    with pytest.raises(M.EmptyTrainingSetError):
        plans.replace_if_better(rows.limit(0), store)


def test_bounds_over_the_stored_tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = plans.predict_with_bounds(spark, folder).collect()
    features = spark.read.parquet(f"{folder}/stored_features.parquet")
    counts = spark.read.parquet(f"{folder}/stored_appearances.parquet")
    assert len(rows) == features.join(counts, "url", "left").count()
    calibrated = [r.lower <= r.appearances <= r.upper for r in rows if r.part == "calibrate"]
    assert sum(calibrated) >= 0.9 * len(calibrated) and all(r.lower <= r.prediction <= r.upper for r in rows)
    assert {r.part for r in rows} == {"fit", "calibrate", "test", None}
