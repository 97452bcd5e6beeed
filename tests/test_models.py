"""Salary models: encoding against DuckDB, split properties, acceptance of
the trained models, persistence and scoring laws."""

import pytest
from pyspark.sql import functions as F

from talentlake.operators import models
from talentlake.plans import models as m
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_encoding_matches_duckdb(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(m.encode_salary_features(spark, d), duck(d), m.ENCODE_SALARY_FEATURES_SQL)


def test_split_depends_on_key_only(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("salary_id"))
    a = models.split_train_test(df).repartition(7)
    b = models.split_train_test(df.orderBy(F.desc("salary_id")).coalesce(1))
    joined = a.join(b.withColumnRenamed("split", "s2"), "salary_id")
    assert joined.where("split <> s2").count() == 0
    share = a.where("split = 'test'").count() / 20000
    assert abs(share - 0.2) < 0.01


def _acceptable(metrics, baseline_rmse):
    by = {r["split"]: r for r in metrics}
    assert set(by) == {"train", "test"}
    for r in by.values():
        assert 0 <= r["mae"] <= r["rmse"] and r["r2"] <= 1
    assert by["test"]["rmse"] < baseline_rmse


def _baseline_rmse(split, label):
    mean = split.where("split = 'train'").agg(F.avg(label)).first()[0]
    return split.where("split = 'test'").agg(F.sqrt(F.avg((F.col(label) - F.lit(mean)) ** 2))).first()[0]


def test_boosted_model_trains_saves_and_scores(spark, mid_dir):
    metrics = m.train_boosted_salary_model(spark, mid_dir).collect()
    split = m.split_train_test(spark, mid_dir)
    _acceptable(metrics, _baseline_rmse(split, "salary"))
    assert sum(r["rows"] for r in metrics) == m.clean_salaries(spark, mid_dir).count()
    imp = m.salary_feature_importance(spark, mid_dir).collect()
    assert sorted(r["feature"] for r in imp) == sorted(models.FEATURES)
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9 and min(r["importance"] for r in imp) >= 0
    model, meta = models.load_model(spark, spark.conf.get("talentlake.lake.root") + "/models/salary_boosted")
    assert meta["version"] and meta["trained_at"] and meta["metrics"] and meta["scaling"]
    again = model.transform(split).select("salary_id", "prediction")
    assert again.exceptAll(model.transform(split).select("salary_id", "prediction")).count() == 0
    log = m.training_run_log(spark, mid_dir).collect()
    assert len(log) == 15 * max(r["run"] for r in log)
    last = {r["name"]: r["value"] for r in log if r["run"] == max(x["run"] for x in log)}
    assert last["n_estimators"] == 100 and last["learning_rate"] == 0.1 and last["test_size"] == 0.2
    assert all(last[f"{r['split']}_{name}"] == r[name] for r in metrics for name in ("mae", "rmse", "r2"))
    assert all(last[r["feature"]] == r["importance"] for r in imp)
    preds = m.predict_salary(spark, mid_dir).collect()
    assert preds
    for r in preds:
        p = r["predicted_salary"]
        assert r["lower_bound"] == max(0.8 * p, 0.7 * p) and r["upper_bound"] == 1.2 * p


def test_forest_model_beats_the_mean(spark, mid_dir):
    metrics = m.train_forest_salary_model(spark, mid_dir).collect()
    rows = models.unknown_codes(m.unified_salaries(spark, mid_dir).where("salary_amount > 0"))
    _acceptable(metrics, _baseline_rmse(models.split_train_test(rows), "salary_amount"))


def test_request_features_clamp_and_unseen_codes(spark):
    reqs = spark.createDataFrame(
        [(1, None, None, None), (2, 1.0, "EUR", "HOURLY"), (3, 30.0, "XXX", "YEARLY"), (4, 4.6, "USD", None)],
        "request_id long, years_experience double, currency string, period string",
    )
    got = {r["request_id"]: (r["currency_code"], r["period_code"], r["job_id_length"])
           for r in models.request_features(reqs, ["EUR", "USD"], ["HOURLY", "YEARLY"]).collect()}
    assert got == {1: (1, 1, 5), 2: (0, 0, 5), 3: (0, 1, 20), 4: (1, 1, 9)}


def test_scoring_treats_absent_features_as_zero(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    train = spark.createDataFrame([(float(a), float(b), float(c), 2.0 * a + b) for a in range(5) for b in range(3) for c in range(2)],
                                  "currency_code double, period_code double, job_id_length double, salary double")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(models.FEATURES), outputCol="features"),
                             LinearRegression(labelCol="salary")]).fit(train)
    feats = spark.createDataFrame([(3.0, 1.0)], "currency_code double, period_code double")
    got = models.score_salaries(model, feats).first()["prediction"]
    assert abs(got - 7.0) < 1e-6
