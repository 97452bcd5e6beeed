"""Jobs that encode salary features, split them, train and evaluate the
boosted and forest salary models, and score salary requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.operators import models
from talentlake.plans.common import table
from talentlake.plans.salaries import UNIFIED_SALARIES_CTE, clean_salaries, unified_salaries
from talentlake.session import table_path
from talentlake.sources.tables import exists

BOOSTED_MODEL = "salary_boosted"
FOREST_MODEL = "salary_forest"
TRAINING_LOG = "salary_training_runs"
METRIC_SCHEMA = "split string, rows bigint, mae double, rmse double, r2 double"


def encode_salary_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Numeric features of the cleaned salary rows."""
    return models.encode_salary_features(clean_salaries(spark, input_dir))


ENCODE_SALARY_FEATURES_SQL = f"""WITH {UNIFIED_SALARIES_CTE},
clean AS (SELECT salary_id, job_id, coalesce(currency, 'USD') AS currency, coalesce(period, 'YEARLY') AS period, salary_amount
          FROM us WHERE NOT isnan(salary_amount) AND salary_amount > 1000 AND salary_amount < 1000000),
cur AS (SELECT currency, CAST(row_number() OVER (ORDER BY currency) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT currency FROM clean)),
per AS (SELECT period, CAST(row_number() OVER (ORDER BY period) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT period FROM clean))
SELECT c.salary_id, c.job_id, cur.code AS currency_code, per.code AS period_code, CAST(length(c.job_id) AS INTEGER) AS job_id_length,
  c.salary_amount AS salary
FROM clean c JOIN cur ON c.currency = cur.currency JOIN per ON c.period = per.period"""


def split_train_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encoded salary rows with a reproducible 80/20 train/test split."""
    return models.split_train_test(encode_salary_features(spark, input_dir))


def _labels(clean: DataFrame) -> tuple[list[str], list[str]]:
    filled = models.filled_codes(clean)
    row = filled.agg(F.array_sort(F.collect_set("currency")).alias("c"), F.array_sort(F.collect_set("period")).alias("p")).first()
    return list(row["c"]), list(row["p"])


def train_boosted_salary_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the boosted model, evaluate it per split, save it with its
    encoders, scaling, features, metrics, version and training time, and
    append the run to the training log."""
    return train_boosted_on(clean_salaries(spark, input_dir), input_dir)


def train_boosted_on(clean: DataFrame, input_dir: str) -> DataFrame:
    """As ``train_boosted_salary_model``, on cleaned salary rows that came from
    ``input_dir``."""
    spark = clean.sparkSession
    split = models.split_train_test(models.encode_salary_features(clean))
    model, scaling = models.train_boosted(split)
    metrics = models.regression_metrics(model.transform(split)).collect()
    importances = models.feature_importance(model)
    currencies, periods = _labels(clean)
    meta = models.metadata(
        "boosted",
        models.BOOSTED_PARAMS,
        [r.asDict() for r in metrics],
        {"features": list(models.FEATURES), "scaling": scaling, "currency_labels": currencies,
         "period_labels": periods, "input": input_dir, "importances": importances},
    )
    models.save_model(model, table_path(spark, "models", BOOSTED_MODEL), meta)
    log = models.training_log_rows(spark, models.LOGGED_PARAMS, metrics, importances)
    run = [F.lit(input_dir).alias("input"), F.lit(meta["trained_at"]).alias("trained_at"), F.lit(uuid.uuid4().hex).alias("run_id")]
    log.select(*run, "*").coalesce(1).write.mode("append").parquet(table_path(spark, "logs", TRAINING_LOG))
    return spark.createDataFrame([tuple(r) for r in metrics], METRIC_SCHEMA)


def training_run_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parameters, metrics and importances of every logged run of the boosted
    model on this input, the first run being 1; without any, one is made."""
    path = table_path(spark, "logs", TRAINING_LOG)

    def logged() -> DataFrame:
        return spark.read.parquet(path).where(F.col("input") == input_dir)

    if not exists(spark, path) or logged().isEmpty():
        train_boosted_salary_model(spark, input_dir)
    order = Window.partitionBy("input").orderBy("trained_at", "run_id")
    return logged().select(F.dense_rank().over(order).alias("run"), "kind", "name", "value")


def _boosted(spark: SparkSession, input_dir: str):
    """The saved boosted model of this input, trained first when absent."""
    path = table_path(spark, "models", BOOSTED_MODEL)
    try:
        model, meta = models.load_model(spark, path)
        if meta.get("input") == input_dir:
            return model, meta
    except Exception:
        pass
    train_boosted_salary_model(spark, input_dir)
    return models.load_model(spark, path)


def salary_feature_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Relative importance of each feature of the boosted model."""
    model, _ = _boosted(spark, input_dir)
    return spark.createDataFrame(models.feature_importance(model), "feature string, importance double")


def train_forest_salary_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the forest on one-hot currency and period, evaluate it per split
    and save it with its encoders and metrics."""
    rows = models.unknown_codes(unified_salaries(spark, input_dir).where(F.col("salary_amount") > 0))
    split = models.split_train_test(rows)
    model = models.train_forest(split)
    metrics = models.regression_metrics(model.transform(split), label="salary_amount").collect()
    meta = models.metadata("forest", models.FOREST_PARAMS, [r.asDict() for r in metrics], {"input": input_dir})
    models.save_model(model, table_path(spark, "models", FOREST_MODEL), meta)
    return spark.createDataFrame([tuple(r) for r in metrics], METRIC_SCHEMA)


def predict_salary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every salary request with the saved boosted model, loaded once."""
    model, meta = _boosted(spark, input_dir)
    reqs = table(spark, input_dir, "api_requests").where(F.col("kind") == F.lit("salary"))
    feats = models.request_features(reqs, meta["currency_labels"], meta["period_labels"])
    return models.predict_with_bounds(model, feats)
