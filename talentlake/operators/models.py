"""Salary models on MLlib: feature encoding, a reproducible split, boosted
and random-forest regressors, their metrics, persistence and scoring.

Training is distributed by MLlib; nothing is collected except the short code
lists of the categorical features (one entry per distinct currency or pay
period) and the model's own summaries.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MODEL_VERSION = "1.0"
FEATURES = ("currency_code", "period_code", "job_id_length")
SPLIT_SEED = 42
TEST_FRACTION = 0.2

BOOSTED_PARAMS = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.1, "subsamplingRate": 0.8, "seed": 42}
# The names under which a run of the boosted model logs its settings.
LOGGED_PARAMS = {
    "test_size": TEST_FRACTION,
    "random_state": BOOSTED_PARAMS["seed"],
    "n_estimators": BOOSTED_PARAMS["maxIter"],
    "max_depth": BOOSTED_PARAMS["maxDepth"],
    "learning_rate": BOOSTED_PARAMS["stepSize"],
    "subsample": BOOSTED_PARAMS["subsamplingRate"],
}
FOREST_PARAMS = {"numTrees": 200, "featureSubsetStrategy": "all", "maxDepth": 30, "seed": 42}


def code_labels(values: DataFrame, col: str) -> Column:
    """Scalar subquery: the distinct non-NULL values of ``col`` in ascending
    binary order, the code of a value being its 0-based position."""
    return values.select(F.array_sort(F.collect_set(col))).scalar()


def encode(col: Column, labels: Column) -> Column:
    """0-based position of ``col`` in ``labels``; a value not listed gets 0."""
    return F.greatest(F.array_position(labels, col).cast("int") - F.lit(1), F.lit(0))


def filled_codes(df: DataFrame) -> DataFrame:
    """Currency NULL as 'USD' and period NULL as 'YEARLY'."""
    return df.withColumns(
        {"currency": F.coalesce("currency", F.lit("USD")), "period": F.coalesce("period", F.lit("YEARLY"))}
    )


def encode_salary_features(clean: DataFrame) -> DataFrame:
    """Numeric features of cleaned salary rows: currency and period codes
    fitted on all rows, and the length of job_id."""
    filled = filled_codes(clean)
    cur, per = code_labels(filled, "currency"), code_labels(filled, "period")
    return filled.select(
        "salary_id",
        "job_id",
        encode(F.col("currency"), cur).alias("currency_code"),
        encode(F.col("period"), per).alias("period_code"),
        F.length("job_id").cast("int").alias("job_id_length"),
        F.col("salary_amount").alias("salary"),
    )


def split_of(key: Column, seed: int = SPLIT_SEED, test: float = TEST_FRACTION) -> Column:
    """'test' or 'train' from a hash of the seed and the key alone, so equal
    keys share a split whatever the partitioning, order or rerun."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(test * 1_000_000)), F.lit("test")).otherwise(F.lit("train"))


def split_train_test(df: DataFrame, key: str = "salary_id", seed: int = SPLIT_SEED, test: float = TEST_FRACTION) -> DataFrame:
    return df.withColumn("split", split_of(F.col(key), seed, test))


def regression_metrics(predictions: DataFrame, label: str = "salary", prediction: str = "prediction") -> DataFrame:
    """Rows, MAE, RMSE and R^2 per split, in one grouped pass."""
    err = F.col(prediction) - F.col(label)
    agg = predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_ssr"),
        (F.var_pop(label) * F.count(label)).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_ssr") / F.col("_sst")).otherwise(F.lit(0.0))
    return agg.select("split", "rows", "mae", "rmse", r2.alias("r2"))


def scaling_transformer(train: DataFrame, features=FEATURES) -> tuple[SQLTransformer, dict]:
    """Z-scores from the training rows' mean and population deviation (a
    constant feature is divided by 1), as a SQL stage of the pipeline."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    scaling = {}
    for c in features:
        m, s = row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0
        scaling[c] = (float(m), float(s) if s > 0 else 1.0)
    exprs = ", ".join(f"(CAST({c} AS DOUBLE) - {m!r}) / {s!r} AS z_{c}" for c, (m, s) in scaling.items())
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__"), scaling


def train_boosted(split: DataFrame) -> tuple[PipelineModel, dict]:
    """Fit scaling + boosted trees on the training rows."""
    train = split.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    scaler, scaling = scaling_transformer(train)
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in FEATURES], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="salary", lossType="squared", **BOOSTED_PARAMS)
    model = Pipeline(stages=[scaler, assembler, gbt]).fit(train)
    train.unpersist()
    return model, scaling


def feature_importance(model: PipelineModel, features=FEATURES) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    return [(f, float(v) / total) for f, v in zip(features, imp)]


def save_model(model: PipelineModel, path: str, meta: dict) -> None:
    """Save the pipeline and a one-line metadata document beside it."""
    model.write().overwrite().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string").coalesce(1).write.mode("overwrite").text(
        f"{path}/metadata"
    )


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/pipeline")
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    return model, meta


def metadata(kind: str, params: dict, metrics: list, extra: dict) -> dict:
    return {
        "kind": kind,
        "version": MODEL_VERSION,
        "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "params": params,
        "metrics": metrics,
        **extra,
    }


def training_log_rows(spark: SparkSession, params: dict, metrics: Iterable[Row], importances: Iterable[tuple[str, float]]) -> DataFrame:
    """``kind``, ``name`` and ``value`` of a training run's parameters,
    per-split metrics and feature importances."""
    rows = [("parameter", name, float(value)) for name, value in params.items()]
    rows += [("metric", f"{m['split']}_{name}", m[name]) for m in metrics for name in ("mae", "rmse", "r2")]
    rows += [("importance", name, value) for name, value in importances]
    return spark.createDataFrame(rows, "kind string, name string, value double")


def one_hot_stages(cols=("currency", "period")) -> list:
    """Indexers that keep unseen values as an extra index, and encoders that
    drop that last index, so an unseen value has every indicator 0."""
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", dropLast=True))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in cols], outputCol="features"))
    return stages


def unknown_codes(df: DataFrame) -> DataFrame:
    """NULL currency and period as the value 'UNKNOWN'."""
    return df.withColumns(
        {"currency": F.coalesce("currency", F.lit("UNKNOWN")), "period": F.coalesce("period", F.lit("UNKNOWN"))}
    )


def train_forest(split: DataFrame) -> PipelineModel:
    """Fit one-hot encoding + a random forest on the training rows."""
    train = split.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    rf = RandomForestRegressor(featuresCol="features", labelCol="salary_amount", **FOREST_PARAMS)
    model = Pipeline(stages=[*one_hot_stages(), rf]).fit(train)
    train.unpersist()
    return model


def request_features(requests: DataFrame, currency_labels: list[str], period_labels: list[str]) -> DataFrame:
    """Salary requests as model features: codes from the training labels (an
    unseen label gets 0) and job_id_length = clamp(int(2 * years), 5, 20)."""
    filled = filled_codes(requests)
    cur = F.array(*[F.lit(v) for v in currency_labels]) if currency_labels else F.array().cast("array<string>")
    per = F.array(*[F.lit(v) for v in period_labels]) if period_labels else F.array().cast("array<string>")
    length = F.coalesce((F.col("years_experience") * F.lit(2.0)).cast("int"), F.lit(5))
    return filled.select(
        "request_id",
        encode(F.col("currency"), cur).alias("currency_code"),
        encode(F.col("period"), per).alias("period_code"),
        F.least(F.greatest(length, F.lit(5)), F.lit(20)).alias("job_id_length"),
    )


def score_salaries(model: PipelineModel, features: DataFrame, names=FEATURES) -> DataFrame:
    """Predictions for already encoded feature rows; a feature column the
    frame lacks counts as 0."""
    missing = {c: F.lit(0) for c in names if c not in features.columns}
    return model.transform(features.withColumns(missing) if missing else features)


def predict_with_bounds(model: PipelineModel, features: DataFrame) -> DataFrame:
    p = F.col("prediction")
    return model.transform(features).select(
        "request_id",
        p.alias("predicted_salary"),
        F.greatest(F.lit(0.8) * p, F.lit(0.7) * p).alias("lower_bound"),
        (F.lit(1.2) * p).alias("upper_bound"),
    )
