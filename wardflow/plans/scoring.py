"""Scoring jobs: risk scores, expected charges and seasonal case-mix weights."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import predict as P
from wardflow.operators import score as S
from wardflow.operators.dedup import keep_first_encounter
from wardflow.plans.inputs import raw, table
from wardflow.runtime import run_dir

log = logging.getLogger(__name__)


def score_readmission_risk(spark: SparkSession, folder: str) -> DataFrame:
    return S.score_readmission_risk(raw(spark, folder), table(spark, folder, "dx_catalog"))


def score_mortality_risk(spark: SparkSession, folder: str) -> DataFrame:
    return S.score_mortality_risk(raw(spark, folder), table(spark, folder, "dx_catalog"))


def estimate_charges(spark: SparkSession, folder: str) -> DataFrame:
    return S.estimate_charges(raw(spark, folder), table(spark, folder, "proc_catalog"))


def seasonal_weights(spark: SparkSession, folder: str) -> DataFrame:
    return S.seasonal_weights(table(spark, folder, "dx_catalog"))


def train_readmission_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Learn who is readmitted, and predict it for the encounters of patients that were held out.

    Writes to `out_dir`: `model`, a fitted pipeline that PipelineModel.load reads back;
    `predictions`, which are returned; and `report`, with the area under the ROC curve on them.
    """
    out_dir = out_dir or run_dir(spark, "train_readmission_model")
    rows, features = P.with_features(keep_first_encounter(raw(spark, folder)), table(spark, folder, "dx_catalog"))
    rows.write.parquet(f"{out_dir}/features")
    rows = spark.read.parquet(f"{out_dir}/features")
    if rows.isEmpty():
        raise ValueError("there are no encounters to learn from")
    held_out = P.held_out_patients(rows)
    model = P.fit(rows.where(~held_out), features)
    model.save(f"{out_dir}/model")
    P.predict(model, rows.where(held_out)).write.parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="readmitted").evaluate(predictions)
    log.info("area under the ROC curve on held-out patients: %.4f", area)
    spark.createDataFrame([(area,)], "area_under_roc double").write.parquet(f"{out_dir}/report")
    return predictions
