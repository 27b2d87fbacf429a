"""What raises the risk of readmission, and a model that predicts it from past encounters.

The model's features are hashed, so values that were missing or never seen in training need no special
care: they simply add nothing. Only what is known at discharge is used.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.hashing import uniform
from wardflow.operators.clean import clean_columns
from wardflow.operators.readmit import age_group, readmitted_alive, stay_band

HELD_OUT = 0.2
#: Patients are held out in groups of about this share of all.
GROUPS = 10_000
SEED = 42


def held_out_patients(df: DataFrame, share: float = HELD_OUT, seed: int = SEED) -> Column:
    """Whether a row's patient is held out: true for the given share of distinct patients.

    The choice follows a hash of the patient, so a rerun makes the same one.
    """
    group = F.floor(uniform(seed, "held out", "patient_id") * GROUPS)
    sizes = df.select("patient_id").distinct().groupBy(group.alias("group")).count()
    so_far = sizes.select("group", (F.sum("count").over(Window.orderBy("group")) / F.sum("count").over(Window.partitionBy(F.lit(1)))).alias("share"))
    last = so_far.where(F.col("share") >= share).agg(F.min("group")).first()[0]
    return group <= F.lit(last)


def with_features(df: DataFrame, catalog: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows with source_line, patient_id, readmitted and the features, and the features' names."""
    clean = clean_columns()
    known = catalog.select(F.col("dx_code").alias("_code"), "severity")
    stay = clean["length_of_stay_days"]
    features = {
        **{c: clean[c].cast("string") for c in [
            "department", "insurance_type", "gender", "admit_type", "discharge_disposition", "inpatient_mortality",
            "has_pcp", "lives_alone", "has_transportation", "ed_visits_past_6mo"]},
        "age_group": age_group(clean["age"]),
        "stay_band": stay_band(stay),
        "short_stay": (stay < 2).cast("string"),
        "month": F.date_format(clean["admit_date"], "MM"),
        "severity": F.coalesce("severity", F.lit("unknown")),
        "diagnosis": F.col("_code"),
    }
    rows = df.join(known, F.col("primary_dx_code") == F.col("_code"), "left")
    return rows.select("source_line", "patient_id", readmitted_alive().cast("int").alias("readmitted"),
                       *[value.alias(f"f_{name}") for name, value in features.items()]), [f"f_{name}" for name in features]


def fit(train: DataFrame, features: list[str]) -> PipelineModel:
    hasher = FeatureHasher(inputCols=features, outputCol="features", numFeatures=1 << 12)
    return Pipeline(stages=[hasher, LogisticRegression(labelCol="readmitted", regParam=0.001)]).fit(train)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(source_line, readmitted, probability) of rows with features."""
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(rows).select("source_line", "readmitted", chance.alias("probability"))


def readmission_factors() -> dict[str, Column]:
    """The risk factors of a clean encounter that has its catalog `severity`; what isn't known counts as no."""
    factors = {
        "age_over_65": F.col("age") > 65, "age_over_80": F.col("age") > 80,
        **{f"severity_{level}": F.col("severity") == level for level in ("medium", "high", "critical")},
        "medicaid": F.col("insurance_type") == "Medicaid", "uninsured": F.col("insurance_type") == "Uninsured",
        "stay_under_2": F.col("length_of_stay_days") < 2, "stay_over_14": F.col("length_of_stay_days") > 14,
        "no_pcp": ~F.col("has_pcp"), "lives_alone": F.col("lives_alone"), "no_transportation": ~F.col("has_transportation"),
        "ed_visits": F.col("ed_visits_past_6mo") > 0,
    }
    return {name: F.coalesce(there, F.lit(False)) for name, there in factors.items()}


def fit_odds(x: np.ndarray, n: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of a logistic regression and their standard errors, by Newton's method.

    `x` has a row for each pattern of 0 and 1, seen `n` times with `hits` positives; its first
    column is the intercept. A column without a finite or unique estimate gets NaN, and the
    rows that it settles for certain are left out for the others.
    """
    b, error = np.full(x.shape[1], np.nan), np.full(x.shape[1], np.nan)
    use, rows = np.ones(x.shape[1], bool), n > 0
    changed = True
    while changed:
        changed = False
        for i in np.flatnonzero(use)[1:]:
            for side in (x[:, i] == 1, x[:, i] == 0):
                some = rows & side
                if hits[some].sum() in (0, n[some].sum()):
                    use[i], rows, changed = False, rows & ~some, True
                    break
    x, n, hits = x[np.ix_(rows, use)], n[rows], hits[rows]
    if not len(x) or hits.sum() in (0, n.sum()) or np.linalg.matrix_rank(x) < x.shape[1]:
        return b, error
    found = np.zeros(x.shape[1])
    for _ in range(100):
        share = 1 / (1 + np.exp(-x @ found))
        information = x.T @ (x * (n * share * (1 - share))[:, None])
        step = np.linalg.solve(information, x.T @ (hits - n * share))
        found += step
        if np.abs(step).max() < 1e-12:
            break
    b[use], error[use] = found, np.sqrt(np.diag(np.linalg.inv(information)))
    return b, error


def readmission_odds_ratios(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """How much each risk factor raises the odds of readmission if all others are held equal.

    Encounters are counted by their pattern of factors, of which there are at most 2 to the
    power of 13, however many encounters there are; the regression needs no more than that.
    """
    severity = catalog.select(F.col("dx_code").alias("primary_dx_code"), "severity")
    factors = readmission_factors()
    rows = clean.join(severity, "primary_dx_code", "left").select(*[there.cast("int").alias(name) for name, there in factors.items()], "readmitted_30day")
    patterns = rows.groupBy(*factors).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("readmitted_30day") == 1).alias("hits")).orderBy(*factors).collect()
    table = np.array([list(r) for r in patterns], float).reshape(-1, len(factors) + 2)
    x, n, hits = table[:, :-2], table[:, -2], table[:, -1]
    b, error = fit_odds(np.c_[np.ones(len(x)), x], n, hits)
    out = []
    for i, name in enumerate(factors):
        values = [float(np.exp(b[i + 1] + z * error[i + 1])) for z in (0, -1.96, 1.96)]
        out.append((name, int(x[:, i] @ n), int(x[:, i] @ hits), *(v if np.isfinite(v) else None for v in values)))
    return clean.sparkSession.createDataFrame(out, "factor string, encounters bigint, readmissions bigint, odds_ratio double, ci_low double, ci_high double")
