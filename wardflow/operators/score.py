"""Risk scores, expected charges and seasonal case-mix weights for whole encounter tables.

Scores are sums of integer points in hundredths, so they are exact to the hundredth and
the cap is an integer `least`. Spark chooses how to join the catalogs by their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import rules as R
from wardflow.functions.text import split_list, strip_ws


def _severity(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `_severity` from the catalog by exact primary code; unknown codes are low."""
    cat = catalog.select(F.col("dx_code").alias("_dx"), F.col("severity").alias("_severity"))
    out = df.join(cat, df["primary_dx_code"] == cat["_dx"], "left").drop("_dx")
    return out.withColumn("_severity", F.coalesce("_severity", F.lit("low")))


def _points(c: Column, points: dict[str, int]) -> Column:
    out = None
    for k, v in points.items():
        out = (F.when if out is None else out.when)(c == F.lit(k), F.lit(v))
    return out.otherwise(F.lit(0))


def with_readmission_risk(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add readmit_risk: 0.08 plus age, severity, diagnosis, payer, stay and primary-care
    points, capped at 0.60."""
    d = _severity(df, catalog)
    age = F.coalesce(F.col("age"), F.lit(50.0))
    payer = strip_ws("insurance_type")
    stay = F.col("length_of_stay_days")
    pts = (F.lit(8)
           + F.when(age > 65, 6).otherwise(0) + F.when(age > 80, 5).otherwise(0)
           + _points(F.col("_severity"), R.READMIT_SEVERITY_POINTS)
           + F.when(F.col("primary_dx_code").isin(R.HIGH_RISK_READMIT_CODES), 8).otherwise(0)
           + F.when(payer == "Uninsured", 10).when(payer == "Medicaid", 5).otherwise(0)
           + F.when(stay < 2, 4).when(stay > 14, 6).otherwise(0)
           + F.when(F.coalesce(F.col("has_pcp"), F.lit(True)), 0).otherwise(5))
    return d.withColumn("readmit_risk", F.least(pts, F.lit(60)) / F.lit(100.0)).drop("_severity")


def score_readmission_risk(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return with_readmission_risk(df, catalog).select("source_line", "readmit_risk")


def score_mortality_risk(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """source_line and mortality_risk: 0.01 plus age, severity and ICU points, capped at 0.25."""
    d = _severity(df, catalog)
    age = F.coalesce(F.col("age"), F.lit(50.0))
    pts = (F.lit(1)
           + F.when(age > 70, 2).otherwise(0) + F.when(age > 85, 4).otherwise(0)
           + _points(F.col("_severity"), R.MORTALITY_SEVERITY_POINTS)
           + F.when(strip_ws("department") == "ICU", 5).otherwise(0))
    return d.select("source_line", (F.least(pts, F.lit(25)) / F.lit(100.0)).alias("mortality_risk"))


def base_charge(dept: Column) -> Column:
    out = None
    for name, base in R.DEPARTMENT_BASE_CHARGE.items():
        out = (F.when if out is None else out.when)(dept == F.lit(name), F.lit(float(base)))
    return out.otherwise(F.lit(R.DEFAULT_BASE_CHARGE))


def estimate_charges(df: DataFrame, procedures: DataFrame) -> DataFrame:
    """source_line and expected_charges = (base * (1 + 0.295 * stay) + procedure prices) * admit-type
    multiplier, half-even to cents; null when the stay is unknown.

    Encounters often list the same procedures, so each distinct list is priced once.
    """
    m = F.lit(1.0)
    for t, f in R.ADMIT_TYPE_MULTIPLIER.items():
        m = F.when(F.col("admit_type") == t, F.lit(f)).otherwise(m)
    lists = df.select(F.col("procedure_codes").alias("_list")).distinct()
    items = lists.select("_list", F.explode(split_list("_list")).alias("cpt_code")).join(procedures.select("cpt_code", "price_usd"), "cpt_code")
    priced = items.groupBy("_list").agg(F.sum("price_usd").alias("_procs"))
    stay = F.lit(1.0) + F.lit(R.CHARGE_PER_STAY_DAY) * F.col("length_of_stay_days")
    expected = (base_charge(strip_ws("department")) * stay + F.coalesce("_procs", F.lit(0.0))) * m
    return df.join(priced, df["procedure_codes"] == priced["_list"], "left").select("source_line", F.bround(expected, 2).alias("expected_charges"))


def seasonal_weights(catalog: DataFrame) -> DataFrame:
    """(month, dx_code, weight, share) for every catalog code and month 1..12."""
    months = catalog.select("dx_code", "seasonal", "peak_months", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    prev_m = F.when(F.col("month") == 1, 12).otherwise(F.col("month") - 1)
    next_m = F.when(F.col("month") == 12, 1).otherwise(F.col("month") + 1)
    peaks = F.col("peak_months")
    weight = (F.when(~F.col("seasonal"), F.lit(R.NON_SEASONAL))
              .when(F.array_contains(peaks, F.col("month")), F.lit(R.SEASONAL_PEAK))
              .when(F.array_contains(peaks, prev_m) | F.array_contains(peaks, next_m), F.lit(R.SEASONAL_SHOULDER))
              .otherwise(F.lit(R.SEASONAL_OFF)))
    w = months.select(F.col("month").cast("int").alias("month"), "dx_code", weight.alias("weight"))
    total = F.sum("weight").over(Window.partitionBy("month"))
    return w.withColumn("share", F.bround(F.col("weight") / total, 6))
