"""Synthetic columns and rows drawn from parameter tables, keyed by row so results do not
depend on partitioning. Every operator extends an existing keyed table; none loops per row."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import rules as R
from wardflow.functions.dates import parse_iso_date
from wardflow.functions.hashing import uniform
from wardflow.functions.text import strip_ws
from wardflow.operators.keys import ids_by_row_key


def weighted_choice(u: Column, weights: Mapping, cast: str | None = None) -> Column:
    """The category whose cumulative-weight interval holds the draw u (weights need not sum to 1)."""
    total = float(sum(weights.values()))
    out, acc = None, 0.0
    items = list(weights.items())
    for i, (value, w) in enumerate(items):
        acc += w / total
        lit = F.lit(value) if cast is None else F.lit(value).cast(cast)
        if i == len(items) - 1:
            return lit if out is None else out.otherwise(lit)
        out = (F.when if out is None else out.when)(u < F.lit(acc), lit)
    return out


def expand_entities(entities: DataFrame, seed: int = 42, key: str = "patient_id",
                    count_weights: Mapping[int, float] = R.VISIT_COUNT_WEIGHTS,
                    start: str = R.STUDY_START, end: str = R.STUDY_END) -> DataFrame:
    """1..4 rows per entity (by the count weights), each with a uniform date in [start, end];
    visit_seq numbers them in date order."""
    first = F.to_date(F.lit(start))
    days = F.datediff(F.to_date(F.lit(end)), first) + 1
    k = weighted_choice(uniform(seed, "visit-count", key), count_weights).cast("int")
    dates = F.transform(F.sequence(F.lit(1), k),
                        lambda i: F.date_add(first, F.floor(uniform(seed, "visit-date", key, i) * days).cast("int")))
    return entities.select(key, F.posexplode(F.array_sort(dates)).alias("_pos", "admit_date")).select(
        key, (F.col("_pos") + 1).cast("int").alias("visit_seq"), "admit_date")


def draw_category(df: DataFrame, catalog: DataFrame, seed: int = 42, key: str = "source_line",
                  payer_weights: Mapping[str, float] = R.PAYER_WEIGHTS) -> DataFrame:
    """A weighted payer, and a department uniform over the catalog departments of the row's code."""
    cat = catalog.select(F.col("dx_code").alias("_dx"), F.col("departments").alias("_depts"))
    d = df.join(cat, df["primary_dx_code"] == cat["_dx"], "left")
    u = uniform(seed, "department", key)
    n = F.size("_depts")
    dept = F.when(n > 0, F.element_at("_depts", (F.floor(u * n) + 1).cast("int")))
    return d.select(key, weighted_choice(uniform(seed, "payer", key), payer_weights).alias("payer_draw"),
                    dept.alias("department_draw"))


def poisson_cdf(mean: float, top: int) -> list[float]:
    """P(X <= j) for j = 0..top of a Poisson distribution."""
    out, term, acc = [], math.exp(-mean), 0.0
    for j in range(top + 1):
        acc += term
        out.append(acc)
        term *= mean / (j + 1)
    return out


def poisson_draw(u: Column, mean: float, top: int) -> Column:
    """Inverse-CDF Poisson draw clamped to 0..top: the number of CDF steps below u."""
    cdf = F.array(*[F.lit(p) for p in poisson_cdf(mean, top)])
    return F.least(F.size(F.filter(cdf, lambda p: p < u)), F.lit(top))


def normal_draw(u1: Column, u2: Column, mean: float, sd: float) -> Column:
    """Box-Muller normal draw from two uniforms."""
    z = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp a non-null value; null stays null (least/greatest alone would skip nulls)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def draw_numeric(df: DataFrame, seed: int = 42, key: str = "source_line",
                 ed_means: tuple[float, float] = (0.7, 1.8), temp: tuple[float, float] = (98.6, 1.0)) -> DataFrame:
    """ED visits ~ Poisson (mean by primary-care access, clamped 0..20) and temperature ~ Normal
    (clamped 94..106, one decimal)."""
    u = uniform(seed, "ed-visits", key)
    with_pcp = F.coalesce(F.col("has_pcp"), F.lit(True))
    ed = F.when(with_pcp, poisson_draw(u, ed_means[0], 20)).otherwise(poisson_draw(u, ed_means[1], 20))
    t = normal_draw(uniform(seed, "temp-1", key), uniform(seed, "temp-2", key), *temp)
    return df.select(key, ed.cast("int").alias("ed_visits_draw"), F.bround(clamp(t, 94.0, 106.0), 1).alias("temperature_draw"))


def draw_list(df: DataFrame, procedures: DataFrame, seed: int = 42, key: str = "source_line",
              p: float = 0.3, cap: int = 5) -> DataFrame:
    """Distinct catalog procedure codes of the row's department, each kept with probability p,
    at most `cap`, in code order; [] when the department has none."""
    per_dept = procedures.groupBy(F.col("department").alias("_dept")).agg(
        F.array_sort(F.collect_set("cpt_code")).alias("_codes"))
    d = df.withColumn("_dept", strip_ws("department")).join(per_dept, "_dept", "left")
    kept = F.filter(F.coalesce(F.col("_codes"), F.array().cast("array<string>")),
                    lambda c: uniform(seed, "procedure", key, c) < p)
    return d.select(key, F.slice(kept, 1, cap).alias("procedures_draw"))


def followup_rows(df: DataFrame, horizon: str = R.STUDY_END) -> DataFrame:
    """The readmission row implied by each flagged row with a whole gap of at least one day,
    admitted that many days after discharge, if on or before the horizon."""
    days = F.col("days_to_readmission")
    discharge = parse_iso_date("discharge_date")
    whole = _true((days >= 1) & (days == F.floor(days)))
    admit = F.date_add(discharge, days.cast("int"))
    eligible = _true((F.col("readmitted_30day") == 1) & whole & discharge.isNotNull())
    return (df.where(eligible)
            .select(F.col("source_line").alias("index_source_line"), "patient_id",
                    admit.alias("followup_admit_date"), F.lit(0).alias("readmitted_30day"))
            .where(F.col("followup_admit_date") <= F.to_date(F.lit(horizon))))


def append_followups(df: DataFrame, followups: DataFrame) -> DataFrame:
    """The table with one new row per follow-up: keys continue above the current maximum,
    patient copied, admitted on the follow-up date, unflagged, other fields null."""
    top = df.agg(F.max("source_line")).first()[0] or 0
    keyed = ids_by_row_key(followups, "source_line", key="index_source_line", start=top + 1)
    rows = keyed.select("source_line", "patient_id",
                        F.date_format("followup_admit_date", "yyyy-MM-dd").alias("admit_date"), "readmitted_30day")
    return df.unionByName(rows, allowMissingColumns=True)


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))

