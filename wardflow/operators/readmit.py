"""Thirty-day readmission analytics over deduplicated encounter rows.

Timelines use windows partitioned by patient. After deduplication on (patient, admit date)
a patient holds at most one row per distinct admit-date text, so even the placeholder
patient that collects a tenth of the raw rows has a partition bounded by the calendar,
not by the data volume. Rates are plain grouped aggregations with map-side partials.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import rules as R
from wardflow.functions.dates import parse_iso_date, year_month
from wardflow.functions.text import split_list
from wardflow.operators.clean import age_at_admission, clean_columns, std_department, std_payer, stay_days


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Add `_admit` and `_discharge`: the strictly parsed admit and discharge dates."""
    return df.withColumns({"_admit": parse_iso_date("admit_date"), "_discharge": parse_iso_date("discharge_date")})


def timeline(patient: str = "patient_id") -> Window:
    """A patient's rows by parsed admit date (nulls last), ties by file order."""
    return Window.partitionBy(patient).orderBy(F.col("_admit").asc_nulls_last(), F.col("source_line"))


def _in_window(days: Column, lo: int, hi: int) -> Column:
    return F.coalesce(days.between(lo, hi), F.lit(False))


def derive_readmissions(df: DataFrame, lo: int = 1, hi: int = 30, patient: str = "patient_id") -> DataFrame:
    """Previous discharge, days since it and whether this visit starts lo..hi days after it."""
    d = with_parsed_dates(df)
    prev = F.lag("_discharge").over(timeline(patient))
    d = d.withColumn("prev_discharge", prev)
    d = d.withColumn("days_since_discharge", F.datediff("_admit", "prev_discharge"))
    return d.withColumn("is_readmission_derived", _in_window(F.col("days_since_discharge"), lo, hi))


def with_next_visit(df: DataFrame, carry: Sequence[str] = (), patient: str = "patient_id") -> DataFrame:
    """Add the next row's source_line and admit date, and `gap_days` = its admit minus this discharge."""
    d = with_parsed_dates(df)
    w = timeline(patient)
    nxt = F.lead(F.struct(F.col("source_line").alias("source_line"), F.col("_admit").alias("admit"),
                          *[F.col(c).alias(c) for c in carry])).over(w)
    d = d.withColumn("_next", nxt)
    return d.withColumn("gap_days", F.datediff("_next.admit", "_discharge"))


def link_index_visits(df: DataFrame, lo: int = 1, hi: int = 30) -> DataFrame:
    """Each flagged index visit paired with its immediate next visit when that starts lo..hi days after."""
    d = with_next_visit(df)
    return (d.where((F.col("readmitted_30day") == 1) & _in_window(F.col("gap_days"), lo, hi))
            .select(F.col("source_line").alias("index_source_line"),
                    F.col("_next.source_line").alias("readmission_source_line"),
                    F.col("gap_days").cast("int").alias("gap_days")))


def reconcile_medications(df: DataFrame, lo: int = 1, hi: int = 30) -> DataFrame:
    """Each medication of a linked index visit or its readmission: continued, stopped or started."""
    def items(c: str) -> Column:
        return F.array_distinct(F.transform(split_list(c), F.lower))

    d = with_next_visit(df, ["medications"]).where((F.col("readmitted_30day") == 1) & _in_window(F.col("gap_days"), lo, hi))
    d = d.select(F.col("source_line").alias("index_source_line"), F.col("_next.source_line").alias("readmission_source_line"),
                 items("medications").alias("_before"), items("_next.medications").alias("_after"))
    d = d.withColumn("medication", F.explode(F.array_union("_before", "_after")))
    before, after = (F.array_contains(c, F.col("medication")) for c in ("_before", "_after"))
    change = F.when(before & after, "continued").when(before, "stopped").otherwise("started")
    return d.select("index_source_line", "readmission_source_line", "medication", change.alias("change"))


LINKAGE_OUTCOMES = ["agree_days_match", "agree_days_differ", "flag_without_readmission",
                    "readmission_without_flag", "neither"]


def validate_linkage(df: DataFrame, lo: int = 1, hi: int = 30) -> DataFrame:
    """Recorded flag and days against the readmission derived from the next visit; five outcome counts."""
    d = with_next_visit(df)
    derived = _in_window(F.col("gap_days"), lo, hi)
    flag = F.col("readmitted_30day")
    days_match = F.coalesce(F.col("days_to_readmission") == F.col("gap_days"), F.lit(False))
    outcome = (F.when((flag == 1) & derived & days_match, "agree_days_match")
                .when((flag == 1) & derived, "agree_days_differ")
                .when(flag == 1, "flag_without_readmission")
                .when((flag == 0) & derived, "readmission_without_flag")
                .when(flag == 0, "neither"))
    counts = d.agg(*[F.count_if(outcome == F.lit(o)).alias(o) for o in LINKAGE_OUTCOMES])
    return unpivot_counts(counts, LINKAGE_OUTCOMES, "outcome", "rows")


def unpivot_counts(one_row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row frame of named counts into (name, count) rows, in the given order."""
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(n).cast("bigint").alias(value_col)) for n in names])
    return one_row.select(F.inline(pairs))


# --- rates -----------------------------------------------------------------------------


def readmitted_alive() -> Column:
    """Readmitted means flagged and not died in hospital."""
    return F.coalesce((F.col("readmitted_30day") == 1) & (F.col("inpatient_mortality") == 0), F.lit(False))


def readmission_rates(df: DataFrame, groups: Sequence[str | Column], readmitted: Column) -> DataFrame:
    """encounters, readmissions and rate (half-even, 4 decimals) per group; null groups kept."""
    return (df.groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.sum(F.when(readmitted, 1).otherwise(0)).cast("bigint").alias("readmissions"))
            .withColumn("rate", F.bround(F.col("readmissions") / F.col("encounters"), 4)))


def rate_by_payer_derived(df: DataFrame) -> DataFrame:
    """Rate per cleaned payer, counting readmissions derived from admission gaps; an empty payer counts as none."""
    d = derive_readmissions(df).withColumn("insurance_type", std_payer("insurance_type"))
    return readmission_rates(d, ["insurance_type"], F.col("is_readmission_derived"))


def rate_by_insurance(df: DataFrame) -> DataFrame:
    d = df.withColumn("insurance_type", std_payer("insurance_type"))
    return readmission_rates(d, ["insurance_type"], readmitted_alive())


def rate_by_diagnosis(df: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k catalog diagnoses with the highest rates (ties: more encounters, then code)."""
    cat = catalog.select(F.col("dx_code"), F.col("description"))
    rates = readmission_rates(df.withColumnRenamed("primary_dx_code", "dx_code"), ["dx_code"], readmitted_alive())
    return (rates.join(cat, "dx_code")
            .select("dx_code", "description", "encounters", "readmissions", "rate")
            .orderBy(F.desc("rate"), F.desc("encounters"), F.asc("dx_code")).limit(k))


def rate_by_social_factor(df: DataFrame, factors: Sequence[str] = ("has_pcp", "lives_alone", "has_transportation")) -> DataFrame:
    long = df.select(readmitted_alive().alias("_readmitted"),
                     F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in factors])).alias("_f"))
    long = long.select("_f.factor", "_f.value", "_readmitted")
    return readmission_rates(long, ["factor", "value"], F.col("_readmitted"))


STAY_BANDS = [("0-1", 0, 1), ("2-7", 2, 7), ("8-14", 8, 14)]


def stay_band(stay: Column, bands=STAY_BANDS, top: str = "15+") -> Column:
    out = F.when(stay.isNull(), F.lit("unknown"))
    for name, lo, hi in bands:
        out = out.when(stay.between(lo, hi), F.lit(name))
    return out.otherwise(F.lit(top))


def rate_by_stay(df: DataFrame) -> DataFrame:
    d = with_parsed_dates(df).withColumn("stay_band", stay_band(stay_days(F.col("_admit"), F.col("_discharge"))))
    return readmission_rates(d, ["stay_band"], readmitted_alive())


def readmission_timing(df: DataFrame) -> DataFrame:
    """Readmitted index visits by whole days to readmission within 1..30."""
    days = F.col("days_to_readmission")
    lo, hi = R.READMIT_WINDOW
    whole = days.between(lo, hi) & (days == F.floor(days))
    return (df.where(readmitted_alive() & F.coalesce(whole, F.lit(False)))
            .groupBy(days.cast("int").alias("days"))
            .agg(F.count(F.lit(1)).alias("index_visits")))


AGE_GROUPS = [("under 40", 0, 39), ("40-64", 40, 64), ("65-79", 65, 79)]


def age_group(age: Column) -> Column:
    out = F.when(age.isNull(), F.lit("unknown"))
    for name, lo, hi in AGE_GROUPS:
        out = out.when(age.between(lo, hi), F.lit(name))
    return out.otherwise(F.lit("80+"))


def rate_by_department_age(df: DataFrame) -> DataFrame:
    d = with_parsed_dates(df)
    age = age_at_admission(F.col("_admit"), parse_iso_date("date_of_birth"), F.col("age"))
    d = d.withColumns({"department": std_department("department"), "age_group": age_group(age)})
    return readmission_rates(d, ["department", "age_group"], readmitted_alive())


def rate_by_month(df: DataFrame) -> DataFrame:
    d = with_parsed_dates(df).withColumn("admit_month", year_month(F.col("_admit")))
    return readmission_rates(d, ["admit_month"], readmitted_alive())


def find_by_medication(df: DataFrame, name: str) -> DataFrame:
    """(research_id, medication) per list item equal to `name` ignoring case and trailing spaces."""
    from wardflow.functions.hashing import pseudonym

    items = df.select(pseudonym("patient_id").alias("research_id"),
                      F.explode(F.split(F.col("medications"), r"\|")).alias("medication"))
    return items.where(F.lower(F.rtrim(F.col("medication"))) == F.lit(name.lower()))


MIX_CLASSES = ["same", "related", "other"]


def readmission_diagnosis_mix(df: DataFrame, lo: int = 1, hi: int = 30) -> DataFrame:
    """Share of index/readmission pairs whose readmission diagnosis is the same, related or other."""
    d = with_next_visit(df, carry=["primary_dx_code"])
    pairs = d.where((F.col("readmitted_30day") == 1) & _in_window(F.col("gap_days"), lo, hi))
    nxt = F.col("_next.primary_dx_code")
    same = F.coalesce(nxt == F.col("primary_dx_code"), F.lit(False))
    related = F.coalesce(F.array_contains(split_list("secondary_dx_codes"), nxt), F.lit(False))
    cls = F.when(same, "same").when(related, "related").otherwise("other")
    counts = pairs.agg(*[F.count_if(cls == F.lit(c)).alias(c) for c in MIX_CLASSES])
    long = unpivot_counts(counts, MIX_CLASSES, "class", "pairs")
    total = F.sum("pairs").over(Window.partitionBy(F.lit(1)))
    return long.withColumn("share", F.when(total > 0, F.bround(F.col("pairs") / total, 4)))


def rate_by_provider(df: DataFrame) -> DataFrame:
    """Rate per attending provider ('' counts as unknown, null group), for provider-level review."""
    d = df.withColumn("attending_provider_id", F.when(F.col("attending_provider_id") != "", F.col("attending_provider_id")))
    return readmission_rates(d, ["attending_provider_id"], readmitted_alive())


def risk_calibration(scored: DataFrame, width: float = 0.05) -> DataFrame:
    """Observed readmission rate per band of predicted risk: how well the additive score ranks
    encounters. `scored` holds the encounter rows with a `readmit_risk` column."""
    band = F.bround(F.floor(F.col("readmit_risk") / width + 1e-9) * width, 2)
    readmissions = F.count_if(readmitted_alive())
    return scored.groupBy(band.alias("risk_band")).agg(
        F.count(F.lit(1)).alias("encounters"), readmissions.alias("readmissions"),
        F.bround(readmissions / F.count(F.lit(1)), 4).alias("rate"), F.bround(F.avg("readmit_risk"), 4).alias("mean_predicted"))


def excess_readmissions(scored: DataFrame) -> DataFrame:
    """Readmissions per department against those expected from its patients' risk.

    An encounter is expected to be readmitted as often as all encounters with the same
    `readmit_risk`. Rows are counted per department and risk first, so what follows is small.
    """
    cells = (scored.groupBy(std_department("department").alias("department"), "readmit_risk")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(readmitted_alive()).alias("k")))
    same_risk = Window.partitionBy("readmit_risk")
    share = F.sum("k").over(same_risk) / F.sum("n").over(same_risk)
    sums = (cells.withColumn("expected", F.col("n") * share).groupBy("department")
            .agg(F.sum("n").alias("encounters"), F.sum("k").alias("readmissions"), F.sum("expected").alias("expected")))
    return sums.withColumn("ratio", F.when(F.col("expected") > 0, F.col("readmissions") / F.col("expected")))


def readmission_study(df: DataFrame) -> DataFrame:
    """Rates of readmissions derived from the dates, for every factor of interest in one pass.

    Each encounter counts once per factor; only departments are split by age group. Unknown
    values are null and have their own row.
    """
    clean, stay, age = clean_columns(), F.col("length_of_stay_days"), F.col("age")
    factors = {
        **{c: F.col(c) for c in ["primary_dx_code", "insurance_type"]},
        **{c: F.col(c).cast("string") for c in ["has_pcp", "lives_alone", "has_transportation"]},
        "length_of_stay_days": F.when(stay.isNotNull(), stay_band(stay)),
        "admit_month": F.date_format("admit_date", "MM"),
        "department": F.col("department"),
    }
    entries = F.array(*[F.struct(F.lit(name).alias("factor"), value.alias("value"),
                                 (age_group(age) if name == "department" else F.lit("")).alias("age_group"))
                        for name, value in factors.items()])
    lo, hi = R.READMIT_WINDOW
    # Values are cleaned once per encounter, since the bands name a value many times.
    used = ["age", "admit_date", *[c for c in factors if c in clean]]
    rows = with_next_visit(df).select(_in_window(F.col("gap_days"), lo, hi).alias("_readmitted"), *[clean[c].alias(c) for c in used])
    rows = rows.select("_readmitted", F.inline(entries))
    return readmission_rates(rows, ["factor", "value", "age_group"], F.col("_readmitted"))
