"""Data-quality checks and profiles. Each returns a small report table.

All of them are single aggregations (or two stacked ones) with map-side partials, so the
report cost is one scan plus a shuffle of partial results, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import rules as R
from wardflow.functions.dates import parse_iso_date, year_month
from wardflow.functions.hashing import pseudonym
from wardflow.operators.clean import std_department, std_payer
from wardflow.operators.dedup import split_by_hash
from wardflow.schema import REQUIRED_COLUMNS


class MissingColumns(ValueError):
    """Raised when an input lacks required columns; nothing may be written."""


def missing_columns(tables: Mapping[str, DataFrame], required: Sequence[str] = REQUIRED_COLUMNS) -> list[tuple[str, str]]:
    """(table, column) for each required name a table lacks; exact, case-sensitive names."""
    out = []
    for name in sorted(tables):
        have = set(tables[name].columns)
        out.extend((name, c) for c in sorted(required) if c not in have)
    return out


def require_columns(tables: Mapping[str, DataFrame], required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    missing = missing_columns(tables, required)
    if missing:
        raise MissingColumns(", ".join(f"{t}.{c}" for t, c in missing))


def check_required_columns(spark: SparkSession, tables: Mapping[str, DataFrame],
                           required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One (table_name, missing_column) row per missing required column; empty means pass."""
    return spark.createDataFrame(missing_columns(tables, required), "table_name string, missing_column string")


def _stack(one_row: DataFrame, fields: Sequence[tuple[str, Column]]) -> DataFrame:
    """Unpivot named expressions of a one-row frame into rows of their struct fields."""
    return one_row.select(F.inline(F.array(*[e for _, e in fields])))


def count_range_violations(df: DataFrame, ranges: Mapping[str, tuple[float, float]] = R.SOURCE_RANGE_CHECKS) -> DataFrame:
    """Non-null values outside each column's inclusive range; one row per checked column."""
    counts = df.agg(*[F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi)).alias(c)
                      for c, (lo, hi) in ranges.items()])
    return _stack(counts, [(c, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations")))
                           for c in ranges])


def missing_profile(df: DataFrame, columns: Sequence[str], k: int = 15) -> DataFrame:
    """The k columns with most nulls (zero-null columns dropped), count and percent of rows."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("missing")) for c in columns])))
    return (long.where(F.col("missing") > 0)
            .select("column_name", "missing", F.bround(F.lit(100.0) * F.col("missing") / F.col("_rows"), 2).alias("percent"))
            .orderBy(F.desc("missing"), F.asc("column_name")).limit(k))


def duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows beyond the first of each group of identical rows (null equals null), as an aggregate."""
    _, others = split_by_hash(df.select(*columns), columns)
    return others.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).agg(F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"))


def duplicate_count(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    parts = [duplicate_rows(df, cols).select(F.lit(name).alias("table_name"), F.coalesce("duplicate_rows", F.lit(0)).alias("duplicate_rows"))
             for name, (df, cols) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def visits_per_patient(df: DataFrame, patient: str = "patient_id") -> DataFrame:
    """Histogram: how many patients have exactly `visits` rows."""
    per = df.groupBy(patient).agg(F.count(F.lit(1)).alias("visits"))
    return per.groupBy("visits").agg(F.count(F.lit(1)).alias("patients"))


def mean_and_max_visits(df: DataFrame, patient: str = "patient_id") -> DataFrame:
    """One row: mean (two decimals) and largest number of rows per patient; nulls without rows."""
    per = df.groupBy(patient).agg(F.count(F.lit(1)).alias("visits"))
    return per.agg(F.bround(F.avg("visits"), 2).alias("mean_visits"), F.max("visits").alias("max_visits"))


def reidentification_risk(patients: DataFrame) -> DataFrame:
    """How many patients share gender, birth year and ZIP prefix with how few others; groups of one are unique."""
    groups = patients.groupBy("gender", "birth_year", "zip_code").agg(F.count(F.lit(1)).alias("group_size"))
    sizes = groups.groupBy("group_size").agg(F.count(F.lit(1)).alias("groups"))
    return sizes.withColumn("patients", F.col("group_size") * F.col("groups"))


def pseudonym_collisions(df: DataFrame, lengths: Sequence[int] = range(4, 17), salt: str = "", patient: str = "patient_id") -> DataFrame:
    """How many patients pseudonyms of each length would merge, to choose one that is safe.

    `merged_patients` share their pseudonym with another patient, and `largest_group` is the most
    patients with the same one. Every length has a row, also without any patients.
    """
    digests = df.where(F.col(patient).isNotNull()).select(patient).distinct().select(pseudonym(patient, max(lengths), salt).alias("digest"))
    sizes = F.explode(F.array(*map(F.lit, lengths))).alias("length")
    groups = digests.select("digest", sizes).groupBy("length", F.expr("substring(digest, 1, length)").alias("pseudonym")).agg(F.count(F.lit(1)).alias("n"))
    found = groups.groupBy("length").agg(F.sum("n").alias("patients"), F.count(F.lit(1)).alias("pseudonyms"),
                                         F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("merged_patients"), F.max("n").alias("largest_group"))
    every = df.sparkSession.createDataFrame([(n,) for n in lengths], "length int")
    return every.join(found, "length", "left").fillna(0)


def value_counts(df: DataFrame, column: str, k: int | None = None) -> DataFrame:
    """Non-null values by frequency (ties by value), with 1-based rank; top k if given.

    The counting is a partial/final aggregation. A top k is taken with a distributed
    top-k sort before ranking, so only k rows are ever ordered in one task.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.desc("rows"), F.asc("value")]
    if k is not None:
        counts = counts.orderBy(*order).limit(k)
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(column)).orderBy(*order)))
    return ranked.select(F.lit(column).alias("column_name"), "value", "rows", F.col("rank").cast("int"))


def distinct_values(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Sorted distinct non-null values of each standardized column."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), e.alias("value"))
                                         for n, e in columns.items()])).alias("_v")).select("_v.*")
    return long.where(F.col("value").isNotNull()).distinct().orderBy("column_name", "value")


def standardized_categoricals() -> dict[str, Column]:
    return {"department": std_department("department"), "insurance_type": std_payer("insurance_type")}


def dataset_overview(df: DataFrame, data_columns: int) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.lit(data_columns).cast("int").alias("total_columns"),
        F.count_distinct("patient_id").alias("distinct_patients"),
        F.bround(F.avg("readmitted_30day"), 4).alias("readmission_rate"),
        F.bround(F.avg("inpatient_mortality"), 4).alias("mortality_rate"),
    )


def constraint_report(patients: DataFrame, encounters: DataFrame, max_text: int = 50) -> DataFrame:
    """Primary-key, foreign-key, not-null and length constraints of the stored warehouse tables."""
    def text_check(df: DataFrame, c: str) -> DataFrame:
        return df.agg(F.count_if(F.col(c).isNull() | (F.length(c) > max_text)).alias("v"))

    rows = [
        _violations("warehouse_patients", "PRIMARY KEY", "pk_patients", "patient_key", key_violations(patients, "patient_key")),
        _violations("warehouse_encounters", "PRIMARY KEY", "pk_encounters", "encounter_id",
                    key_violations(encounters, "encounter_id")),
        _violations("warehouse_encounters", "FOREIGN KEY", "fk_encounters_patients", "patient_key",
                    orphan_rows(encounters, "patient_key", patients)),
        _violations("warehouse_encounters", "NOT NULL", "nn_encounters_patient", "patient_key",
                    encounters.agg(F.count_if(F.col("patient_key").isNull()).alias("v"))),
        _violations("warehouse_encounters", "CHECK", "ck_encounters_department", "department", text_check(encounters, "department")),
        _violations("warehouse_patients", "CHECK", "ck_patients_insurance", "insurance_type", text_check(patients, "insurance_type")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.orderBy("table_name", "constraint_name")


def issue_counts(*ledgers: DataFrame, k: int | None = None) -> DataFrame:
    """Merge fault ledgers (row_key, issue_type, details) and count issues per type, most
    frequent first (ties by type); the k most frequent if k is given."""
    merged = ledgers[0]
    for other in ledgers[1:]:
        merged = merged.unionByName(other)
    counts = merged.groupBy("issue_type").agg(F.count(F.lit(1)).alias("issues")).orderBy(F.desc("issues"), "issue_type")
    return counts.limit(k) if k is not None else counts


def issue_report(ledger: DataFrame, examples: int = 5) -> DataFrame:
    """Issues per type (descending) with the details of each type's first rows by row key.

    The top-n per type is a row_number() filter, which Spark evaluates with a partial
    window-group limit before the shuffle, so a type holding most of the ledger ships only
    n rows per map task.
    """
    counts = ledger.groupBy("issue_type").agg(F.count(F.lit(1)).alias("issues"))
    w = Window.partitionBy("issue_type").orderBy("row_key", "details")
    first = ledger.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= examples)
    ex = first.groupBy("issue_type").agg(F.array_sort(F.collect_list(F.struct("_rn", "details"))).alias("_ex"))
    return (counts.join(ex, "issue_type")
            .select("issue_type", "issues", F.transform("_ex", lambda x: x["details"]).alias("examples"))
            .orderBy(F.desc("issues"), F.asc("issue_type")))


def approx_distinct_by_month(df: DataFrame, patient: str = "patient_id", lg_k: int = 14) -> DataFrame:
    """Estimated distinct patients per admit month from mergeable HLL sketches.

    A sketch with 2^14 buckets has about 0.8% relative error, and it counts exactly while
    it holds few values, so small months are exact.
    """
    month = year_month(parse_iso_date("admit_date"))
    return (df.groupBy(month.alias("admit_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(patient), lg_k)).alias("approx_patients")))


def charge_quantiles(df: DataFrame, group: Column, charge: Column, accuracy: int = 10_000) -> DataFrame:
    """Non-null charge count and approximate p50, p90, p99 per group (values are actual charges)."""
    return (df.select(group.alias("department"), charge.alias("_c"))
            .groupBy("department")
            .agg(F.count("_c").alias("charges"),
                 F.percentile_approx("_c", [0.5, 0.9, 0.99], accuracy).alias("_q"))
            .select("department", "charges", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def _violations(table: str, kind: str, name: str, columns: str, count: DataFrame) -> DataFrame:
    return count.select(F.lit(table).alias("table_name"), F.lit(kind).alias("constraint_type"),
                        F.lit(name).alias("constraint_name"), F.lit(columns).alias("key_columns"),
                        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Null keys plus rows beyond the first of each repeated key, as one-row `v`."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)).alias("v"))


def orphan_rows(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null key matches no parent key, as one-row `v` (an anti join)."""
    keys = parent.select(F.col(parent_key or key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return (child.where(F.col(key).isNotNull()).join(keys, child[key] == keys["_pk"], "left_anti")
            .agg(F.count(F.lit(1)).alias("v")))


def model_constraint_report(tables: Mapping[str, DataFrame], id_length: int = 12, max_text: int = 50) -> DataFrame:
    """The six-table model checked against its declared keys: pseudonym length and presence,
    primary keys of patients and encounters, text limits of department and payer, and the
    six foreign-key links; one row per constraint with its violation count."""
    p, e = tables["patients"], tables["encounters"]
    rows = []
    for t in ["patients", "encounters", "ed_utilization"]:
        df = tables[t]
        rows.append(_violations(t, "CHECK", f"ck_{t}_research_id", "research_id",
                                df.agg(F.count_if(F.col("research_id").isNull() | (F.length("research_id") > id_length)).alias("v"))))
    rows.append(_violations("patients", "PRIMARY KEY", "pk_patients", "research_id", key_violations(p, "research_id")))
    rows.append(_violations("encounters", "PRIMARY KEY", "pk_encounters", "encounter_id", key_violations(e, "encounter_id")))
    for c in ["department", "insurance_type"]:
        rows.append(_violations("encounters", "CHECK", f"ck_encounters_{c}", c,
                                e.agg(F.count_if(F.col(c).isNull() | (F.length(c) > max_text)).alias("v"))))
    rows.append(_violations("encounters", "FOREIGN KEY", "fk_encounters_patients", "research_id", orphan_rows(e, "research_id", p)))
    rows.append(_violations("ed_utilization", "FOREIGN KEY", "fk_ed_patients", "research_id",
                            orphan_rows(tables["ed_utilization"], "research_id", p)))
    for t in ["vitals", "lab_results", "encounter_outcomes", "ed_utilization"]:
        rows.append(_violations(t, "FOREIGN KEY", f"fk_{t}_encounters", "encounter_id", orphan_rows(tables[t], "encounter_id", e)))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.orderBy("table_name", "constraint_name")
