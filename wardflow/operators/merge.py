"""Merging weekly extracts into the encounter table: the latest delivered version per key wins.

The merge ranks the base and extract rows of each key and keeps the first. Spark limits the
rows of a key before the shuffle, so one delivered thousands of times still reaches its reducer
as one row per map task.
Exact re-deliveries are identical rows, so they can never add a version or a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.dedup import keep_first_encounter, rows_with_keys_of, split_by_hash
from wardflow.schema import RAW_DATA_COLUMNS

KEY = ["patient_id", "admit_date"]
DATA = [c for c in RAW_DATA_COLUMNS if c not in KEY]
MERGED_COLUMNS = [*KEY, "origin", "extract_id", "extracted_at", *DATA]


def row_hash(columns: list[str]) -> F.Column:
    """A 64-bit hash of a row's values, to make the choice among equal timestamps deterministic."""
    return F.xxhash64(*[F.col(c) for c in columns])


def base_versions(base: DataFrame) -> DataFrame:
    """The base version of each key (earliest in file order), as merged rows."""
    kept = keep_first_encounter(base)
    return kept.select(*KEY, F.lit("base").alias("origin"), F.lit(None).cast("int").alias("extract_id"),
                       F.lit(None).cast("timestamp").alias("extracted_at"), *DATA)


def extract_versions(extracts: DataFrame) -> DataFrame:
    """Extract rows as merged rows (origin 'extract')."""
    return extracts.select(*KEY, F.lit("extract").alias("origin"), "extract_id", "extracted_at", *DATA)


def latest_versions(rows: DataFrame, line: str | None = None) -> DataFrame:
    """One row per key: extract rows beat base rows, later extracted_at beats earlier, an earlier `line`
    of the base, if named, beats a later one; a tie between distinct rows is broken by the row hash.
    Null keys are equal to each other."""
    order = [F.when(F.col("origin") == "extract", 0).otherwise(1), F.desc_nulls_last("extracted_at"), *([F.asc(line)] if line else []),
             F.desc(row_hash([c for c in MERGED_COLUMNS if c not in KEY]))]
    place = F.row_number().over(Window.partitionBy(*KEY).orderBy(*order))
    return rows.select(*MERGED_COLUMNS, place.alias("_place")).where("_place = 1").drop("_place")


def upsert_extracts(current: DataFrame, extracts: DataFrame) -> DataFrame:
    """Merge extracts into an already merged table (rows in MERGED_COLUMNS form)."""
    return latest_versions(current.select(*MERGED_COLUMNS).unionByName(extract_versions(extracts)))


def merge_into_base(base: DataFrame, extracts: DataFrame) -> DataFrame:
    """`upsert_extracts` into `base_versions` at once. Encounters that were delivered a single time are not shuffled."""
    rows = base.select(*KEY, F.lit("base").alias("origin"), F.lit(None).cast("int").alias("extract_id"),
                       F.lit(None).cast("timestamp").alias("extracted_at"), *DATA, "source_line")
    rows = rows.unionByName(extract_versions(extracts), allowMissingColumns=True)
    single, others = split_by_hash(rows, KEY)
    return single.select(*MERGED_COLUMNS).unionByName(latest_versions(others, "source_line"))


def list_corrections(base: DataFrame, extracts: DataFrame) -> DataFrame:
    """Every value that the last extract of an encounter holds and that differs from the base row's.

    Text is in `old_text` and `new_text`, numbers and booleans are in `old_number` and `new_number`.
    If several rows were delivered last, each of their values counts.
    """
    last = F.rank().over(Window.partitionBy(*KEY).orderBy(F.desc_nulls_last("extracted_at")))
    new = extracts.select(*KEY, *DATA, "extracted_at").withColumn("_place", last).where("_place = 1")
    new = new.select(*[F.col(c).alias(f"_{c}") for c in KEY], F.struct(*DATA).alias("new"))
    old = keep_first_encounter(rows_with_keys_of(base, extracts, KEY)).select(*KEY, F.struct(*DATA).alias("old"))
    rows = old.join(new, old["patient_id"].eqNullSafe(new["_patient_id"]) & old["admit_date"].eqNullSafe(new["_admit_date"]))
    text = {c for c, kind in base.dtypes if kind == "string"}

    def change(c: str) -> F.Column:
        def value(side: str, wanted: bool) -> F.Column:
            kind = "string" if c in text else "double"
            return F.col(f"{side}.{c}").cast(kind) if wanted else F.lit(None).cast("double" if c in text else "string")

        pair = F.struct(F.lit(c).alias("column_name"), value("old", c in text).alias("old_text"), value("new", c in text).alias("new_text"),
                        value("old", c not in text).alias("old_number"), value("new", c not in text).alias("new_number"))
        return F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), pair)

    return rows.select(*KEY, F.inline(F.array_compact(F.array(*map(change, DATA))))).distinct()
