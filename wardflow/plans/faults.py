"""Fault-planting jobs: dirty copies of the raw encounters with ledgers of every change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import rules as R
from wardflow.operators import faults as Fa
from wardflow.plans.inputs import raw
from wardflow.runtime import run_dir

SEED = 42
#: Rows of a file of a table that is written in a new order.
ROWS_PER_FILE = 250_000


def _write(dirty: DataFrame, ledger: DataFrame, job: str) -> DataFrame:
    """Write the faulted table and its ledger to a new run folder; return the stored ledger."""
    spark = ledger.sparkSession
    out = run_dir(spark, job)
    dirty.write.mode("overwrite").parquet(f"{out}/table.parquet")
    ledger.write.mode("overwrite").parquet(f"{out}/ledger.parquet")
    return spark.read.parquet(f"{out}/ledger.parquet")


def inject_missing(spark: SparkSession, folder: str) -> DataFrame:
    return _write(*Fa.inject_missing(raw(spark, folder), SEED), "inject_missing")


def inject_typos(spark: SparkSession, folder: str) -> DataFrame:
    return _write(*Fa.inject_typos(raw(spark, folder), SEED), "inject_typos")


def inject_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    return _write(*Fa.inject_code_errors(raw(spark, folder), SEED), "inject_code_errors")


def inject_invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    return _write(*Fa.inject_invalid_values(raw(spark, folder), SEED), "inject_invalid_values")


def inject_amount_errors(spark: SparkSession, folder: str) -> DataFrame:
    return _write(*Fa.inject_amount_errors(raw(spark, folder), SEED), "inject_amount_errors")


def inject_interval_errors(spark: SparkSession, folder: str) -> DataFrame:
    return _write(*Fa.inject_interval_errors(raw(spark, folder), SEED), "inject_interval_errors")


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    table, copies = Fa.inject_duplicates(raw(spark, folder), SEED)
    ledger = copies.select(F.col("new_source_line").alias("row_key"), F.lit("duplicate_row").alias("issue_type"),
                           F.concat(F.lit("copy of source_line "), F.col("copied_source_line").cast("string")).alias("details"))
    out = run_dir(spark, "inject_duplicates")
    copies.write.mode("overwrite").parquet(f"{out}/copies.parquet")
    table.write.mode("overwrite").parquet(f"{out}/table.parquet")
    ledger.write.mode("overwrite").parquet(f"{out}/ledger.parquet")
    return spark.read.parquet(f"{out}/copies.parquet")


def inject_swaps(spark: SparkSession, folder: str) -> DataFrame:
    table, chosen = Fa.inject_swaps(raw(spark, folder), SEED)
    out = run_dir(spark, "inject_swaps")
    chosen.write.mode("overwrite").parquet(f"{out}/swaps.parquet")
    ledger = spark.read.parquet(f"{out}/swaps.parquet").select(
        F.col("source_line").alias("row_key"), F.concat(F.lit("swapped_"), F.col("swap_type")).alias("issue_type"),
        F.when(F.col("swap_type") == "dates", "admit_date <-> discharge_date").otherwise("first_name <-> last_name").alias("details"))
    table.write.mode("overwrite").parquet(f"{out}/table.parquet")
    ledger.write.mode("overwrite").parquet(f"{out}/ledger.parquet")
    return spark.read.parquet(f"{out}/swaps.parquet")


def write_in_position(df: DataFrame, n: int, path: str) -> None:
    """Write n rows in their `row_order` from 1 to n, as many to each file."""
    files = max(1, -(-n // ROWS_PER_FILE))
    part = ((F.col("row_order") - 1) * files / F.lit(n)).cast("int")
    df.repartitionById(files, part).sortWithinPartitions("row_order").write.parquet(path)


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    r = raw(spark, folder)
    out = run_dir(spark, "shuffle_rows")
    positions = Fa.shuffle_rows(r, SEED)
    positions.write.mode("overwrite").parquet(f"{out}/positions.parquet")
    stored = spark.read.parquet(f"{out}/positions.parquet")
    files = max(1, -(-stored.count() // ROWS_PER_FILE))
    Fa.in_shuffled_order(r, files, SEED).write.parquet(f"{out}/table.parquet")
    return stored


def dirty_encounters_with_ledger(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Plant cell faults, copies and swaps at the source's rates; write the dirty table in a new
    seeded order and the ledger; return the number of logged cells per issue type."""
    base = raw(spark, folder)
    out = run_dir(spark, "dirty_encounters_with_ledger")
    null_rates = {c: r for c, r in R.NULL_RATES.items() if c != "patient_satisfaction_score"}
    cell_changes = Fa.missing_changes(seed, null_rates, R.EMPTY_RATES)
    step1, ledger1 = Fa.apply_changes(base, cell_changes)
    ledger1 = ledger1.select(F.col("source_line").alias("row_key"),
                             F.concat(F.when(F.col("new_value").isNull(), "missing_").otherwise("empty_"), "column_name").alias("issue_type"),
                             F.col("old_value").alias("details"))
    new_charge, times, neg = Fa.amount_value(seed)
    charge = F.col("total_charges_usd")
    amount_ledger = step1.select(F.col("source_line").alias("row_key"), F.inline(F.filter(F.array(
        F.when(times & (charge * 100.0 != charge), F.struct(F.lit("charge_times_100").alias("issue_type"), charge.cast("string").alias("details"))),
        F.when(neg & (charge != 0), F.struct(F.lit("negative_charge").alias("issue_type"), charge.cast("string").alias("details")))),
        lambda x: x.isNotNull())))
    Fa.plan_rows(base, f"{out}/keys", seed).write.parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    table = step1.withColumn("total_charges_usd", new_charge).withColumnRenamed("source_line", "read_key").join(plan, "read_key")
    table = Fa.swap_values(table).select(*base.columns, F.col("position").alias("row_order"))
    write_in_position(table, plan.count(), f"{out}/dirty_encounters.parquet")

    copies = plan.where("read_key <> source_line").select(
        F.col("source_line").alias("row_key"), F.lit("duplicate_row").alias("issue_type"), F.concat(F.lit("copy of source_line "), "read_key").alias("details"))
    stored = spark.read.parquet(f"{out}/dirty_encounters.parquet").join(plan.where("swap_type is not null").select("source_line", "swap_type"), "source_line")
    # The stored values are swapped, so each column's original is the other's.
    original = [F.when(F.col("swap_type") == kind, F.concat(F.lit(f"{a} "), F.coalesce(F.col(b), F.lit("null")), F.lit(f", {b} "), F.coalesce(F.col(a), F.lit("null"))))
                for kind, a, b in Fa.SWAPPED]
    swaps = stored.select(F.col("source_line").alias("row_key"), F.concat(F.lit("swapped_"), "swap_type").alias("issue_type"), F.coalesce(*original).alias("details"))
    reduce(DataFrame.unionByName, [ledger1, amount_ledger, copies, swaps]).write.parquet(f"{out}/ledger.parquet")
    return spark.read.parquet(f"{out}/ledger.parquet").groupBy("issue_type").agg(F.count(F.lit(1)).alias("cells"))
