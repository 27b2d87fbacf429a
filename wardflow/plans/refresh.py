"""Keeps the six-table model up to date with weekly extracts."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import clean as C
from wardflow.operators import model as M
from wardflow.operators.dedup import keep_first_encounter
from wardflow.operators.keys import ids_by_row_key, sequential_ids
from wardflow.operators.merge import KEY
from wardflow.plans.extracts import PART, month_key, read_commit, read_months, upsert_into
from wardflow.plans.inputs import extracts, raw
from wardflow.runtime import finished, run_dir

#: New encounters of an extract are numbered in one task for each beginning of a patient id this long.
PREFIX = 6


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in KEY])


def register_encounters(spark: SparkSession, base: DataFrame, new_extracts: DataFrame, path: str) -> DataFrame:
    """Every encounter key with the encounter_id it keeps for good, and whether `base` held it.

    The first call numbers the base encounters in file order. Each call then gives the keys not
    seen before the next numbers, by the extract that first delivered them. Numbers are only ever
    added, in a folder for each call, so repeating a call adds nothing.
    """
    if not finished(spark, path):
        first = ids_by_row_key(keep_first_encounter(base).select(*KEY, "source_line"), "encounter_id")
        first.select(*KEY, "encounter_id", F.lit(True).alias("in_base")).write.mode("overwrite").parquet(f"{path}/0")

    def known() -> DataFrame:
        return spark.read.parquet(*[f"{path}/{n}" for n in finished(spark, path)])

    before = known()
    delivered = new_extracts.groupBy(*KEY).agg(F.min("extract_id").alias("extract_id"))
    unseen = delivered.join(before, _same_key(delivered, before), "left_anti")
    bucket = F.struct("extract_id", F.substring(F.coalesce("patient_id", F.lit("")), 1, PREFIX).alias("patients"))
    last = before.agg(F.coalesce(F.max("encounter_id"), F.lit(0))).first()[0]
    numbered = sequential_ids(unseen, ["extract_id", *KEY], "encounter_id", bucket, last + 1)
    (numbered.select(*KEY, "encounter_id", F.lit(False).alias("in_base"))
     .write.mode("overwrite").parquet(f"{path}/{finished(spark, path)[-1] + 1}"))
    return known()


def _keyed(merged: DataFrame, register: DataFrame) -> DataFrame:
    """Clean rows of merged encounters with their id, their status and the month that they are stored under."""
    status = F.when(F.col("origin") == "base", "kept").when(F.col("in_base"), "updated").otherwise("new")
    rows = merged.join(register.withColumnsRenamed({c: f"_{c}" for c in KEY}),
                       reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]))
    clean = C.clean_columns()
    return rows.select(month_key().alias(PART), "encounter_id", status.alias("status"),
                       *[clean[c].alias(c) for c in M.MODEL_COLUMNS])


def _read_months(table: str, months: dict[str, str], like: DataFrame) -> DataFrame:
    """The stored rows of all months, each from the run that wrote it last."""
    spark, schema = like.sparkSession, like.drop(PART).schema
    paths = [f"{table}/{run}/{PART}={month}" for month, run in sorted(months.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _read_commit(spark: SparkSession, model_dir: str) -> list[Row]:
    """One row for each month of the model: the run that wrote it and the run that wrote the encounters it came from."""
    done = finished(spark, f"{model_dir}/commits")
    return spark.read.parquet(f"{model_dir}/commits/{done[-1]}").collect() if done else []


def _blank(spark: SparkSession) -> DataFrame:
    """Keyed rows of no encounters, which tell the schema of those stored."""
    register = spark.createDataFrame([], "patient_id string, admit_date string, encounter_id long, in_base boolean")
    return _keyed(read_months(spark, "", {}), register)


def read_model(spark: SparkSession, model_dir: str) -> dict[str, DataFrame]:
    """The six tables as of the last refresh."""
    commit = _read_commit(spark, model_dir)
    months, tables = {r["month"]: r["run"] for r in commit}, M.encounter_model(_blank(spark))
    people = tables.pop("patients")
    if commit:
        people = spark.read.schema(people.schema).parquet(f"{model_dir}/model/patients/{commit[0]['patients']}")
    return {"patients": people} | {name: _read_months(f"{model_dir}/model/{name}", months, rows) for name, rows in tables.items()}


def refresh_model(spark: SparkSession, base: DataFrame, new_extracts: DataFrame, model_dir: str) -> DataFrame:
    """Merge extracts into the model under `model_dir` and return each encounter's id and status.

    The latest delivered version of an encounter is cleaned and takes the place of the older one
    in all six tables, under the same encounter_id. The encounter tables are stored by admit
    month, and only months that the extracts touch are cleaned and written; `patients`, which is
    narrow, is written anew. A small commit at the end says which run holds each month, so readers
    see a whole refresh or nothing of it, and one that was cut off can be repeated. Patient ids
    are kept only in `register` and `encounters`, which the merge needs, never in the model.
    """
    register = register_encounters(spark, base, new_extracts, f"{model_dir}/register")
    upsert_into(spark, base, new_extracts, f"{model_dir}/encounters")
    _, merged, _ = read_commit(spark, f"{model_dir}/encounters")
    held = {r["month"]: r for r in _read_commit(spark, model_dir)}
    months, stage = {month: r["run"] for month, r in held.items()}, f"{model_dir}/keyed"
    changed = {month: source for month, source in merged.items() if month not in held or held[month]["source"] != source}
    if changed:
        run = uuid.uuid4().hex[:12]
        rows = _keyed(read_months(spark, f"{model_dir}/encounters", changed), register)
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{stage}/{run}")
        new = spark.read.schema(rows.schema).parquet(f"{stage}/{run}")
        months |= dict.fromkeys(changed, run)
        for name, table in M.encounter_model(new).items():
            if name != "patients":
                new.select(*table.columns, PART).write.partitionBy(PART).parquet(f"{model_dir}/model/{name}/{run}")
        M.table_patients(_read_months(stage, months, new)).write.parquet(f"{model_dir}/model/patients/{run}")
        commit = spark.createDataFrame([(month, merged[month], by, run) for month, by in months.items()],
                                       "month string, source string, run string, patients string")
        number = max(finished(spark, f"{model_dir}/commits"), default=-1) + 1
        commit.coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/commits/{number}")  # over one that was cut off
    return _read_months(stage, months, _blank(spark)).select("encounter_id", "research_id", "admit_date", "status")


def refresh_encounter_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Build the model of the raw encounters and bring it up to date with all weekly extracts."""
    return refresh_model(spark, raw(spark, folder), extracts(spark, folder), model_dir or run_dir(spark, "refresh_encounter_model"))
