"""Repeated star loads, ZIP coercion and what counts as a repair."""

import tempfile

import pytest
from pyspark.sql import functions as F

from wardflow.operators.audit import ledger_cleaning_recall
from wardflow.operators.star import load_zip
from wardflow.plans.inputs import raw
from wardflow.plans.star import STAR_TABLES, load_star, load_star_schema, open_warehouse
from wardflow.sources.loads import Load, read_loaded


def test_second_load_appends(spark, tiny):
    warehouse = tempfile.mkdtemp(prefix="star-", dir=spark.conf.get("spark.checkpoint.dir")) + "/w"
    first = {r["table_name"]: r["rows"] for r in load_star_schema(spark, tiny, warehouse).collect()}
    second = {r["table_name"]: r["rows"] for r in load_star_schema(spark, tiny, warehouse).collect()}
    rows = raw(spark, tiny).count()
    assert second["fact_encounters"] == first["fact_encounters"] + rows
    assert second["dim_vitals"] == 2 * rows
    tables = read_loaded(spark, warehouse, STAR_TABLES)
    facts = tables["fact_encounters"]
    assert facts.select("encounter_id").distinct().count() == second["fact_encounters"]
    assert facts.where("length_of_stay_days <> floor(length_of_stay_days)").count() > 0
    keys = tables["dim_patients"].select("patient_key")
    assert keys.distinct().count() == keys.count()


@pytest.mark.parametrize("stage", ["fact_encounters", "dim_vitals", "commit"])
def test_a_killed_load_changes_nothing_and_can_be_repeated(spark, tiny, tmp_path, monkeypatch, stage):
    def counts():
        return {name: df.count() for name, df in read_loaded(spark, str(tmp_path), STAR_TABLES).items()}

    open_warehouse(spark, str(tmp_path), spark.read.parquet(f"{tiny}/warehouse_patients.parquet"), spark.read.parquet(f"{tiny}/warehouse_encounters.parquet"))
    before = counts()
    append, rows = Load.append, raw(spark, tiny).where("source_line < 200")

    def killed(self, name=None, *args):
        if name == stage or stage == "commit" and not args:
            raise KeyboardInterrupt
        return append(self, name, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Load, "append", killed)
        if stage == "commit":
            patch.setattr(Load, "commit", killed)
        with pytest.raises(KeyboardInterrupt):
            load_star(spark, rows, str(tmp_path), "week 1")
    assert counts() == before
    load_star(spark, rows, str(tmp_path), "week 1")
    after = counts()
    assert after["fact_encounters"] == before["fact_encounters"] + rows.count() == before["fact_encounters"] + after["dim_vitals"]
    load_star(spark, rows, str(tmp_path), "week 1")
    assert counts() == after


def test_zip_must_be_a_number(spark):
    values = {"60614F": None, "1234D": None, "845.0": "00845", " 2134 ": "02134", "N/A": None, "": None}
    rows = spark.createDataFrame([(k,) for k in values], "zip_code string").select("zip_code", load_zip("zip_code").alias("z")).collect()
    assert {r["zip_code"]: r["z"] for r in rows} == values


def test_recall_credits_only_what_cleaning_changed(spark, tiny):
    base = raw(spark, tiny).where("length_of_stay_days is not null and bmi between 20 and 40").dropDuplicates(["patient_id"]).limit(4).collect()
    rows = [r.asDict() | {"source_line": i, "admit_date": "2020-01-01", "discharge_date": "2020-01-05"} for i, r in enumerate(base)]
    rows[0]["bmi"] = None
    rows[1]["length_of_stay_days"] = None
    rows[2]["o2_saturation_pct"] = 999.0
    rows.append(rows[3] | {"source_line": 9})  # a copy; the row before it in the file stays
    table = spark.createDataFrame(rows, raw(spark, tiny).schema)
    # The ledger is made up for these rows: the last entry names the kept row as the copy.
    ledger = spark.createDataFrame([(0, "missing_value", "bmi"), (1, "missing_value", "length_of_stay_days"),
                                    (2, "impossible_vital", "o2_saturation_pct = 999"), (3, "duplicate_row", "copy of source_line 9")],
                                   "row_key bigint, issue_type string, details string")
    got = {r["issue_type"]: r for r in ledger_cleaning_recall(table, ledger).select("*", F.lit(0)).collect()}
    assert (got["missing_value"]["repaired"], got["missing_value"]["missed"], got["missing_value"]["nulled"]) == (1, 1, 0)
    assert got["impossible_vital"]["nulled"] == 1
    assert got["duplicate_row"]["row_removed"] == 1
