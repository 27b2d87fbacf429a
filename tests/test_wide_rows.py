"""Jobs move wide rows as little as possible, with the same results."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from rows import raw_rows

from wardflow.operators import faults as Fa, model as M
from wardflow.operators.dedup import keep_first, keep_first_in_place, rows_with_keys_of, split_by_hash
from wardflow.plans import quality, readmissions, star
from wardflow.plans.extracts import upsert_into
from wardflow.plans.inputs import extracts, raw
from wardflow.plans.refresh import refresh_model
from wardflow.sources.records import read_records


def test_recall_never_sends_the_cleaned_rows_to_every_task(spark, tiny):
    plan = quality.ledger_cleaning_recall(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan


def test_the_model_stages_only_the_columns_of_its_tables(spark, tiny, tmp_path):
    keyed = M.keyed_clean(raw(spark, tiny), str(tmp_path / "rows"))
    held = set().union(*[set(table.columns) for table in M.encounter_model(keyed).values()])
    assert set(spark.read.parquet(str(tmp_path / "rows")).columns) == (held - {"encounter_id"}) | {"source_line", "_bucket", "_row"}


def test_only_encounters_with_equal_keys_are_compared(spark):
    rows = [{"source_line": i, "patient_id": p, "admit_date": d} for i, (p, d) in enumerate([("a", "1"), (None, "1"), ("a", "1"), ("b", None), (None, "1"), ("c", "2")])]
    df, keys = raw_rows(spark, rows), ["patient_id", "admit_date"]
    kept = keep_first_in_place(df)
    assert sorted(r["source_line"] for r in kept.collect()) == sorted(r["source_line"] for r in keep_first(df, keys).collect()) == [0, 1, 3, 5]
    assert {r["source_line"] for r in split_by_hash(df, keys)[0].collect()} == {3, 5}


def test_base_and_first_extracts_are_written_once(spark, tiny, tmp_path):
    base, weekly = raw(spark, tiny), extracts(spark, tiny)
    merged = upsert_into(spark, base, weekly, str(tmp_path / "together"))
    assert len(os.listdir(tmp_path / "together" / "files")) == 1
    upsert_into(spark, base, weekly.limit(0), str(tmp_path / "apart"))
    apart = upsert_into(spark, base, weekly, str(tmp_path / "apart"))
    assert sorted(map(str, merged.collect())) == sorted(map(str, apart.collect()))


def test_a_refresh_stages_only_the_columns_of_the_model(spark, tiny, tmp_path):
    refresh_model(spark, raw(spark, tiny), extracts(spark, tiny), str(tmp_path))
    run, = os.listdir(tmp_path / "keyed")
    assert set(spark.read.parquet(str(tmp_path / "keyed" / run)).columns) == {*M.MODEL_COLUMNS, "encounter_id", "status", "admit_month_key"}


def test_lines_of_large_files_are_not_shuffled_to_be_numbered(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n1,"x\ny"\n2,z\n')
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        records = read_records(spark, str(tmp_path / "in.csv"), str(tmp_path / "stage"))
        assert "SortMergeJoin" not in records._jdf.queryExecution().executedPlan().toString()
        assert sorted((r["number"], r["value"]) for r in records.where("not header").collect()) == [(0, '1,"x\ny"'), (1, "2,z")]
        assert all(".zstd." in f for f in os.listdir(tmp_path / "stage") if f.startswith("part-"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_the_study_cleans_each_value_once(spark, tiny):
    plan = readmissions.readmission_study(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    generate, = [line for line in plan.splitlines() if "Generate inline" in line]
    assert "RLIKE" not in generate and "datediff" not in generate


def test_a_star_load_stages_only_the_columns_it_loads(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(star, "run_dir", lambda _, job: str(tmp_path / job))
    star.load_star_schema(spark, tiny, str(tmp_path / "warehouse"))
    staged = set(spark.read.parquet(str(tmp_path / "star_stage" / "keyed")).columns)
    assert "secondary_dx_codes" in staged and not staged & {"first_name", "last_name", "medications", "procedure_descriptions"}


def test_numbered_rows_are_loaded_without_being_shuffled_for_their_ids(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(star, "run_dir", lambda _, job: f"{folder}/{job}")
    line = Window.orderBy("source_line")
    rows = raw(spark, tiny).withColumn("source_line", F.row_number().over(line).cast("long"))
    found = {}
    for numbered in (True, False):
        folder = tmp_path / str(numbered)
        star.open_warehouse(spark, f"{folder}/w", *[spark.read.parquet(f"{tiny}/warehouse_{name}.parquet") for name in ("patients", "encounters")])
        tables = star.load_star(spark, rows, f"{folder}/w", numbered=numbered)
        found[numbered] = {name: sorted(map(str, table.collect())) for name, table in tables.items()}
    assert found[True] == found[False]
    staged = spark.read.parquet(f"{tmp_path}/True/star_stage/keyed").columns
    assert "_bucket" not in staged and not set(staged) & {"first_name", "last_name", "medications", "procedure_descriptions"}


def test_rows_are_written_in_the_shuffled_order(spark, tiny, tmp_path):
    df = raw(spark, tiny)
    Fa.in_shuffled_order(df, 3).write.parquet(str(tmp_path / "table"))
    stored = spark.read.parquet(str(tmp_path / "table"))
    assert {(r["source_line"], r["row_order"]) for r in stored.collect()} == {tuple(r) for r in Fa.shuffle_rows(df).collect()}
    assert stored.drop("row_order").exceptAll(df).count() == 0
    files = sorted(f for f in os.listdir(tmp_path / "table") if f.startswith("part-"))
    order = [r[0] for f in files for r in spark.read.parquet(str(tmp_path / "table" / f)).select("row_order").collect()]
    assert len(files) == 3 and order == list(range(1, df.count() + 1))


def test_encounters_without_a_later_version_are_not_compared(spark):
    base = raw_rows(spark, [{"source_line": i, "patient_id": p, "admit_date": "1"} for i, p in enumerate(["a", None, "b", "a"])])
    later = raw_rows(spark, [{"source_line": i, "patient_id": p, "admit_date": "1"} for i, p in enumerate(["a", None, "c"])])
    assert sorted(r["source_line"] for r in rows_with_keys_of(base, later, ["patient_id", "admit_date"]).collect()) == [0, 1, 3]
