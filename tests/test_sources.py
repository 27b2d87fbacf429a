import csv
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from wardflow.operators.clean import clean_encounters
from wardflow.plans.inputs import raw
from wardflow.sources.encounters import SchemaMismatch, read_raw_csv, read_raw_encounters
from wardflow.sources.records import read_records
from wardflow.sources.sinks import write_csv

from rows import raw_rows


def test_csv_round_trip_keeps_padding_quotes_and_order(spark, tiny):
    # Made-up rows: padded values, embedded quotes, commas and a missing token.
    df = raw_rows(spark, [
        {"source_line": 1, "patient_id": "PT1", "department": "  ER\t", "primary_dx_description": 'Note, "quoted"',
         "age": 65.0, "visit_number": 3, "has_pcp": True, "zip_code": "00845", "gender": "N/A"},
        {"source_line": 2, "patient_id": "PT2", "department": "ICU", "age": None, "visit_number": 1, "has_pcp": False},
    ])
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    write_csv(df.drop("source_line").coalesce(1), os.path.join(folder, "raw.csv"))
    back = {r["patient_id"]: r for r in read_raw_csv(spark, os.path.join(folder, "raw.csv")).collect()}
    assert back["PT1"]["department"] == "  ER\t" and back["PT1"]["primary_dx_description"] == 'Note, "quoted"'
    assert back["PT1"]["zip_code"] == "00845" and back["PT1"]["gender"] is None
    assert back["PT1"]["age"] == 65.0 and back["PT1"]["visit_number"] == 3 and back["PT1"]["has_pcp"] is True
    assert sorted(r["source_line"] for r in back.values()) == [1, 2] and back["PT1"]["source_line"] == 1


def test_csv_numbering_follows_file_order(spark, tiny):
    r = raw(spark, tiny)
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    write_csv(r.orderBy("source_line").drop("source_line").coalesce(1), os.path.join(folder, "raw.csv"))
    back = read_raw_csv(spark, os.path.join(folder, "raw.csv"))
    cols = ["patient_id", "admit_date", "admit_time", "visit_number"]
    new_order = [tuple(x) for x in back.orderBy("source_line").select(*cols).collect()]
    old_order = [tuple(x) for x in r.orderBy("source_line").select(*cols).collect()]
    assert new_order == old_order
    assert [x["source_line"] for x in back.orderBy("source_line").collect()] == list(range(1, len(old_order) + 1))


def test_a_file_with_quoted_line_breaks_is_read_in_parts(spark, tmp_path):
    """Made-up rows whose fields hold quotes, separators and line breaks, in files with both kinds of line ends."""
    random.seed(3)
    parts, want = ["a", 'q"u"o', "l\nb\n\n", "", "c,d", " p ", "\r\nz", '"'], []
    (tmp_path / "in").mkdir()
    for name, end in [("a", "\n"), ("b", "\r\n")]:
        rows = [[random.choice(parts) * random.randint(1, 9) for _ in range(3)] for _ in range(100)] + [["long\n" * 500, "", "x"]]
        with open(tmp_path / "in" / f"{name}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator=end).writerows([["x", "y", "z"], *rows])
            file.write(end * 2)
        want += rows
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        records = read_records(spark, str(tmp_path / "in"), str(tmp_path / "stage"))
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert spark.read.parquet(str(tmp_path / "stage")).select("file", "block").distinct().count() > 10
    assert records.where("header").count() == 2
    values = F.from_csv("value", "x string, y string, z string", {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    found = records.where("not header").orderBy("number").select("number", values.alias("v")).collect()
    assert [r["number"] for r in found] == list(range(len(want)))
    assert [[x or "" for x in r["v"]] for r in found] == want


def test_missing_tokens(spark, tiny):
    df = read_raw_encounters(spark, os.path.join(tiny, "raw_encounters.parquet"))
    tokens = df.where(F.col("zip_code").isin("N/A", "") | F.col("date_of_birth").isin("N/A", "")).count()
    assert tokens == 0
    kept = df.where(F.col("zip_code").isin("XXXXX", "0000")).count()
    raw_kept = raw(spark, tiny).where(F.col("zip_code").isin("XXXXX", "0000")).count()
    assert kept == raw_kept


def test_clean_written_csv_has_no_identifiers(spark, tiny):
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    write_csv(clean_encounters(raw(spark, tiny)), os.path.join(folder, "clean.csv"))
    header = spark.read.option("header", True).csv(os.path.join(folder, "clean.csv")).columns
    assert not {"patient_id", "first_name", "last_name", "date_of_birth"} & set(header)


def test_csv_bad_numbers_become_null(spark):
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    path = os.path.join(folder, "raw.csv")
    from wardflow.schema import REQUIRED_COLUMNS
    header = ",".join(REQUIRED_COLUMNS)
    values = {c: "" for c in REQUIRED_COLUMNS}
    # Made-up row with text in numeric fields and a decimal visit number.
    values.update({"patient_id": "PT9", "age": "sixty", "visit_number": "2.0", "bmi": "NaN", "has_pcp": "maybe",
                   "readmitted_30day": "1", "ed_visits_past_6mo": "3"})
    with open(path, "w") as f:
        f.write(header + "\n" + ",".join(values[c] for c in REQUIRED_COLUMNS) + "\n")
    row = read_raw_csv(spark, path).first()
    assert row["age"] is None and row["visit_number"] == 2 and row["bmi"] is None and row["has_pcp"] is None
    assert row["readmitted_30day"] == 1 and row["ed_visits_past_6mo"] == 3 and row["hba1c_pct"] is None
    assert row["source_line"] == 1


def test_csv_files_are_read_by_their_own_header(spark, tmp_path):
    """Files may order their columns differently, and one without an optional lab is fine. Rows are made up."""
    from wardflow.plans.cleaning import clean_csv_delivery
    from wardflow.schema import RAW_DATA_COLUMNS

    def line(columns, **values):
        return ",".join('"' + str(values.get(c, "")).replace('"', '""') + '"' for c in columns)

    first, second = list(RAW_DATA_COLUMNS), [c for c in reversed(RAW_DATA_COLUMNS) if c != "hba1c_pct"]
    visit = {"patient_id": "PT1", "admit_date": "2024-01-05", "readmitted_30day": 0, "inpatient_mortality": 0}
    texts = {"a.csv": [first, visit | {"state": ' I"L,\n ', "hba1c_pct": 6.5}, visit | {"patient_id": "", "state": "NA"}],
             "b.csv": [second, visit | {"state": "later copy"}, visit | {"admit_date": "2024-02-01", "state": "OH"}]}
    (tmp_path / "in").mkdir()
    for name, (columns, *rows) in texts.items():
        (tmp_path / "in" / name).write_text("\n".join([",".join(columns), *[line(columns, **r) for r in rows]]) + "\n")
    got = clean_csv_delivery(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {(r["research_id"] is None, str(r["admit_date"]), r["state"], r["hba1c_pct"]) for r in got} == {
        (False, "2024-01-05", ' I"L,\n ', 6.5), (True, "2024-01-05", None, None), (False, "2024-02-01", "OH", None)}
    assert len(got) == 3

    (tmp_path / "in" / "c.csv").write_text("patient_id,admit_date\nPT2,2024-01-01\n")
    with pytest.raises(SchemaMismatch):
        clean_csv_delivery(spark, str(tmp_path / "in"), str(tmp_path / "never"))
    assert not (tmp_path / "never").exists()
