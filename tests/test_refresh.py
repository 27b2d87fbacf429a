"""The refreshed model is the same however the extracts are delivered."""

from pyspark.sql import functions as F

from wardflow.plans.inputs import extracts, raw
from wardflow.plans.refresh import read_model, refresh_model


def test_extracts_one_by_one_or_together(spark, tiny, tmp_path):
    base, weekly = raw(spark, tiny), extracts(spark, tiny).where("extract_id <= 3")
    together = refresh_model(spark, base, weekly, str(tmp_path / "a")).collect()
    for last in (1, 2, 3, 3):  # the last one is delivered twice
        single = refresh_model(spark, base, weekly.where(F.col("extract_id") == last), str(tmp_path / "b"))
    assert sorted(map(str, single.collect())) == sorted(map(str, together))
    assert {r["encounter_id"] for r in together} == set(range(1, len(together) + 1))
    assert {r["status"] for r in together} == {"kept", "updated", "new"}

    model = read_model(spark, str(tmp_path / "b"))
    assert set(model) == {"patients", "encounters", "vitals", "lab_results", "encounter_outcomes", "ed_utilization"}
    people = model.pop("patients")
    assert people.count() == people.select("research_id").distinct().count() == len({r["research_id"] for r in together})
    for table in model.values():
        assert table.count() == table.select("encounter_id").distinct().count() == len(together)
        assert not {"patient_id", "first_name", "last_name", "date_of_birth"} & set(table.columns)


def test_refresh_writes_only_touched_months(spark, tiny, tmp_path):
    base, weekly = raw(spark, tiny), extracts(spark, tiny)
    refresh_model(spark, base, weekly.where("extract_id <= 2"), str(tmp_path))
    before = {t: rows.inputFiles() for t, rows in read_model(spark, str(tmp_path)).items()}
    week = weekly.where("extract_id = 3").withColumn("department", F.lit("Oncology"))
    touched = {r[0] for r in week.select(F.substring("admit_date", 1, 7)).distinct().collect()}
    refresh_model(spark, base, week, str(tmp_path))
    after = read_model(spark, str(tmp_path))
    for name, rows in after.items():
        if name != "patients":
            written = {f.split("admit_month_key=")[1].split("/")[0] for f in set(rows.inputFiles()) - set(before[name])}
            assert written == touched and set(rows.inputFiles()) & set(before[name])
    assert after["encounters"].where("department = 'Oncology'").count() >= week.select("patient_id", "admit_date").distinct().count()


def test_an_empty_model_can_be_read(spark, tiny, tmp_path):
    none = refresh_model(spark, raw(spark, tiny).limit(0), extracts(spark, tiny).limit(0), str(tmp_path))
    assert none.count() == 0 and all(rows.count() == 0 for rows in read_model(spark, str(tmp_path)).values())
