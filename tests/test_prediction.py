"""The readmission model and the stream of readmission alerts, on small changes to real-looking tables."""

from itertools import product

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rows import raw_rows
from wardflow.operators import predict
from wardflow.operators.clean import clean_encounters
from wardflow.operators.dedup import keep_first_encounter
from wardflow.operators.predict import fit_odds
from wardflow.operators.release import COLUMNS as release_columns
from wardflow.plans import cleaning, readmissions, scoring
from wardflow.plans.inputs import raw, table
from wardflow.streaming.alerts import find_alerts, watch_readmissions


def test_predictions_ignore_what_is_not_known_at_discharge(spark, tiny, tmp_path):
    got = {r["source_line"]: r["probability"] for r in scoring.train_readmission_model(spark, tiny, str(tmp_path / "run")).collect()}
    kept, catalog = keep_first_encounter(raw(spark, tiny)), table(spark, tiny, "dx_catalog")
    hidden = kept.withColumns({"first_name": F.lit("x"), "days_to_readmission": F.lit(3.0), "readmitted_30day": F.lit(1)})
    rows, _ = predict.with_features(hidden, catalog)
    held_out = predict.held_out_patients(rows)
    patients = rows.select("patient_id", held_out.alias("out")).distinct().agg(F.avg(F.col("out").cast("int"))).first()[0]
    assert 0.15 <= patients <= 0.25
    again = {r["source_line"]: r["probability"] for r in
             predict.predict(PipelineModel.load(str(tmp_path / "run" / "model")), rows.where(held_out)).collect()}
    assert again == got and all(0 <= p <= 1 for p in got.values())


def test_alerts_need_no_order_of_arrival(spark, tmp_path):
    """Made-up stays: the earlier one arrives in a later file, and one file arrives twice."""
    base = raw_rows(spark, [{"source_line": 1, "patient_id": "A", "admit_date": "2024-01-01", "discharge_date": "2024-01-03"}])
    visits = [("A", "2024-02-02", "2024-02-04"), ("B", "2024-03-20", "2024-03-21"), ("A", "2024-02-30", "2024-03-01"),
              ("B", "2024-03-01", "2024-03-10"), ("B", "2024-03-01", "2024-03-12"), ("B", "2024-03-20", "2024-03-21")]
    source = tmp_path / "in"
    for number, (patient, admit, discharge) in enumerate(visits):
        row = raw_rows(spark, [{"source_line": 1, "patient_id": patient, "admit_date": admit, "discharge_date": discharge}])
        (row.drop("source_line").withColumns({"extract_id": F.lit(number), "extracted_at": F.current_timestamp()})
            .coalesce(1).write.mode("append").parquet(str(source)))
        if number in (2, 5):  # two runs, the second going on after the first
            found = watch_readmissions(spark, base, str(source), str(tmp_path / "work"), max_files_per_trigger=1)
            alerts = {(r[0], str(r[1]), str(r[2]), r[3]) for r in found.collect()}
            a = ("A", "2024-02-02", "2024-01-03", 30)
            assert alerts == ({a} if number == 2 else {a, ("B", "2024-03-20", "2024-03-12", 8)})


def test_a_batch_opens_only_the_periods_around_its_stays(spark, tmp_path):
    """Made-up stays years apart; the file of the untouched period can't be read."""
    def stay(admit, discharge):
        return raw_rows(spark, [{"source_line": 1, "patient_id": "A", "admit_date": admit, "discharge_date": discharge}])

    find_alerts(spark, stay("2010-05-01", "2010-05-04"), 0, str(tmp_path)).collect()
    for file in tmp_path.glob("*/batch=0/period=*/*.parquet"):
        file.with_name(f".{file.name}.crc").unlink()
        file.write_bytes(b"unreadable")
    find_alerts(spark, stay("2024-01-01", "2024-01-03"), 1, str(tmp_path)).collect()
    found = find_alerts(spark, stay("2024-02-01", "2024-02-02"), 2, str(tmp_path)).collect()
    assert [(str(r["admit_date"]), str(r["prior_discharge"])) for r in found] == [("2024-02-01", "2024-01-03")]


def test_odds_satisfy_the_likelihood_equations():
    rng = np.random.default_rng(1)
    x = np.c_[np.ones(64), np.array(list(product((0, 1), repeat=6)))].astype(float)
    n = rng.integers(20, 900, 64).astype(float)
    hits = rng.binomial(n.astype(int), 1 / (1 + np.exp(2 - x @ np.array([0, .5, -.3, .2, 1, 0, .1])))).astype(float)
    hits[x[:, 6] == 1] = 0  # the last factor excludes a readmission, so its odds have no finite estimate
    b, error = fit_odds(x, n, hits)
    assert np.isnan(b[6]) and np.isfinite(b[:6]).all() and (error[:6] > 0).all()
    rest = x[:, 6] == 0
    share = 1 / (1 + np.exp(-x[rest][:, :6] @ b[:6]))
    assert np.abs(x[rest][:, :6].T @ (hits[rest] - n[rest] * share)).max() < 1e-6
    assert np.isnan(fit_odds(x, n, np.zeros(64))[0]).all()


def test_odds_ratios_of_encounters(spark, sf001):
    found = {r["factor"]: r for r in readmissions.readmission_odds_ratios(spark, sf001).collect()}
    clean = clean_encounters(raw(spark, sf001))
    old = clean.where("age > 65")
    assert len(found) == 13 and found["age_over_65"]["encounters"] == old.count()
    assert found["age_over_65"]["readmissions"] == old.where("readmitted_30day = 1").count()
    assert all(r["ci_low"] < r["odds_ratio"] < r["ci_high"] for r in found.values() if r["odds_ratio"] is not None)


def test_release_names_nobody(spark, tiny, tmp_path):
    rows = cleaning.safe_harbor_release(spark, tiny, str(tmp_path))
    release = spark.read.parquet(str(tmp_path / "release"))
    assert release.columns == release_columns and release.count() == rows.count()
    kept = clean_encounters(raw(spark, tiny))
    joined = rows.join(kept.select("source_line", "research_id", F.col("age").alias("_age")), "source_line")
    assert joined.count() == rows.count() == kept.count()
    assert joined.groupBy("person").agg(F.count_distinct("research_id").alias("n")).where("n <> 1").count() == 0
    assert joined.select("person").distinct().count() == kept.select("research_id").distinct().count()
    assert joined.where("age <> least(_age, 90)").count() == 0
    lines = [r["person"] for r in joined.orderBy("source_line").collect()]
    assert [r["person"] for r in release.collect()] != lines
