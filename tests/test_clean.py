import datetime as dt

from wardflow.operators import clean as C
from wardflow.operators.dedup import dedup_exact, keep_first_encounter

from rows import raw_rows


def by_line(df):
    return {r["source_line"]: r for r in df.collect()}


def test_standardize_categoricals(spark):
    df = raw_rows(spark, [
        {"source_line": 1, "department": " ER\t", "gender": "m", "insurance_type": " medicare "},
        {"source_line": 2, "department": "er", "gender": "", "insurance_type": ""},
        {"source_line": 3, "department": "", "gender": "F", "insurance_type": "Private"},
        {"source_line": 4, "department": "   ", "gender": None, "insurance_type": None},
    ])
    out = by_line(C.standardize_categoricals(df))
    assert (out[1]["department"], out[1]["gender"], out[1]["insurance_type"]) == ("Emergency", "Unknown", "Medicare")
    assert (out[2]["department"], out[2]["gender"], out[2]["insurance_type"]) == ("er", "Unknown", None)
    assert (out[3]["department"], out[3]["gender"], out[3]["insurance_type"]) == (None, "Female", "Private")
    assert (out[4]["department"], out[4]["gender"]) == ("", "Unknown")


def test_zip_rules(spark):
    values = {"60614": "606", "845": "008", "0000": "000", "99999": "999", "123456": None, "XXXXX": None,
              " 60 14": None, "N/A": None, "": None, " 60614\t": "606"}
    df = raw_rows(spark, [{"source_line": i, "zip_code": z} for i, z in enumerate(values)])
    out = by_line(C.validate_zip(df))
    for i, (z, want) in enumerate(values.items()):
        assert out[i]["zip_code"] == want, z


def test_dates_stay_age(spark):
    df = raw_rows(spark, [
        {"source_line": 1, "admit_date": "2020-08-01", "discharge_date": "2020-08-05", "date_of_birth": "1960-01-01", "age": 10.0},
        {"source_line": 2, "admit_date": "2020-07-03", "discharge_date": "2020-07-01", "date_of_birth": "1900-01-01", "age": 40.0},
        {"source_line": 3, "admit_date": "2031-02-30", "discharge_date": "2020-07-01", "date_of_birth": "Unknown", "age": 40.0},
        {"source_line": 4, "admit_date": "2020-07-03", "discharge_date": "2020-07-03", "date_of_birth": None, "age": 130.0},
    ])
    out = by_line(C.parse_dates_stay_age(df))
    assert out[1]["age"] == 61 and out[1]["length_of_stay_days"] == 4 and out[1]["birth_year"] == 1960
    assert out[2]["age"] is None and out[2]["length_of_stay_days"] is None and out[2]["birth_year"] == 1900
    assert out[3]["admit_date"] is None and out[3]["age"] == 40 and out[3]["birth_year"] is None
    assert out[4]["length_of_stay_days"] == 0 and out[4]["age"] is None
    assert out[1]["admit_date"] == dt.date(2020, 8, 1)


def test_charges_and_bounds(spark):
    df = raw_rows(spark, [
        {"source_line": 1, "total_charges_usd": -500.0, "o2_saturation_pct": 50.0},
        {"source_line": 2, "total_charges_usd": -20_000_000.0, "o2_saturation_pct": 100.0},
        {"source_line": 3, "total_charges_usd": None, "o2_saturation_pct": 100.1},
        {"source_line": 4, "total_charges_usd": 10_000_000.0, "o2_saturation_pct": float("nan")},
    ])
    out = by_line(C.null_out_of_range(C.clean_charges(df)))
    assert (out[1]["total_charges_usd"], out[1]["charge_sign_corrected"]) == (500.0, 1)
    assert (out[2]["total_charges_usd"], out[2]["charge_sign_corrected"]) == (None, 1)
    assert (out[3]["total_charges_usd"], out[3]["charge_sign_corrected"]) == (None, 0)
    assert out[4]["total_charges_usd"] == 10_000_000.0
    assert [out[i]["o2_saturation_pct"] for i in (1, 2, 3, 4)] == [50.0, 100.0, None, None]


def test_outcome_flags(spark):
    df = raw_rows(spark, [
        {"source_line": 1, "readmitted_30day": 1, "days_to_readmission": 5.0, "inpatient_mortality": 1, "discharge_disposition": "Home"},
        {"source_line": 2, "readmitted_30day": 1, "days_to_readmission": 31.0, "inpatient_mortality": 0, "discharge_disposition": "home"},
        {"source_line": 3, "readmitted_30day": 1, "days_to_readmission": 30.0, "inpatient_mortality": 0, "discharge_disposition": "Expired"},
        {"source_line": 4, "readmitted_30day": 0, "days_to_readmission": 7.0, "inpatient_mortality": 1, "discharge_disposition": None},
        {"source_line": 5, "readmitted_30day": 1, "days_to_readmission": 0.0, "inpatient_mortality": 1, "discharge_disposition": "SNF"},
    ])
    out = by_line(C.clean_outcome_flags(df))
    pick = lambda r: (r["readmitted_30day"], r["days_to_readmission"], r["readmission_days_missing"], r["discharge_disposition"])
    assert pick(out[1]) == (0, None, 0, "Expired")
    assert pick(out[2]) == (1, None, 1, None)
    assert pick(out[3]) == (1, 30, 0, "Expired")
    assert pick(out[4]) == (0, None, 0, None)
    assert pick(out[5]) == (0, None, 0, None)


def test_pseudonym_and_identifiers(spark):
    df = raw_rows(spark, [{"source_line": 1, "patient_id": "PT000001", "first_name": "A", "last_name": "B"}])
    out = C.drop_identifiers(C.pseudonymize(df))
    assert out.first()["research_id"] == "371bfa7915e9"
    assert not {"patient_id", "first_name", "last_name"} & set(out.columns)


def test_dedup_keeps_smallest_line(spark):
    # Copies in reverse file order, a padded date that is a different key, and a null field.
    df = raw_rows(spark, [
        {"source_line": 9, "patient_id": "PT1", "admit_date": "2020-01-05", "gender": "Male"},
        {"source_line": 3, "patient_id": "PT1", "admit_date": "2020-01-05", "gender": "Female"},
        {"source_line": 4, "patient_id": "PT1", "admit_date": " 2020-01-05"},
        {"source_line": 5, "patient_id": "PT1", "admit_date": "2020-01-05", "gender": "Female"},
    ]).repartition(3)
    kept = sorted(r["source_line"] for r in keep_first_encounter(df).collect())
    assert kept == [3, 4]
    exact = sorted(r["source_line"] for r in dedup_exact(df).collect())
    assert exact == [3, 4, 9]


def test_clean_encounters_drops_identifiers(spark):
    df = raw_rows(spark, [{"source_line": 1, "patient_id": "PT000001", "admit_date": "2020-01-01", "discharge_date": "2020-01-03",
                           "readmitted_30day": 0, "inpatient_mortality": 0, "visit_number": 1, "race_ethnicity": ""}])
    out = C.clean_encounters(df)
    row = out.first()
    assert "patient_id" not in out.columns and "date_of_birth" not in out.columns
    assert row["research_id"] == "371bfa7915e9" and row["race_ethnicity"] is None
    assert row["length_of_stay_days"] == 2
    assert dict(out.dtypes)["days_to_readmission"] == "tinyint"
