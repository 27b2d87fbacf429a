from wardflow.operators import score as S
from wardflow.operators import star as W

from rows import raw_rows


def test_split_codes_and_children(spark):
    df = raw_rows(spark, [
        {"source_line": 10, "secondary_dx_codes": "I10| |E11.9|I10", "procedure_codes": "99213|", "primary_dx_code": " "},
        {"source_line": 11, "secondary_dx_codes": None, "procedure_codes": "", "primary_dx_code": "A41.9",
         "primary_dx_description": "Sepsis"},
        {"source_line": 12, "secondary_dx_codes": " I10| |E11.9", "procedure_codes": None, "primary_dx_code": None},
    ])
    codes = {r["source_line"]: (r["secondary_codes"], r["procedures"]) for r in W.split_codes(df).collect()}
    assert codes[10] == (["I10", "E11.9", "I10"], ["99213"])
    assert codes[11] == ([], [])
    keyed = W.encounter_keys(df)
    dx = sorted((r["encounter_id"], r["dx_sequence"], r["dx_type"], r["icd10_cm_code"]) for r in W.dim_diagnoses(keyed).collect())
    assert dx == [(1, 2, "Secondary", "I10"), (1, 3, "Secondary", "E11.9"), (1, 4, "Secondary", "I10"),
                  (2, 1, "Principal", "A41.9"), (3, 2, "Secondary", "I10"), (3, 3, "Secondary", "E11.9")]
    procs = [(r["encounter_id"], r["proc_sequence"], r["proc_type"]) for r in W.dim_procedures(keyed).collect()]
    assert procs == [(1, 1, "Principal")]


def test_load_coercions(spark):
    df = raw_rows(spark, [
        {"source_line": 1, "zip_code": "0000", "age": 65.7, "gender": "   "},
        {"source_line": 2, "zip_code": "123456", "age": None, "gender": " Male"},
        {"source_line": 3, "zip_code": " 845 ", "age": -3.5, "gender": "F"},
        {"source_line": 4, "zip_code": "XXXXX", "age": 1.0, "gender": None},
        {"source_line": 5, "zip_code": "\t", "age": 2.0, "gender": ""},
    ])
    out = {r["source_line"]: r for r in W.coerce_for_load(df).collect()}
    assert [out[i]["zip_code"] for i in range(1, 6)] == ["00000", "123456", "00845", None, None]
    assert [out[i]["age"] for i in range(1, 6)] == [65, None, -3, 1, 2]
    assert [out[i]["gender"] for i in range(1, 6)] == [None, " Male", "F", None, None]


def test_fingerprints_and_lookup(spark):
    base = {"gender": "Male", "race_ethnicity": "White", "state": "CA", "zip_code": "02134", "insurance_type": "VA"}
    df = raw_rows(spark, [
        {"source_line": 5, "age": 70.0, "visit_number": 1, **base},
        {"source_line": 2, "age": 70.2, "visit_number": 3, **base},
        {"source_line": 9, "age": 70.0, "visit_number": 1, **base},
        {"source_line": 7, "age": None, "visit_number": 1, "gender": None},
        {"source_line": 8, "age": None, "visit_number": 1, "gender": None},
    ])
    dim = W.dim_patients(df)
    keys = {r["source_line"]: r["fingerprint_id"] for r in W.attach_fingerprint_id(df, W.fingerprints(df)).collect()}
    assert keys == {2: 1, 5: 2, 9: 2, 7: 3, 8: 3}
    looked = {r["source_line"]: r["patient_key"] for r in W.lookup_patient_id(df, dim).collect()}
    assert looked == {2: 2, 5: 2, 9: 2, 7: 3, 8: 3}


def catalog(spark):
    return spark.createDataFrame([("A41.9", "Sepsis", ["ICU"], "critical", True, [12, 1, 2]),
                                  ("I10", "Hypertension", ["Cardiology"], "low", False, [])],
                                 "dx_code string, description string, departments array<string>, severity string, "
                                 "seasonal boolean, peak_months array<int>")


def test_risk_scores(spark):
    df = raw_rows(spark, [
        {"source_line": 1, "age": 65.0, "primary_dx_code": "I10", "insurance_type": "Private", "length_of_stay_days": 2.0, "has_pcp": True},
        {"source_line": 2, "age": 81.0, "primary_dx_code": "A41.9", "insurance_type": " Uninsured", "length_of_stay_days": 15.0, "has_pcp": False},
        {"source_line": 3, "age": 86.0, "primary_dx_code": "A41.9", "department": " ICU "},
    ])
    r = {x["source_line"]: x["readmit_risk"] for x in S.score_readmission_risk(df, catalog(spark)).collect()}
    assert r[1] == 0.08 and r[2] == 0.60
    m = {x["source_line"]: x["mortality_risk"] for x in S.score_mortality_risk(df, catalog(spark)).collect()}
    assert m[3] == 0.22 and m[1] == 0.01


def test_seasonal_weights(spark):
    w = {(r["month"], r["dx_code"]): (r["weight"], r["share"]) for r in S.seasonal_weights(catalog(spark)).collect()}
    assert w[(1, "A41.9")][0] == 1.8 and w[(3, "A41.9")][0] == 1.3 and w[(7, "A41.9")][0] == 0.6
    assert w[(7, "I10")][0] == 1.0
    assert abs(sum(v[1] for k, v in w.items() if k[0] == 7) - 1.0) < 1e-5


def test_estimate_charges(spark):
    procs = spark.createDataFrame([("99213", "ICU", "Visit", 100.0), ("93000", "Cardiology", "ECG", 50.0)],
                                  "cpt_code string, department string, description string, price_usd double")
    df = raw_rows(spark, [
        {"source_line": 1, "department": " ICU", "length_of_stay_days": 2.0, "procedure_codes": "99213| 99213|X", "admit_type": "Trauma"},
        {"source_line": 2, "department": "Nowhere", "length_of_stay_days": 0.0, "procedure_codes": None, "admit_type": "Elective"},
        {"source_line": 3, "department": "ICU", "length_of_stay_days": None, "procedure_codes": "99213"},
    ])
    out = {r["source_line"]: r["expected_charges"] for r in S.estimate_charges(df, procs).collect()}
    assert out[1] == round((15000 * (1 + 0.295 * 2) + 200) * 1.4, 2)
    assert out[2] == 5000.0 and out[3] is None
