"""Compare jobs with SQL stating their expected results, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from wardflow.plans import cleaning, extracts, model, quality, readmissions, refresh, scoring, sql, star, stays, synth

TABLES = ["raw_encounters", "encounter_extracts", "issue_log", "dx_catalog", "proc_catalog",
          "warehouse_patients", "warehouse_encounters"]

CASES = {
    "readmission_rate_by_payer": (readmissions.readmission_rate_by_payer, sql.READMISSION_RATE_BY_PAYER_SQL),
    "rate_by_insurance": (readmissions.rate_by_insurance, sql.RATE_BY_INSURANCE_SQL),
    "rate_by_month": (readmissions.rate_by_month, sql.RATE_BY_MONTH_SQL),
    "link_index_visits": (readmissions.link_index_visits, sql.LINK_INDEX_VISITS_SQL),
    "validate_linkage": (readmissions.validate_linkage, sql.VALIDATE_LINKAGE_SQL),
    "assign_encounter_ids": (model.assign_encounter_ids, sql.ASSIGN_ENCOUNTER_IDS_SQL),
    "visits_per_patient": (quality.visits_per_patient, sql.VISITS_PER_PATIENT_SQL),
    "mean_and_max_visits": (quality.mean_and_max_visits, sql.MEAN_AND_MAX_VISITS_SQL),
    "reidentification_risk": (quality.reidentification_risk, sql.REIDENTIFICATION_RISK_SQL),
    "comorbidity_pairs": (cleaning.comorbidity_pairs, sql.COMORBIDITY_PAIRS_SQL),
    "reconcile_medications": (readmissions.reconcile_medications, sql.RECONCILE_MEDICATIONS_SQL),
    "list_corrections": (extracts.list_corrections, sql.LIST_CORRECTIONS_SQL),
    "repair_encounters": (cleaning.repair_encounters, sql.REPAIR_ENCOUNTERS_SQL),
    "pseudonym_collisions": (quality.pseudonym_collisions, sql.PSEUDONYM_COLLISIONS_SQL),
    "length_of_stay_outliers": (stays.length_of_stay_outliers, sql.LENGTH_OF_STAY_OUTLIERS_SQL),
    "daily_census": (stays.daily_census, sql.DAILY_CENSUS_SQL),
    "value_counts": (quality.value_counts, sql.VALUE_COUNTS_SQL),
    "count_range_violations": (quality.count_range_violations, sql.COUNT_RANGE_VIOLATIONS_SQL),
    "dataset_overview": (quality.dataset_overview, sql.DATASET_OVERVIEW_SQL),
    "duplicate_count": (quality.duplicate_count, sql.DUPLICATE_COUNT_SQL),
    "generation_quality_report": (quality.generation_quality_report, sql.GENERATION_QUALITY_REPORT_SQL),
    "standardize_categoricals": (cleaning.standardize_categoricals, sql.STANDARDIZE_CATEGORICALS_SQL),
    "parse_dates_stay_age": (cleaning.parse_dates_stay_age, sql.PARSE_DATES_STAY_AGE_SQL),
    "clean_vitals_labs": (cleaning.clean_vitals_labs, sql.CLEAN_VITALS_LABS_SQL),
    "clean_charges": (cleaning.clean_charges, sql.CLEAN_CHARGES_SQL),
    "clean_satisfaction": (cleaning.clean_satisfaction, sql.CLEAN_SATISFACTION_SQL),
    "validate_zip": (cleaning.validate_zip, sql.VALIDATE_ZIP_SQL),
    "clean_outcome_flags": (cleaning.clean_outcome_flags, sql.CLEAN_OUTCOME_FLAGS_SQL),
    "clean_ed_visits": (cleaning.clean_ed_visits, sql.CLEAN_ED_VISITS_SQL),
    "pseudonymize_patients": (cleaning.pseudonymize_patients, sql.PSEUDONYMIZE_PATIENTS_SQL),
    "clean_encounters": (cleaning.clean_encounters, sql.CLEAN_ENCOUNTERS_SQL),
    "clean_preview": (cleaning.clean_preview, sql.CLEAN_PREVIEW_SQL),
    "dedup_encounters": (cleaning.dedup_encounters, sql.DEDUP_ENCOUNTERS_SQL),
    "dedup_exact_rows": (cleaning.dedup_exact_rows, sql.DEDUP_EXACT_ROWS_SQL),
    "table_patients": (model.table_patients, sql.TABLE_PATIENTS_SQL),
    "table_encounters": (model.table_encounters, sql.TABLE_ENCOUNTERS_SQL),
    "table_encounter_outcomes": (model.table_encounter_outcomes, sql.TABLE_ENCOUNTER_OUTCOMES_SQL),
    "table_ed_utilization": (model.table_ed_utilization, sql.TABLE_ED_UTILIZATION_SQL),
    "rate_by_diagnosis": (readmissions.rate_by_diagnosis, sql.RATE_BY_DIAGNOSIS_SQL),
    "rate_by_social_factor": (readmissions.rate_by_social_factor, sql.RATE_BY_SOCIAL_FACTOR_SQL),
    "rate_by_stay": (readmissions.rate_by_stay, sql.RATE_BY_STAY_SQL),
    "readmission_timing": (readmissions.readmission_timing, sql.READMISSION_TIMING_SQL),
    "rate_by_department_age": (readmissions.rate_by_department_age, sql.RATE_BY_DEPARTMENT_AGE_SQL),
    "find_by_medication": (readmissions.find_by_medication, sql.FIND_BY_MEDICATION_SQL),
    "derive_readmissions": (readmissions.derive_readmissions, sql.DERIVE_READMISSIONS_SQL),
    "readmission_diagnosis_mix": (readmissions.readmission_diagnosis_mix, sql.READMISSION_DIAGNOSIS_MIX_SQL),
    "score_readmission_risk": (scoring.score_readmission_risk, sql.SCORE_READMISSION_RISK_SQL),
    "score_mortality_risk": (scoring.score_mortality_risk, sql.SCORE_MORTALITY_RISK_SQL),
    "seasonal_weights": (scoring.seasonal_weights, sql.SEASONAL_WEIGHTS_SQL),
    "read_raw_encounters": (cleaning.read_raw_encounters_job, sql.READ_RAW_ENCOUNTERS_SQL),
    "empty_to_null": (cleaning.empty_to_null, sql.EMPTY_TO_NULL_SQL),
    "missing_profile": (quality.missing_profile, sql.MISSING_PROFILE_SQL),
    "distinct_values": (quality.distinct_values, sql.DISTINCT_VALUES_SQL),
    "constraint_report": (quality.constraint_report, sql.CONSTRAINT_REPORT_SQL),
    "coerce_for_load": (star.coerce_for_load, sql.COERCE_FOR_LOAD_SQL),
    "dim_patients": (star.dim_patients, sql.DIM_PATIENTS_SQL),
    "attach_fingerprint_id": (star.attach_fingerprint_id, sql.ATTACH_FINGERPRINT_ID_SQL),
    "lookup_patient_id": (star.lookup_patient_id, sql.LOOKUP_PATIENT_ID_SQL),
    "fact_encounters": (star.fact_encounters, sql.FACT_ENCOUNTERS_SQL),
    "split_codes": (star.split_codes, sql.SPLIT_CODES_SQL),
    "dim_diagnoses": (star.dim_diagnoses, sql.DIM_DIAGNOSES_SQL),
    "dim_procedures": (star.dim_procedures, sql.DIM_PROCEDURES_SQL),
    "dim_vitals": (star.dim_vitals, sql.DIM_VITALS_SQL),
    "estimate_charges": (scoring.estimate_charges, sql.ESTIMATE_CHARGES_SQL),
    "add_followup_rows": (synth.add_followup_rows, sql.ADD_FOLLOWUP_ROWS_SQL),
    "normalize_encounter_model": (model.normalize_encounter_model, sql.NORMALIZE_ENCOUNTER_MODEL_SQL),
    "load_star_schema": (star.load_star_schema, sql.LOAD_STAR_SCHEMA_SQL),
    "table_vitals": (model.table_vitals, sql.TABLE_VITALS_SQL),
    "table_lab_results": (model.table_lab_results, sql.TABLE_LAB_RESULTS_SQL),
    "join_encounter_model": (model.join_encounter_model, sql.JOIN_ENCOUNTER_MODEL_SQL),
    "rate_by_provider": (readmissions.rate_by_provider, sql.RATE_BY_PROVIDER_SQL),
    "excess_readmissions": (readmissions.excess_readmissions, sql.EXCESS_READMISSIONS_SQL),
    "readmission_study": (readmissions.readmission_study, sql.READMISSION_STUDY_SQL),
    "find_remaining_issues": (cleaning.find_remaining_issues, sql.FIND_REMAINING_ISSUES_SQL),
    "repair_diagnosis_codes": (cleaning.repair_diagnosis_codes, sql.REPAIR_DIAGNOSIS_CODES_SQL),
    "stream_readmission_alerts": (extracts.stream_readmission_alerts, sql.STREAM_READMISSION_ALERTS_SQL),
    "refresh_encounter_model": (refresh.refresh_encounter_model, sql.REFRESH_ENCOUNTER_MODEL_SQL),
    "check_required_columns": (quality.check_required_columns, sql.CHECK_REQUIRED_COLUMNS_SQL),
}


def normalise(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def rows_key(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def folders(data_root):
    return [os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, folders, name):
    job, query = CASES[name]
    for folder in folders:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        expected = con.execute(query).fetchall()
        df = job(spark, folder)
        got = [tuple(r) for r in df.collect()]
        assert rows_key(got) == rows_key(expected), (name, folder)
