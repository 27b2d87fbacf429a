"""SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each statement reads views named like the input tables. Shared fragments: the kept rows
(first row per encounter key in file order) with strictly parsed dates and stripped text.
"""

from wardflow.schema import RAW_DATA_COLUMNS, RAW_SCHEMA

STRIP = r"regexp_replace({c}, '^[\s\p{{Z}}\x0b\x85\x1c-\x1f]+|[\s\p{{Z}}\x0b\x85\x1c-\x1f]+$', '', 'g')"
PARSE = r"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
MEDICARE = "('Medcare','medcare','Medicre','medicre','Medicar','medicar','medicare','MEDICARE')"

KEPT_ENCOUNTERS = f"""
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, admit_date ORDER BY source_line) AS rn
    FROM raw_encounters) WHERE rn = 1),
parsed AS (
  SELECT *, {PARSE.format(c='admit_date')} AS a, {PARSE.format(c='discharge_date')} AS d FROM kept),
timeline AS (
  SELECT *, lag(d) OVER w AS prev_d, lead(a) OVER w AS next_a, lead(source_line) OVER w AS next_line
  FROM parsed WINDOW w AS (PARTITION BY patient_id ORDER BY a ASC NULLS LAST, source_line))
"""

READMISSION_RATE_BY_PAYER_SQL = f"""
WITH {KEPT_ENCOUNTERS},
payer AS (SELECT *, {STRIP.format(c="CASE WHEN insurance_type = '' THEN NULL ELSE insurance_type END")} AS p0 FROM timeline)
SELECT CASE WHEN p0 IN {MEDICARE} THEN 'Medicare' ELSE p0 END AS insurance_type,
       CAST(count(*) AS BIGINT) AS encounters,
       CAST(sum(CASE WHEN a - prev_d BETWEEN 1 AND 30 THEN 1 ELSE 0 END) AS BIGINT) AS readmissions,
       round_even(sum(CASE WHEN a - prev_d BETWEEN 1 AND 30 THEN 1 ELSE 0 END) / count(*), 4) AS rate
FROM payer GROUP BY 1
"""

RATE_BY_INSURANCE_SQL = f"""
WITH {KEPT_ENCOUNTERS},
payer AS (SELECT *, {STRIP.format(c="CASE WHEN insurance_type = '' THEN NULL ELSE insurance_type END")} AS p0 FROM kept)
SELECT CASE WHEN p0 IN {MEDICARE} THEN 'Medicare' ELSE p0 END AS insurance_type,
       CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(*) FILTER (WHERE readmitted_30day = 1 AND inpatient_mortality = 0) AS BIGINT) AS readmissions,
       round_even(count(*) FILTER (WHERE readmitted_30day = 1 AND inpatient_mortality = 0) / count(*), 4) AS rate
FROM payer GROUP BY 1
"""

RATE_BY_MONTH_SQL = f"""
WITH {KEPT_ENCOUNTERS}
SELECT strftime(a, '%Y-%m') AS admit_month, CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(*) FILTER (WHERE readmitted_30day = 1 AND inpatient_mortality = 0) AS BIGINT) AS readmissions,
       round_even(count(*) FILTER (WHERE readmitted_30day = 1 AND inpatient_mortality = 0) / count(*), 4) AS rate
FROM parsed GROUP BY 1
"""

LINK_INDEX_VISITS_SQL = f"""
WITH {KEPT_ENCOUNTERS}
SELECT source_line AS index_source_line, next_line AS readmission_source_line, CAST(next_a - d AS INTEGER) AS gap_days
FROM timeline WHERE readmitted_30day = 1 AND next_a - d BETWEEN 1 AND 30
"""

VALIDATE_LINKAGE_SQL = f"""
WITH {KEPT_ENCOUNTERS},
c AS (SELECT CASE
    WHEN readmitted_30day = 1 AND coalesce(next_a - d BETWEEN 1 AND 30, false) AND days_to_readmission = next_a - d THEN 'agree_days_match'
    WHEN readmitted_30day = 1 AND coalesce(next_a - d BETWEEN 1 AND 30, false) THEN 'agree_days_differ'
    WHEN readmitted_30day = 1 THEN 'flag_without_readmission'
    WHEN readmitted_30day = 0 AND coalesce(next_a - d BETWEEN 1 AND 30, false) THEN 'readmission_without_flag'
    WHEN readmitted_30day = 0 THEN 'neither' END AS outcome FROM timeline),
o(outcome) AS (VALUES ('agree_days_match'), ('agree_days_differ'), ('flag_without_readmission'),
                      ('readmission_without_flag'), ('neither'))
SELECT o.outcome, CAST(count(c.outcome) AS BIGINT) AS rows FROM o LEFT JOIN c USING (outcome) GROUP BY o.outcome
"""

ASSIGN_ENCOUNTER_IDS_SQL = f"""
WITH {KEPT_ENCOUNTERS}
SELECT source_line, CAST(row_number() OVER (ORDER BY source_line) AS BIGINT) AS encounter_id FROM kept
"""

VISITS_PER_PATIENT_SQL = """
SELECT visits, CAST(count(*) AS BIGINT) AS patients
FROM (SELECT patient_id, CAST(count(*) AS BIGINT) AS visits FROM raw_encounters GROUP BY patient_id) GROUP BY visits
"""

VALUE_COUNTS_SQL = """
WITH d AS (SELECT 'department' AS column_name, department AS value, CAST(count(*) AS BIGINT) AS rows
           FROM raw_encounters WHERE department IS NOT NULL GROUP BY department),
     p AS (SELECT 'insurance_type' AS column_name, insurance_type AS value, CAST(count(*) AS BIGINT) AS rows
           FROM raw_encounters WHERE insurance_type IS NOT NULL GROUP BY insurance_type),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value COLLATE "C" ASC) AS INTEGER) AS rank
           FROM (SELECT * FROM d UNION ALL SELECT * FROM p))
SELECT * FROM r WHERE column_name = 'insurance_type' OR rank <= 10
"""

COUNT_RANGE_VIOLATIONS_SQL = """
SELECT column_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'heart_rate_bpm' AS column_name, count(*) FILTER (WHERE heart_rate_bpm NOT BETWEEN 30 AND 180) AS violations FROM raw_encounters
  UNION ALL SELECT 'o2_saturation_pct', count(*) FILTER (WHERE o2_saturation_pct NOT BETWEEN 70 AND 100) FROM raw_encounters
  UNION ALL SELECT 'temperature_f', count(*) FILTER (WHERE temperature_f NOT BETWEEN 94 AND 106) FROM raw_encounters
  UNION ALL SELECT 'bp_systolic', count(*) FILTER (WHERE bp_systolic NOT BETWEEN 60 AND 220) FROM raw_encounters)
"""

DATASET_OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, 49 AS total_columns,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS distinct_patients,
       round_even(avg(readmitted_30day), 4) AS readmission_rate, round_even(avg(inpatient_mortality), 4) AS mortality_rate
FROM raw_encounters
"""

DUPLICATE_COUNT_SQL = """
SELECT 'raw_encounters' AS table_name,
       CAST((SELECT count(*) FROM raw_encounters) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_line) FROM raw_encounters)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'encounter_extracts',
       CAST((SELECT count(*) FROM encounter_extracts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter_extracts)) AS BIGINT)
"""

GENERATION_QUALITY_REPORT_SQL = """
SELECT issue_type, CAST(count(*) AS BIGINT) AS issues,
       list(details ORDER BY row_key, details COLLATE "C")[1:5] AS examples
FROM issue_log GROUP BY issue_type
"""

# --- cleaning ----------------------------------------------------------------------------

EMERGENCY = "('Emergancy','emergancy','Emrgency','emrgency','emergency','EMERGENCY','ER')"
CARDIOLOGY = "('Cardio','cardio','Cardiolgy','cardiolgy','CARDIOLOGY','cardiology')"
DISPOSITIONS = ("('Home','Skilled Nursing Facility','Home Health','AMA','Expired','Rehab','Transfer','Hospice',"
                "'Long-term Acute Care')")


def _bound(c: str, lo: float, hi: float) -> str:
    return f"CASE WHEN {c} BETWEEN {lo} AND {hi} THEN {c} END AS {c}"


_BOUNDS = {
    "bp_systolic": (50, 300), "bp_diastolic": (20, 200), "heart_rate_bpm": (20, 300), "o2_saturation_pct": (50, 100),
    "temperature_f": (90, 108), "bmi": (10, 80), "glucose_mg_dl": (20, 800), "creatinine_mg_dl": (0.1, 20),
    "potassium_meq_l": (1.5, 9), "sodium_meq_l": (100, 180), "wbc_k_ul": (0.5, 100), "hemoglobin_g_dl": (3, 22),
    "hba1c_pct": (3, 20), "lactate_mmol_l": (0.2, 30), "troponin_ng_ml": (0, 50),
}
_VITALS = ", ".join(_bound(c, lo, hi) for c, (lo, hi) in _BOUNDS.items())

# Every clean column of one raw row (from the view `src`), plus the raw key columns.
CLEAN_COLUMNS = f"""
steps AS (
  SELECT *, {PARSE.format(c='admit_date')} AS a, {PARSE.format(c='discharge_date')} AS d, {PARSE.format(c='date_of_birth')} AS b,
         {STRIP.format(c="nullif(department, '')")} AS dep0, {STRIP.format(c="nullif(gender, '')")} AS gen0,
         {STRIP.format(c="nullif(insurance_type, '')")} AS pay0, {STRIP.format(c="nullif(zip_code, '')")} AS zip0,
         CASE WHEN readmitted_30day = 0 THEN NULL ELSE days_to_readmission END AS days1,
         CASE WHEN discharge_disposition IN {DISPOSITIONS} THEN discharge_disposition END AS disp1,
         coalesce(inpatient_mortality = 1 AND readmitted_30day = 1, false) AS dead_readmit
  FROM src),
steps2 AS (
  SELECT *, CASE WHEN dead_readmit THEN 0 ELSE readmitted_30day END AS flag2,
         CASE WHEN dead_readmit THEN NULL ELSE days1 END AS days2,
         CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN round_even((a - b) / 365.25, 0) ELSE age END AS age0,
         CASE WHEN length(zip0) < 5 THEN lpad(zip0, 5, '0') ELSE zip0 END AS zip5,
         CASE WHEN gen0 IN ('male','MALE','M') THEN 'Male' WHEN gen0 IN ('female','FEMALE','F') THEN 'Female' ELSE gen0 END AS gen1
  FROM steps),
steps3 AS (
  SELECT *, CASE WHEN flag2 = 1 AND NOT coalesce(days2 BETWEEN 1 AND 30, false) THEN NULL ELSE days2 END AS days3 FROM steps2),
clean AS (
  SELECT source_line, patient_id, admit_date AS admit_text,
    substr(sha256(patient_id), 1, 12) AS research_id,
    CAST(CASE WHEN age0 BETWEEN 0 AND 120 THEN age0 END AS SMALLINT) AS age,
    CASE WHEN gen1 IN ('Male','Female','Non-binary','Unknown') THEN gen1 ELSE 'Unknown' END AS gender,
    nullif(race_ethnicity, '') AS race_ethnicity, nullif(state, '') AS state,
    CASE WHEN regexp_full_match(zip5, '[0-9]{{5}}') THEN substr(zip5, 1, 3) END AS zip_code,
    CASE WHEN pay0 IN {MEDICARE} THEN 'Medicare' ELSE pay0 END AS insurance_type,
    visit_number, a AS admit_date, nullif(admit_time, '') AS admit_time, d AS discharge_date,
    CAST(CASE WHEN d - a >= 0 THEN d - a END AS SMALLINT) AS length_of_stay_days,
    CASE WHEN dep0 IN {EMERGENCY} THEN 'Emergency' WHEN dep0 IN {CARDIOLOGY} THEN 'Cardiology' ELSE dep0 END AS department,
    nullif(admit_type, '') AS admit_type, nullif(primary_dx_code, '') AS primary_dx_code,
    nullif(primary_dx_description, '') AS primary_dx_description, nullif(secondary_dx_codes, '') AS secondary_dx_codes,
    nullif(procedure_codes, '') AS procedure_codes, nullif(procedure_descriptions, '') AS procedure_descriptions,
    nullif(medications, '') AS medications, nullif(attending_provider_id, '') AS attending_provider_id,
    {_VITALS},
    CASE WHEN abs(total_charges_usd) <= 10000000 THEN abs(total_charges_usd) END AS total_charges_usd,
    flag2 AS readmitted_30day, CAST(days3 AS TINYINT) AS days_to_readmission,
    CASE WHEN inpatient_mortality = 1 AND disp1 IS NOT NULL THEN 'Expired' ELSE disp1 END AS discharge_disposition,
    CASE WHEN patient_satisfaction_score BETWEEN 1 AND 10 THEN patient_satisfaction_score END AS patient_satisfaction_score,
    inpatient_mortality, has_pcp, lives_alone, has_transportation,
    CASE WHEN ed_visits_past_6mo BETWEEN 0 AND 20 THEN ed_visits_past_6mo END AS ed_visits_past_6mo,
    CAST(year(b) AS SMALLINT) AS birth_year,
    CASE WHEN total_charges_usd < 0 THEN 1 ELSE 0 END AS charge_sign_corrected,
    CASE WHEN flag2 = 1 AND days3 IS NULL THEN 1 ELSE 0 END AS readmission_days_missing
  FROM steps3)
"""

CLEAN_OUTPUT = """source_line, research_id, age, gender, race_ethnicity, state, zip_code, insurance_type, visit_number,
  admit_date, admit_time, discharge_date, length_of_stay_days, department, admit_type, primary_dx_code,
  primary_dx_description, secondary_dx_codes, procedure_codes, procedure_descriptions, medications,
  attending_provider_id, bp_systolic, bp_diastolic, heart_rate_bpm, o2_saturation_pct, temperature_f, bmi,
  total_charges_usd, readmitted_30day, days_to_readmission, discharge_disposition, patient_satisfaction_score,
  inpatient_mortality, has_pcp, lives_alone, has_transportation, ed_visits_past_6mo, glucose_mg_dl,
  creatinine_mg_dl, potassium_meq_l, sodium_meq_l, wbc_k_ul, hemoglobin_g_dl, hba1c_pct, lactate_mmol_l,
  troponin_ng_ml, birth_year, charge_sign_corrected, readmission_days_missing"""

_ALL_RAW = "src AS (SELECT * FROM raw_encounters)"
_KEPT_RAW = f"""src AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, admit_date ORDER BY source_line) AS rn FROM raw_encounters)
  WHERE rn = 1)"""

STANDARDIZE_CATEGORICALS_SQL = f"WITH {_ALL_RAW}, {CLEAN_COLUMNS} SELECT source_line, department, gender, insurance_type FROM clean"
PARSE_DATES_STAY_AGE_SQL = (f"WITH {_ALL_RAW}, {CLEAN_COLUMNS} SELECT source_line, admit_date, discharge_date, "
                            "length_of_stay_days, age, birth_year FROM clean")
CLEAN_VITALS_LABS_SQL = f"WITH {_ALL_RAW}, {CLEAN_COLUMNS} SELECT source_line, {', '.join(_BOUNDS)} FROM clean"
CLEAN_CHARGES_SQL = f"WITH {_ALL_RAW}, {CLEAN_COLUMNS} SELECT source_line, total_charges_usd, charge_sign_corrected FROM clean"
CLEAN_SATISFACTION_SQL = f"WITH {_ALL_RAW}, {CLEAN_COLUMNS} SELECT source_line, patient_satisfaction_score FROM clean"
VALIDATE_ZIP_SQL = f"WITH {_ALL_RAW}, {CLEAN_COLUMNS} SELECT source_line, zip_code FROM clean"
CLEAN_OUTCOME_FLAGS_SQL = (f"WITH {_ALL_RAW}, {CLEAN_COLUMNS} SELECT source_line, readmitted_30day, days_to_readmission, "
                           "readmission_days_missing, inpatient_mortality, discharge_disposition FROM clean")
CLEAN_ED_VISITS_SQL = f"WITH {_ALL_RAW}, {CLEAN_COLUMNS} SELECT source_line, ed_visits_past_6mo FROM clean"
PSEUDONYMIZE_PATIENTS_SQL = "SELECT source_line, substr(sha256(patient_id), 1, 12) AS research_id FROM raw_encounters"
CLEAN_ENCOUNTERS_SQL = f"WITH {_KEPT_RAW}, {CLEAN_COLUMNS} SELECT {CLEAN_OUTPUT} FROM clean"
CLEAN_PREVIEW_SQL = f"WITH {_KEPT_RAW}, {CLEAN_COLUMNS} SELECT {CLEAN_OUTPUT} FROM clean ORDER BY source_line LIMIT 1000"
DEDUP_ENCOUNTERS_SQL = f"WITH {_KEPT_RAW} SELECT * FROM src"
DEDUP_EXACT_ROWS_SQL = """
SELECT * FROM raw_encounters WHERE source_line IN (
  SELECT first_line FROM (
    SELECT COLUMNS(* EXCLUDE (source_line)), min(source_line) AS first_line FROM raw_encounters GROUP BY ALL))
"""

_KEYED = f"keyed AS (SELECT row_number() OVER (ORDER BY source_line) AS encounter_id, * FROM clean)"
TABLE_PATIENTS_SQL = f"""
WITH {_KEPT_RAW}, {CLEAN_COLUMNS}, {_KEYED}
SELECT research_id, gender, birth_year, zip_code FROM (
  SELECT *, row_number() OVER (PARTITION BY research_id ORDER BY encounter_id) AS rn FROM keyed) WHERE rn = 1
"""
TABLE_ENCOUNTERS_SQL = f"""
WITH {_KEPT_RAW}, {CLEAN_COLUMNS}, {_KEYED}
SELECT CAST(encounter_id AS BIGINT) AS encounter_id, research_id, admit_date, discharge_date, length_of_stay_days, age,
       department, insurance_type, total_charges_usd, charge_sign_corrected, discharge_disposition, patient_satisfaction_score
FROM keyed
"""
TABLE_ENCOUNTER_OUTCOMES_SQL = f"""
WITH {_KEPT_RAW}, {CLEAN_COLUMNS}, {_KEYED}
SELECT CAST(encounter_id AS BIGINT), readmitted_30day, days_to_readmission, readmission_days_missing, inpatient_mortality FROM keyed
"""
TABLE_ED_UTILIZATION_SQL = f"""
WITH {_KEPT_RAW}, {CLEAN_COLUMNS}, {_KEYED}
SELECT CAST(encounter_id AS BIGINT), research_id, ed_visits_past_6mo FROM keyed
"""

# --- readmission rates -------------------------------------------------------------------

_READMITTED = "(readmitted_30day = 1 AND inpatient_mortality = 0)"


def _rates(group: str) -> str:
    return (f"CAST(count(*) AS BIGINT) AS encounters, CAST(count(*) FILTER (WHERE {_READMITTED}) AS BIGINT) AS readmissions, "
            f"round_even(count(*) FILTER (WHERE {_READMITTED}) / count(*), 4) AS rate")


RATE_BY_DIAGNOSIS_SQL = f"""
WITH {KEPT_ENCOUNTERS}
SELECT c.dx_code, c.description, {_rates('')} FROM kept k JOIN dx_catalog c ON k.primary_dx_code = c.dx_code
GROUP BY c.dx_code, c.description ORDER BY rate DESC, encounters DESC, c.dx_code LIMIT 10
"""

RATE_BY_SOCIAL_FACTOR_SQL = f"""
WITH {KEPT_ENCOUNTERS},
long AS (SELECT 'has_pcp' AS factor, has_pcp AS value, * EXCLUDE (has_pcp) FROM kept
         UNION ALL BY NAME SELECT 'lives_alone' AS factor, lives_alone AS value, * EXCLUDE (lives_alone) FROM kept
         UNION ALL BY NAME SELECT 'has_transportation' AS factor, has_transportation AS value, * EXCLUDE (has_transportation) FROM kept)
SELECT factor, value, {_rates('')} FROM long GROUP BY factor, value
"""

RATE_BY_STAY_SQL = f"""
WITH {KEPT_ENCOUNTERS}
SELECT CASE WHEN d - a < 0 OR d - a IS NULL THEN 'unknown' WHEN d - a <= 1 THEN '0-1' WHEN d - a <= 7 THEN '2-7'
            WHEN d - a <= 14 THEN '8-14' ELSE '15+' END AS stay_band, {_rates('')}
FROM parsed GROUP BY 1
"""

READMISSION_TIMING_SQL = f"""
WITH {KEPT_ENCOUNTERS}
SELECT CAST(days_to_readmission AS INTEGER) AS days, CAST(count(*) AS BIGINT) AS index_visits FROM kept
WHERE {_READMITTED} AND days_to_readmission BETWEEN 1 AND 30 AND days_to_readmission = floor(days_to_readmission)
GROUP BY 1
"""

RATE_BY_DEPARTMENT_AGE_SQL = f"""
WITH {_KEPT_RAW}, {CLEAN_COLUMNS}
SELECT department,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 40 THEN 'under 40' WHEN age < 65 THEN '40-64'
            WHEN age < 80 THEN '65-79' ELSE '80+' END AS age_group,
       CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(*) FILTER (WHERE readmitted AND died = 0) AS BIGINT) AS readmissions,
       round_even(count(*) FILTER (WHERE readmitted AND died = 0) / count(*), 4) AS rate
FROM (SELECT c.*, s.readmitted_30day = 1 AS readmitted, s.inpatient_mortality AS died FROM clean c JOIN src s USING (source_line))
GROUP BY 1, 2
"""

FIND_BY_MEDICATION_SQL = f"""
WITH {KEPT_ENCOUNTERS}
SELECT substr(sha256(patient_id), 1, 12) AS research_id, m AS medication
FROM (SELECT patient_id, unnest(string_split(medications, '|')) AS m FROM kept WHERE medications IS NOT NULL)
WHERE lower(rtrim(m, ' ')) = 'warfalen'
"""

DERIVE_READMISSIONS_SQL = f"""
WITH {KEPT_ENCOUNTERS}
SELECT source_line, prev_d AS prev_discharge, CAST(a - prev_d AS INTEGER) AS days_since_discharge,
       coalesce(a - prev_d BETWEEN 1 AND 30, false) AS is_readmission_derived FROM timeline
"""

READMISSION_DIAGNOSIS_MIX_SQL = f"""
WITH {KEPT_ENCOUNTERS},
nxt AS (SELECT *, lead(primary_dx_code) OVER (PARTITION BY patient_id ORDER BY a ASC NULLS LAST, source_line) AS next_dx FROM timeline),
pairs AS (SELECT CASE WHEN next_dx = primary_dx_code THEN 'same'
                      WHEN list_contains(list_transform(string_split(secondary_dx_codes, '|'), lambda x: {STRIP.format(c='x')}), next_dx) THEN 'related'
                      ELSE 'other' END AS class
          FROM nxt WHERE readmitted_30day = 1 AND next_a - d BETWEEN 1 AND 30),
c(class) AS (VALUES ('same'), ('related'), ('other'))
SELECT c.class, CAST(count(p.class) AS BIGINT) AS pairs,
       CASE WHEN sum(count(p.class)) OVER () > 0 THEN round_even(count(p.class) / sum(count(p.class)) OVER (), 4) END AS share
FROM c LEFT JOIN pairs p USING (class) GROUP BY c.class
"""

# --- scores ------------------------------------------------------------------------------

HIGH_RISK = "('I50.9','A41.9','N18.6','J44.1','I50.20','I50.22','I50.30','A41.51','N17.9','J44.0')"

SCORE_READMISSION_RISK_SQL = f"""
SELECT r.source_line, least(8
  + CASE WHEN coalesce(r.age, 50) > 65 THEN 6 ELSE 0 END + CASE WHEN coalesce(r.age, 50) > 80 THEN 5 ELSE 0 END
  + CASE coalesce(c.severity, 'low') WHEN 'medium' THEN 3 WHEN 'high' THEN 8 WHEN 'critical' THEN 12 ELSE 0 END
  + CASE WHEN r.primary_dx_code IN {HIGH_RISK} THEN 8 ELSE 0 END
  + CASE {STRIP.format(c='r.insurance_type')} WHEN 'Uninsured' THEN 10 WHEN 'Medicaid' THEN 5 ELSE 0 END
  + CASE WHEN r.length_of_stay_days < 2 THEN 4 WHEN r.length_of_stay_days > 14 THEN 6 ELSE 0 END
  + CASE WHEN coalesce(r.has_pcp, true) THEN 0 ELSE 5 END, 60) / 100.0 AS readmit_risk
FROM raw_encounters r LEFT JOIN dx_catalog c ON r.primary_dx_code = c.dx_code
"""

SCORE_MORTALITY_RISK_SQL = f"""
SELECT r.source_line, least(1
  + CASE WHEN coalesce(r.age, 50) > 70 THEN 2 ELSE 0 END + CASE WHEN coalesce(r.age, 50) > 85 THEN 4 ELSE 0 END
  + CASE coalesce(c.severity, 'low') WHEN 'medium' THEN 1 WHEN 'high' THEN 4 WHEN 'critical' THEN 10 ELSE 0 END
  + CASE WHEN {STRIP.format(c='r.department')} = 'ICU' THEN 5 ELSE 0 END, 25) / 100.0 AS mortality_risk
FROM raw_encounters r LEFT JOIN dx_catalog c ON r.primary_dx_code = c.dx_code
"""

SEASONAL_WEIGHTS_SQL = """
WITH w AS (
  SELECT m AS month, dx_code,
         CASE WHEN NOT seasonal THEN 1.0 WHEN list_contains(peak_months, m) THEN 1.8
              WHEN list_contains(peak_months, CASE WHEN m = 1 THEN 12 ELSE m - 1 END)
                OR list_contains(peak_months, CASE WHEN m = 12 THEN 1 ELSE m + 1 END) THEN 1.3 ELSE 0.6 END AS weight
  FROM dx_catalog, range(1, 13) t(m))
SELECT CAST(month AS INTEGER) AS month, dx_code, CAST(weight AS DOUBLE) AS weight,
       round_even(CAST(weight AS DOUBLE) / sum(CAST(weight AS DOUBLE)) OVER (PARTITION BY month), 6) AS share FROM w
"""

# --- raw views and profiles ----------------------------------------------------------------

_STRING_COLUMNS = [
    "patient_id", "first_name", "last_name", "date_of_birth", "gender", "race_ethnicity", "state", "zip_code",
    "insurance_type", "admit_date", "admit_time", "discharge_date", "department", "admit_type", "primary_dx_code",
    "primary_dx_description", "secondary_dx_codes", "procedure_codes", "procedure_descriptions", "medications",
    "attending_provider_id", "discharge_disposition",
]
_TOKENS = ("('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', "
           "'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')")

READ_RAW_ENCOUNTERS_SQL = ("SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}" for c in _STRING_COLUMNS) + ") FROM raw_encounters")

EMPTY_TO_NULL_SQL = ("SELECT * REPLACE (" + ", ".join(f"nullif({c}, '') AS {c}" for c in _STRING_COLUMNS)
                     + ") FROM raw_encounters")

MISSING_PROFILE_SQL = """
WITH m AS (SELECT count_if(COLUMNS(* EXCLUDE (source_line)) IS NULL) FROM raw_encounters),
u AS (UNPIVOT m ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, CAST(missing AS BIGINT) AS missing,
       round_even(100.0 * missing / (SELECT count(*) FROM raw_encounters), 2) AS percent
FROM u WHERE missing > 0 ORDER BY missing DESC, column_name LIMIT 15
"""

DISTINCT_VALUES_SQL = f"""
WITH s AS (SELECT {STRIP.format(c="nullif(department, '')")} AS d, {STRIP.format(c="nullif(insurance_type, '')")} AS p
           FROM raw_encounters)
SELECT DISTINCT 'department' AS column_name,
       CASE WHEN d IN {EMERGENCY} THEN 'Emergency' WHEN d IN {CARDIOLOGY} THEN 'Cardiology' ELSE d END AS value
FROM s WHERE d IS NOT NULL
UNION
SELECT DISTINCT 'insurance_type', CASE WHEN p IN {MEDICARE} THEN 'Medicare' ELSE p END FROM s WHERE p IS NOT NULL
"""

CONSTRAINT_REPORT_SQL = """
SELECT * FROM (
  SELECT 'warehouse_patients' AS table_name, 'PRIMARY KEY' AS constraint_type, 'pk_patients' AS constraint_name,
         'patient_key' AS key_columns,
         CAST((SELECT count(*) FILTER (WHERE patient_key IS NULL) + count(patient_key) - count(DISTINCT patient_key) FROM warehouse_patients) AS BIGINT) AS violations
  UNION ALL SELECT 'warehouse_encounters', 'PRIMARY KEY', 'pk_encounters', 'encounter_id',
         CAST((SELECT count(*) FILTER (WHERE encounter_id IS NULL) + count(encounter_id) - count(DISTINCT encounter_id) FROM warehouse_encounters) AS BIGINT)
  UNION ALL SELECT 'warehouse_encounters', 'FOREIGN KEY', 'fk_encounters_patients', 'patient_key',
         CAST((SELECT count(*) FROM warehouse_encounters e WHERE e.patient_key IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM warehouse_patients p WHERE p.patient_key = e.patient_key)) AS BIGINT)
  UNION ALL SELECT 'warehouse_encounters', 'NOT NULL', 'nn_encounters_patient', 'patient_key',
         CAST((SELECT count(*) FILTER (WHERE patient_key IS NULL) FROM warehouse_encounters) AS BIGINT)
  UNION ALL SELECT 'warehouse_encounters', 'CHECK', 'ck_encounters_department', 'department',
         CAST((SELECT count(*) FILTER (WHERE department IS NULL OR length(department) > 50) FROM warehouse_encounters) AS BIGINT)
  UNION ALL SELECT 'warehouse_patients', 'CHECK', 'ck_patients_insurance', 'insurance_type',
         CAST((SELECT count(*) FILTER (WHERE insurance_type IS NULL OR length(insurance_type) > 50) FROM warehouse_patients) AS BIGINT))
ORDER BY table_name, constraint_name
"""

# --- star schema ---------------------------------------------------------------------------

_WS_ONLY = r"regexp_full_match({c}, '[\s\p{{Z}}\x0b\x85\x1c-\x1f]*')"


def _ws_null(c: str) -> str:
    return f"CASE WHEN {_WS_ONLY.format(c=c)} THEN NULL ELSE {c} END"


def _load_zip(c: str) -> str:
    stripped = STRIP.format(c=_ws_null(c))
    text = f"CAST(CAST(trunc(try_cast({stripped} AS DOUBLE)) AS BIGINT) AS VARCHAR)"
    return f"CASE WHEN length({text}) < 5 THEN lpad({text}, 5, '0') ELSE {text} END"


def _trunc_int(c: str) -> str:
    return f"CAST(trunc({c}) AS INTEGER)"


COERCE_FOR_LOAD_SQL = f"""
SELECT source_line, {_trunc_int('age')} AS age, CAST(visit_number AS INTEGER) AS visit_number,
       {_trunc_int('length_of_stay_days')} AS length_of_stay_days, {_trunc_int('days_to_readmission')} AS days_to_readmission,
       {_trunc_int('bp_systolic')} AS bp_systolic, {_trunc_int('bp_diastolic')} AS bp_diastolic,
       {_ws_null('gender')} AS gender, {_ws_null('race_ethnicity')} AS race_ethnicity, {_ws_null('state')} AS state,
       {_ws_null('insurance_type')} AS insurance_type, {_ws_null('department')} AS department,
       {_load_zip('zip_code')} AS zip_code
FROM raw_encounters
"""

_FINGERPRINTS = """
fp AS (SELECT age, gender, race_ethnicity, state, zip_code, insurance_type, visit_number, min(source_line) AS first_line
       FROM raw_encounters GROUP BY ALL),
keys AS (SELECT CAST(row_number() OVER (ORDER BY first_line) AS BIGINT) AS patient_key, * FROM fp)
"""
_FP_MATCH = " AND ".join(f"r.{c} IS NOT DISTINCT FROM k.{c}" for c in
                         ["age", "gender", "race_ethnicity", "state", "zip_code", "insurance_type", "visit_number"])

DIM_PATIENTS_SQL = f"""
WITH {_FINGERPRINTS}
SELECT patient_key, {_trunc_int('age')} AS age, {_ws_null('gender')} AS gender, {_ws_null('race_ethnicity')} AS race_ethnicity,
       {_ws_null('state')} AS state, {_load_zip('zip_code')} AS zip_code, {_ws_null('insurance_type')} AS insurance_type,
       visit_number AS visits_in_dataset
FROM keys
"""

ATTACH_FINGERPRINT_ID_SQL = f"""
WITH {_FINGERPRINTS}
SELECT r.source_line, k.patient_key AS fingerprint_id FROM raw_encounters r JOIN keys k ON {_FP_MATCH}
"""

_LOOKUP = f"""
lk AS (SELECT {_trunc_int('age')} AS age, {_ws_null('gender')} AS gender, {_ws_null('insurance_type')} AS insurance_type,
              {_load_zip('zip_code')} AS zip_code, max(patient_key) AS patient_key FROM keys GROUP BY ALL),
rows AS (SELECT *, {_trunc_int('age')} AS l_age, {_ws_null('gender')} AS l_gender,
                {_ws_null('insurance_type')} AS l_insurance, {_load_zip('zip_code')} AS l_zip FROM raw_encounters)
"""
_LK_MATCH = ("r.l_age IS NOT DISTINCT FROM lk.age AND r.l_gender IS NOT DISTINCT FROM lk.gender "
             "AND r.l_insurance IS NOT DISTINCT FROM lk.insurance_type AND r.l_zip IS NOT DISTINCT FROM lk.zip_code")

LOOKUP_PATIENT_ID_SQL = f"""
WITH {_FINGERPRINTS}, {_LOOKUP}
SELECT r.source_line, lk.patient_key FROM rows r LEFT JOIN lk ON {_LK_MATCH}
"""

FACT_ENCOUNTERS_SQL = f"""
WITH {_FINGERPRINTS}, {_LOOKUP}
SELECT CAST(row_number() OVER (ORDER BY r.source_line) AS BIGINT) AS encounter_id, lk.patient_key,
       {PARSE.format(c='r.admit_date')} AS admit_date, {PARSE.format(c='r.discharge_date')} AS discharge_date,
       r.length_of_stay_days, {_ws_null('r.department')} AS department, {_ws_null('r.admit_type')} AS admit_type,
       {_ws_null('r.primary_dx_code')} AS primary_dx_code, {_ws_null('r.primary_dx_description')} AS primary_dx_description,
       r.total_charges_usd, {_ws_null('r.discharge_disposition')} AS discharge_disposition,
       coalesce(r.readmitted_30day, 0) AS readmitted_30day, {_trunc_int('r.days_to_readmission')} AS days_to_readmission,
       coalesce(r.inpatient_mortality, 0) AS inpatient_mortality
FROM rows r LEFT JOIN lk ON {_LK_MATCH}
"""


def _split(c: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({c}, ''), '|'), lambda x: {STRIP.format(c='x')}), "
            "lambda x: x <> '')")


SPLIT_CODES_SQL = f"SELECT source_line, {_split('secondary_dx_codes')} AS secondary_codes, {_split('procedure_codes')} AS procedures FROM raw_encounters"

_NUMBERED = "numbered AS (SELECT CAST(row_number() OVER (ORDER BY source_line) AS BIGINT) AS encounter_id, * FROM raw_encounters)"

DIM_DIAGNOSES_SQL = f"""
WITH {_NUMBERED},
s AS (SELECT encounter_id, {_split('secondary_dx_codes')} AS codes FROM numbered),
e AS (SELECT encounter_id, codes, unnest(generate_series(1, len(codes))) AS i FROM s)
SELECT encounter_id, 1 AS dx_sequence, 'Principal' AS dx_type, primary_dx_code AS icd10_cm_code,
       {_ws_null('primary_dx_description')} AS dx_description
FROM numbered WHERE primary_dx_code IS NOT NULL AND NOT {_WS_ONLY.format(c='primary_dx_code')}
UNION ALL
SELECT encounter_id, CAST(i + 1 AS INTEGER), 'Secondary', codes[i], CAST(NULL AS VARCHAR) FROM e
"""

DIM_PROCEDURES_SQL = f"""
WITH {_NUMBERED},
s AS (SELECT encounter_id, {_split('procedure_codes')} AS codes FROM numbered),
e AS (SELECT encounter_id, codes, unnest(generate_series(1, len(codes))) AS i FROM s)
SELECT encounter_id, CAST(i AS INTEGER) AS proc_sequence, CASE WHEN i = 1 THEN 'Principal' ELSE 'Secondary' END AS proc_type,
       codes[i] AS cpt_code, CAST(NULL AS VARCHAR) AS proc_description FROM e
"""

DIM_VITALS_SQL = f"""
WITH {_NUMBERED}
SELECT encounter_id, {_trunc_int('bp_systolic')} AS bp_systolic, {_trunc_int('bp_diastolic')} AS bp_diastolic,
       o2_saturation_pct, bmi, creatinine_mg_dl, hba1c_pct FROM numbered
"""

ESTIMATE_CHARGES_SQL = f"""
WITH r AS (
  SELECT source_line, length_of_stay_days AS los,
         CASE {STRIP.format(c='department')} WHEN 'ICU' THEN 15000 WHEN 'Oncology' THEN 12000 WHEN 'General Surgery' THEN 10000
              WHEN 'Orthopedics' THEN 9000 WHEN 'Cardiology' THEN 8000 WHEN 'Neurology' THEN 7000 WHEN 'Nephrology' THEN 7000
              WHEN 'Pulmonology' THEN 6500 WHEN 'OB/GYN' THEN 6000 WHEN 'Internal Medicine' THEN 5000 WHEN 'Emergency' THEN 4500
              WHEN 'Psychiatry' THEN 4500 WHEN 'Pediatrics' THEN 4000 WHEN 'Radiology' THEN 3000 ELSE 5000 END * 1.0 AS base,
         CASE admit_type WHEN 'Emergency' THEN 1.25 WHEN 'Trauma' THEN 1.40 ELSE 1.0 END * 1.0 AS m,
         {_split('procedure_codes')} AS codes
  FROM raw_encounters),
p AS (SELECT u.source_line, sum(coalesce(c.price_usd, 0.0)) AS procs
      FROM (SELECT source_line, unnest(codes) AS code FROM r) u LEFT JOIN proc_catalog c ON u.code = c.cpt_code
      GROUP BY u.source_line)
SELECT r.source_line,
       round_even((CAST(base AS DOUBLE) * (1.0 + 0.295 * los) + coalesce(procs, 0.0)) * CAST(m AS DOUBLE), 2) AS expected_charges
FROM r LEFT JOIN p USING (source_line)
"""

ADD_FOLLOWUP_ROWS_SQL = f"""
SELECT * FROM (
  SELECT source_line AS index_source_line, patient_id,
         {PARSE.format(c='discharge_date')} + CAST(days_to_readmission AS INTEGER) AS followup_admit_date, 0 AS readmitted_30day
  FROM raw_encounters
  WHERE readmitted_30day = 1 AND days_to_readmission >= 1 AND days_to_readmission = floor(days_to_readmission)
    AND {PARSE.format(c='discharge_date')} IS NOT NULL)
WHERE followup_admit_date <= DATE '2024-12-31'
"""

NORMALIZE_ENCOUNTER_MODEL_SQL = f"""
WITH {_KEPT_RAW}
SELECT t.table_name, CAST(CASE WHEN t.table_name = 'patients' THEN (SELECT count(DISTINCT patient_id) FROM src)
                               ELSE (SELECT count(*) FROM src) END AS BIGINT) AS rows
FROM (VALUES ('patients'), ('encounters'), ('vitals'), ('lab_results'), ('encounter_outcomes'), ('ed_utilization')) t(table_name)
"""

LOAD_STAR_SCHEMA_SQL = f"""
WITH {_FINGERPRINTS}
SELECT 'dim_patients' AS table_name, CAST((SELECT count(*) FROM warehouse_patients) + (SELECT count(*) FROM keys) AS BIGINT) AS rows
UNION ALL SELECT 'fact_encounters', CAST((SELECT count(*) FROM warehouse_encounters) + (SELECT count(*) FROM raw_encounters) AS BIGINT)
UNION ALL SELECT 'dim_diagnoses', CAST((SELECT count(*) FROM raw_encounters WHERE primary_dx_code IS NOT NULL
                                        AND NOT {_WS_ONLY.format(c='primary_dx_code')})
                                       + (SELECT sum(len({_split('secondary_dx_codes')})) FROM raw_encounters) AS BIGINT)
UNION ALL SELECT 'dim_procedures', CAST((SELECT sum(len({_split('procedure_codes')})) FROM raw_encounters) AS BIGINT)
UNION ALL SELECT 'dim_vitals', CAST((SELECT count(*) FROM raw_encounters) AS BIGINT)
"""

TABLE_VITALS_SQL = f"""
WITH {_KEPT_RAW}, {CLEAN_COLUMNS}, {_KEYED}
SELECT CAST(encounter_id AS BIGINT) AS encounter_id, bp_systolic, bp_diastolic, heart_rate_bpm, o2_saturation_pct,
       temperature_f, bmi FROM keyed
"""

TABLE_LAB_RESULTS_SQL = f"""
WITH {_KEPT_RAW}, {CLEAN_COLUMNS}, {_KEYED}
SELECT CAST(encounter_id AS BIGINT) AS encounter_id, glucose_mg_dl, creatinine_mg_dl, potassium_meq_l, sodium_meq_l,
       wbc_k_ul, hemoglobin_g_dl, hba1c_pct, lactate_mmol_l, troponin_ng_ml FROM keyed
"""

JOIN_ENCOUNTER_MODEL_SQL = f"""
WITH {_KEPT_RAW}, {CLEAN_COLUMNS}, {_KEYED},
first_rows AS (SELECT research_id, gender, birth_year, zip_code FROM (
  SELECT *, row_number() OVER (PARTITION BY research_id ORDER BY encounter_id) AS rn FROM keyed) WHERE rn = 1)
SELECT CAST(k.encounter_id AS BIGINT) AS encounter_id, k.research_id, f.gender, f.birth_year, f.zip_code,
       k.admit_date, k.discharge_date, k.length_of_stay_days, k.age, k.department, k.insurance_type, k.total_charges_usd,
       k.charge_sign_corrected, k.discharge_disposition, k.patient_satisfaction_score, k.bp_systolic, k.bp_diastolic,
       k.heart_rate_bpm, k.o2_saturation_pct, k.temperature_f, k.bmi, k.glucose_mg_dl, k.creatinine_mg_dl,
       k.potassium_meq_l, k.sodium_meq_l, k.wbc_k_ul, k.hemoglobin_g_dl, k.hba1c_pct, k.lactate_mmol_l, k.troponin_ng_ml,
       k.readmitted_30day, k.days_to_readmission, k.readmission_days_missing, k.inpatient_mortality, k.ed_visits_past_6mo
FROM keyed k JOIN first_rows f USING (research_id)
"""

RATE_BY_PROVIDER_SQL = f"""
WITH {KEPT_ENCOUNTERS}
SELECT nullif(attending_provider_id, '') AS attending_provider_id, {_rates('')} FROM kept GROUP BY 1
"""

_REQUIRED = [c for c in _STRING_COLUMNS + [
    "age", "visit_number", "length_of_stay_days", "bp_systolic", "bp_diastolic", "heart_rate_bpm", "o2_saturation_pct",
    "temperature_f", "bmi", "total_charges_usd", "readmitted_30day", "days_to_readmission", "patient_satisfaction_score",
    "inpatient_mortality", "has_pcp", "lives_alone", "has_transportation", "ed_visits_past_6mo", "glucose_mg_dl",
    "creatinine_mg_dl", "potassium_meq_l", "sodium_meq_l", "wbc_k_ul", "hemoglobin_g_dl"]]

CHECK_REQUIRED_COLUMNS_SQL = f"""
WITH req(missing_column) AS (VALUES {", ".join(f"('{c}')" for c in _REQUIRED)}),
t(table_name) AS (VALUES ('raw_encounters'), ('encounter_extracts'))
SELECT t.table_name, req.missing_column FROM t, req
WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns i
                  WHERE i.table_name = t.table_name AND i.column_name = req.missing_column)
"""

MEAN_AND_MAX_VISITS_SQL = """
SELECT round_even(avg(visits), 2) AS mean_visits, CAST(max(visits) AS BIGINT) AS max_visits
FROM (SELECT count(*) AS visits FROM raw_encounters GROUP BY patient_id)
"""
REIDENTIFICATION_RISK_SQL = f"""
SELECT group_size, CAST(count(*) AS BIGINT) AS groups, CAST(sum(group_size) AS BIGINT) AS patients
FROM (SELECT CAST(count(*) AS BIGINT) AS group_size FROM ({TABLE_PATIENTS_SQL}) GROUP BY gender, birth_year, zip_code)
GROUP BY group_size
"""
LENGTH_OF_STAY_OUTLIERS_SQL = f"""
WITH c AS ({CLEAN_ENCOUNTERS_SQL}),
usual AS (SELECT department, quantile_disc(length_of_stay_days, 0.25) AS q1, quantile_disc(length_of_stay_days, 0.5) AS q2,
                 quantile_disc(length_of_stay_days, 0.75) AS q3
          FROM c WHERE length_of_stay_days IS NOT NULL GROUP BY department)
SELECT c.source_line, c.research_id, c.department, c.length_of_stay_days, CAST(q2 AS INTEGER) AS usual_stay,
       CAST(q3 + 3 * (q3 - q1) AS INTEGER) AS stay_limit
FROM c JOIN usual u ON c.department IS NOT DISTINCT FROM u.department WHERE c.length_of_stay_days > q3 + 3 * (q3 - q1)
"""
DAILY_CENSUS_SQL = f"""
SELECT department, CAST(night AS DATE) AS census_date, CAST(count(*) AS BIGINT) AS inpatients
FROM (SELECT department, unnest(generate_series(admit_date, discharge_date - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night
      FROM ({CLEAN_ENCOUNTERS_SQL}) WHERE discharge_date > admit_date)
GROUP BY ALL
"""

EXCESS_READMISSIONS_SQL = f"""
WITH {_KEPT_RAW}, {CLEAN_COLUMNS}, risk AS ({SCORE_READMISSION_RISK_SQL}),
flagged AS (SELECT c.department, round(k.readmit_risk, 2) AS risk,
                   CASE WHEN s.readmitted_30day = 1 AND s.inpatient_mortality = 0 THEN 1 ELSE 0 END AS hit
            FROM src s JOIN clean c USING (source_line) JOIN risk k USING (source_line)),
shares AS (SELECT department, hit, avg(hit) OVER (PARTITION BY risk) AS share FROM flagged)
SELECT department, CAST(count(*) AS BIGINT), CAST(sum(hit) AS BIGINT), sum(share),
       CASE WHEN sum(share) > 0 THEN sum(hit) / sum(share) END
FROM shares GROUP BY department
"""

FIND_REMAINING_ISSUES_SQL = f"""
WITH {_KEPT_RAW}, {CLEAN_COLUMNS}
SELECT source_line, 'discharge_before_admit', CAST(discharge_date AS VARCHAR) FROM clean WHERE discharge_date < admit_date
UNION ALL SELECT source_line, 'unknown_department', department FROM clean WHERE department NOT IN (
  'Emergency', 'Cardiology', 'Orthopedics', 'Oncology', 'Neurology', 'General Surgery', 'Internal Medicine', 'Pediatrics',
  'OB/GYN', 'Pulmonology', 'Nephrology', 'Psychiatry', 'ICU', 'Radiology')
UNION ALL SELECT source_line, 'unknown_payer', insurance_type FROM clean
  WHERE insurance_type NOT IN ('Medicare', 'Medicaid', 'Private', 'Uninsured', 'Worker''s Comp', 'Tricare', 'VA')
UNION ALL SELECT source_line, 'placeholder_birth_date', '1900' FROM src WHERE date_of_birth = '1900-01-01'
UNION ALL SELECT source_line, 'placeholder_zip', c.zip_code FROM clean c JOIN src s USING (source_line)
  WHERE lpad({STRIP.format(c="s.zip_code")}, CAST(greatest(5, length({STRIP.format(c="s.zip_code")})) AS INTEGER), '0') IN ('00000', '99999')
    AND s.zip_code <> ''
UNION ALL SELECT source_line, 'survivor_expired', discharge_disposition FROM clean
  WHERE discharge_disposition = 'Expired' AND inpatient_mortality = 0
"""

REPAIR_DIAGNOSIS_CODES_SQL = """
WITH kept AS (
  SELECT source_line, primary_dx_code AS code, nullif(primary_dx_description, '') AS text FROM raw_encounters
  QUALIFY row_number() OVER (PARTITION BY patient_id, admit_date ORDER BY source_line) = 1),
unknown AS (SELECT * FROM kept WHERE code <> '' AND code NOT IN (SELECT dx_code FROM dx_catalog))
SELECT u.source_line, u.code, CASE WHEN count(DISTINCT c.dx_code) = 1 THEN min(c.dx_code) END
FROM unknown u LEFT JOIN dx_catalog c
  ON (u.text IS NULL OR starts_with(u.text, c.description)) AND (
       (length(u.code) = length(c.dx_code) + 1 AND starts_with(u.code, c.dx_code) AND u.code[-1] BETWEEN '0' AND '9')
    OR (length(c.dx_code) > 3 AND u.code = c.dx_code[1:3])
    OR (length(u.code) = length(c.dx_code) AND hamming(u.code, c.dx_code) = 1 AND u.code[1] = c.dx_code[1]
        AND length(replace(u.code, 'X', '')) < length(replace(c.dx_code, 'X', ''))))
GROUP BY u.source_line, u.code
"""

READMISSION_STUDY_SQL = f"""
WITH {_KEPT_RAW}, {CLEAN_COLUMNS},
visits AS (SELECT c.*, coalesce(lead(c.admit_date) OVER (PARTITION BY s.patient_id ORDER BY c.admit_date NULLS LAST, c.source_line)
                                - c.discharge_date BETWEEN 1 AND 30, false) AS again
           FROM clean c JOIN src s USING (source_line)),
long AS (
  SELECT 'primary_dx_code' AS factor, primary_dx_code AS value, '' AS age_group, again FROM visits
  UNION ALL SELECT 'insurance_type', insurance_type, '', again FROM visits
  UNION ALL SELECT 'has_pcp', CAST(has_pcp AS VARCHAR), '', again FROM visits
  UNION ALL SELECT 'lives_alone', CAST(lives_alone AS VARCHAR), '', again FROM visits
  UNION ALL SELECT 'has_transportation', CAST(has_transportation AS VARCHAR), '', again FROM visits
  UNION ALL SELECT 'length_of_stay_days', CASE WHEN length_of_stay_days <= 1 THEN '0-1' WHEN length_of_stay_days <= 7 THEN '2-7'
    WHEN length_of_stay_days <= 14 THEN '8-14' WHEN length_of_stay_days > 14 THEN '15+' END, '', again FROM visits
  UNION ALL SELECT 'admit_month', strftime(admit_date, '%m'), '', again FROM visits
  UNION ALL SELECT 'department', department, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 40 THEN 'under 40'
    WHEN age < 65 THEN '40-64' WHEN age < 80 THEN '65-79' ELSE '80+' END, again FROM visits)
SELECT factor, value, age_group, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE again) AS BIGINT),
       round_even(count(*) FILTER (WHERE again) / count(*), 4)
FROM long GROUP BY factor, value, age_group
"""

STREAM_READMISSION_ALERTS_SQL = f"""
WITH stays AS (
  SELECT patient_id, {PARSE.format(c='admit_date')} AS a, {PARSE.format(c='discharge_date')} AS d, 0 AS fresh FROM raw_encounters
  UNION SELECT patient_id, {PARSE.format(c='admit_date')}, {PARSE.format(c='discharge_date')}, 1 FROM encounter_extracts)
SELECT n.patient_id, n.a, max(e.d), CAST(n.a - max(e.d) AS INTEGER)
FROM (SELECT DISTINCT patient_id, a FROM stays WHERE fresh = 1) n
JOIN stays e ON e.patient_id = n.patient_id AND e.a < n.a AND n.a - e.d BETWEEN 1 AND 30
GROUP BY n.patient_id, n.a
"""

REFRESH_ENCOUNTER_MODEL_SQL = f"""
WITH {KEPT_ENCOUNTERS},
delivered AS (SELECT patient_id, admit_date, min(extract_id) AS extract_id FROM encounter_extracts GROUP BY ALL),
numbered AS (
  SELECT coalesce(k.patient_id, e.patient_id) AS patient_id, coalesce(k.admit_date, e.admit_date) AS admit_date,
         row_number() OVER (ORDER BY k.source_line NULLS LAST, e.extract_id, e.patient_id, e.admit_date) AS encounter_id,
         CASE WHEN e.extract_id IS NULL THEN 'kept' WHEN k.source_line IS NULL THEN 'new' ELSE 'updated' END AS status
  FROM kept k FULL JOIN delivered e ON k.patient_id = e.patient_id AND k.admit_date = e.admit_date)
SELECT encounter_id, substr(sha256(patient_id), 1, 12), {PARSE.format(c='admit_date')}, status FROM numbered
"""

PSEUDONYM_COLLISIONS_SQL = """
WITH patients AS (SELECT DISTINCT sha256(patient_id) AS digest FROM raw_encounters WHERE patient_id IS NOT NULL),
lengths AS (SELECT unnest(generate_series(4, 16)) AS length),
pseudonyms AS (SELECT length, substr(digest, 1, CAST(length AS INTEGER)) AS pseudonym, count(*) AS n FROM lengths, patients GROUP BY ALL)
SELECT CAST(length AS INTEGER) AS length, CAST(coalesce(sum(n), 0) AS BIGINT) AS patients, count(n) AS pseudonyms,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS merged_patients, CAST(coalesce(max(n), 0) AS BIGINT) AS largest_group
FROM lengths LEFT JOIN pseudonyms USING (length) GROUP BY length
"""

COMORBIDITY_PAIRS_SQL = f"""
WITH {_KEPT_RAW},
codes AS (SELECT DISTINCT source_line, {STRIP.format(c='code')} AS code FROM (
  SELECT source_line, unnest(string_split(coalesce(secondary_dx_codes, '') || '|' || coalesce(primary_dx_code, ''), '|')) AS code FROM src)),
named AS (SELECT * FROM codes WHERE code <> ''),
totals AS (SELECT code, count(*) AS n FROM named GROUP BY code)
SELECT a.code, b.code, count(*), any_value(x.n) * any_value(y.n) / any_value(k.n), count(*) / (any_value(x.n) * any_value(y.n) / any_value(k.n))
FROM named a JOIN named b ON a.source_line = b.source_line AND a.code < b.code JOIN totals x ON x.code = a.code JOIN totals y ON y.code = b.code,
     (SELECT CAST(count(*) AS DOUBLE) AS n FROM src) k
GROUP BY a.code, b.code
"""

RECONCILE_MEDICATIONS_SQL = f"""
WITH {KEPT_ENCOUNTERS},
pairs AS (SELECT source_line AS i, next_line AS r FROM timeline WHERE readmitted_30day = 1 AND next_a - d BETWEEN 1 AND 30),
items AS (SELECT DISTINCT source_line, lower({STRIP.format(c='m')}) AS m FROM (SELECT source_line, unnest(string_split(medications, '|')) AS m FROM kept)),
found AS (SELECT i, r, m, true AS before FROM pairs JOIN items ON source_line = i UNION ALL SELECT i, r, m, false FROM pairs JOIN items ON source_line = r)
SELECT i, r, m, CASE WHEN count(*) = 2 THEN 'continued' WHEN bool_and(before) THEN 'stopped' ELSE 'started' END FROM found WHERE m <> '' GROUP BY i, r, m
"""

_TEXT_COLUMNS = {f.name for f in RAW_SCHEMA.fields if f.dataType.simpleString() == "string"}
LIST_CORRECTIONS_SQL = f"""
WITH {_KEPT_RAW},
last AS (SELECT * FROM encounter_extracts QUALIFY rank() OVER (PARTITION BY patient_id, admit_date ORDER BY extracted_at DESC) = 1)
""" + " UNION ".join(
    f"SELECT o.patient_id, o.admit_date, '{c}', " + (f"o.{c}, n.{c}, NULL, NULL" if c in _TEXT_COLUMNS else f"NULL, NULL, CAST(o.{c} AS DOUBLE), CAST(n.{c} AS DOUBLE)")
    + f" FROM src o JOIN last n ON o.patient_id = n.patient_id AND o.admit_date = n.admit_date WHERE o.{c} IS DISTINCT FROM n.{c}"
    for c in RAW_DATA_COLUMNS if c not in ("patient_id", "admit_date"))

REPAIR_ENCOUNTERS_SQL = f"""
WITH {_KEPT_RAW},
codes(source_line, code, repaired) AS ({REPAIR_DIAGNOSIS_CODES_SQL}),
costs AS ({ESTIMATE_CHARGES_SQL}),
dated AS (SELECT *, {PARSE.format(c='admit_date')} AS a, {PARSE.format(c='discharge_date')} AS d, length_of_stay_days AS los FROM src),
fixed AS (
  SELECT s.source_line, patient_id, CASE WHEN a - d > 0 AND abs(los - (a - d)) < 1 THEN d ELSE a END AS a2,
         CASE WHEN a - d > 0 AND abs(los - (a - d)) < 1 THEN a WHEN a - d > 0 AND los IS NOT NULL THEN a + CAST(trunc(los) AS INTEGER) ELSE d END AS d2,
         coalesce(repaired, nullif(primary_dx_code, '')) AS dx,
         CASE WHEN abs(total_charges_usd) > 10 * expected_charges THEN abs(total_charges_usd) / 100 ELSE abs(total_charges_usd) END AS charge
  FROM dated s LEFT JOIN codes USING (source_line) LEFT JOIN costs USING (source_line))
SELECT source_line, a2, d2, CASE WHEN d2 - a2 >= 0 THEN d2 - a2 END, dx, CASE WHEN charge <= 10000000 THEN charge END
FROM fixed QUALIFY a2 IS NULL OR row_number() OVER (PARTITION BY patient_id, a2 ORDER BY source_line) = 1
"""
