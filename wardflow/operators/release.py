"""An encounter table that may leave the hospital, by the Safe Harbor rules for health data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.clean import clean_columns
from wardflow.operators.readmit import derive_readmissions

#: ZIP prefixes in which too few people live to be named.
SMALL_ZIP3 = ["036", "059", "063", "102", "203", "556", "692", "790", "821", "823", "830", "831", "878", "879", "884", "890", "893"]
OLDEST = 90
COLUMNS = ["person", "age", "gender", "race_ethnicity", "state", "zip_code", "insurance_type", "admit_year", "length_of_stay_days",
           "days_since_discharge", "department", "primary_dx_code", "discharge_disposition", "readmitted_30day", "days_to_readmission", "inpatient_mortality"]


def people(kept: DataFrame) -> DataFrame:
    """A random name for each patient. Write the result before using it: it differs each time it is computed."""
    return kept.select("patient_id").distinct().withColumn("person", F.uuid())


def release_rows(kept: DataFrame, names: DataFrame) -> DataFrame:
    """The columns that may be released, with `source_line`; dates give way to years and gaps."""
    clean: dict[str, Column] = clean_columns()
    rows = derive_readmissions(kept)
    zip3, age = clean["zip_code"], clean["age"]
    clean |= {"person": F.col("person"), "admit_year": F.year(clean["admit_date"]), "days_since_discharge": F.col("days_since_discharge"),
              "age": F.when(age > OLDEST, OLDEST).otherwise(age).cast("smallint"),
              "zip_code": F.when(zip3.isin(SMALL_ZIP3), "000").otherwise(zip3)}
    known = names.select(F.col("patient_id").alias("_patient"), "person")
    return rows.join(known, rows["patient_id"].eqNullSafe(known["_patient"])).select("source_line", *[clean[c].alias(c) for c in COLUMNS])
