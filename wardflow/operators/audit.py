"""What the cleaning rules changed, and how the cleaning fares against a fault ledger."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions import rules as R
from wardflow.functions.dates import parse_iso_date
from wardflow.functions.hashing import pseudonym
from wardflow.functions.text import blank_to_null
from wardflow.operators import clean as C
from wardflow.operators.dedup import keep_first_encounter
from wardflow.operators.quality import duplicate_rows
from wardflow.schema import RAW_DATA_COLUMNS


def _changed(before: Column, after: Column) -> Column:
    return ~before.eqNullSafe(after)


Rule = tuple[int, str, str, Column]  # step, rule, column name, whether the rule changes the row's value


def row_rules() -> list[Rule]:
    """The rules that work on one row, in cleaning order, each compared with the value it receives."""
    admit, discharge, birth = (parse_iso_date("admit_date"), parse_iso_date("discharge_date"),
                               parse_iso_date("date_of_birth"))
    charge = F.col("total_charges_usd")
    abs_charge = F.abs(charge)
    flag, days, died = F.col("readmitted_30day"), F.col("days_to_readmission"), F.col("inpatient_mortality")
    disp = F.col("discharge_disposition")
    outcome = C.outcome_columns(flag, days, died, disp)
    lo, hi = R.READMIT_WINDOW
    days1 = F.when(flag == 0, F.lit(None)).otherwise(days)
    disp1 = F.when(disp.isin(R.DISPOSITIONS), disp)
    dead_readmit = F.coalesce((died == 1) & (flag == 1), F.lit(False))
    zip5 = C.valid_zip5("zip_code")
    rules: list[Rule] = [
        (4, "standardize_department", "department", _changed(F.col("department"), C.std_department("department"))),
        (5, "standardize_gender", "gender", _changed(F.col("gender"), C.std_gender("gender"))),
        (6, "standardize_insurance", "insurance_type", _changed(F.col("insurance_type"), C.std_payer("insurance_type"))),
        (7, "parse_dates", "admit_date", F.col("admit_date").isNotNull() & admit.isNull()),
        (7, "parse_dates", "discharge_date", F.col("discharge_date").isNotNull() & discharge.isNull()),
        (7, "parse_dates", "date_of_birth", F.col("date_of_birth").isNotNull() & birth.isNull()),
        (8, "recompute_stay", "length_of_stay_days",
         _changed(F.col("length_of_stay_days"), C.stay_days(admit, discharge).cast("double"))),
        (9, "reconcile_age", "age", _changed(F.col("age"), C.age_at_admission(admit, birth, F.col("age")))),
        (10, "generalize_birth_date", "date_of_birth", F.col("date_of_birth").isNotNull()),
    ]
    for c, (blo, bhi) in R.CLEAN_BOUNDS.items():
        rules.append((11, "null_out_of_range", c, F.col(c).isNotNull() & ~F.coalesce(F.col(c).between(blo, bhi), F.lit(False))))
    rules += [
        (12, "fix_charge_sign", "total_charges_usd", F.coalesce(charge < 0, F.lit(False))),
        (13, "null_extreme_charges", "total_charges_usd", abs_charge.isNotNull() & ~F.coalesce(abs_charge <= R.CHARGE_CAP, F.lit(False))),
        (14, "clean_satisfaction", "patient_satisfaction_score", F.col("patient_satisfaction_score").isNotNull()
         & C.null_outside("patient_satisfaction_score", *R.SATISFACTION_RANGE).isNull()),
        (15, "validate_zip", "zip_code", F.col("zip_code").isNotNull() & zip5.isNull()),
        (16, "generalize_zip", "zip_code", zip5.isNotNull()),
        (17, "null_spurious_readmit_days", "days_to_readmission", days.isNotNull() & days1.isNull()),
        (18, "validate_disposition", "discharge_disposition", disp.isNotNull() & disp1.isNull()),
        (19, "fix_dead_readmitted", "readmitted_30day", dead_readmit),
        (20, "fix_expired_disposition", "discharge_disposition",
         F.coalesce(died == 1, F.lit(False)) & disp1.isNotNull() & (disp1 != F.lit("Expired"))),
        (21, "enforce_readmit_window", "days_to_readmission",
         F.when(dead_readmit, F.lit(None)).otherwise(days1).isNotNull() & outcome["days_to_readmission"].isNull()),
        (22, "flag_missing_readmit_days", "readmission_days_missing", outcome["readmission_days_missing"] == 1),
        (23, "clean_ed_visits", "ed_visits_past_6mo", F.col("ed_visits_past_6mo").isNotNull()
         & C.null_outside("ed_visits_past_6mo", *R.ED_VISITS_RANGE).isNull()),
        (24, "pseudonymize", "patient_id", pseudonym("patient_id").isNotNull()),
    ]
    return rules


def _blanks_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns({f.name: blank_to_null(f.name) for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def _row_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("kept"), *[F.count_if(changed).alias(f"r{i}") for i, (*_, changed) in enumerate(row_rules())]]


def observe_rules(kept: DataFrame) -> tuple[DataFrame, Observation]:
    """The kept rows with blanks as nulls, and what the rules change in them once the rows are written.

    Counting happens in the tasks that write. These run after the last shuffle, so a task that is
    repeated because an executor was lost counts once.
    """
    seen = Observation("cleaning rules")
    return _blanks_to_null(kept).observe(seen, *_row_counts()), seen


def audit_report(raw: DataFrame, changes: Mapping[str, int]) -> DataFrame:
    """(step, rule, column_name, changed) from the counts of the kept rows and a narrow pass over all rows."""
    strings = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    counts = raw.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c) == F.lit("")).alias(c) for c in strings]).first()
    copies = duplicate_rows(_blanks_to_null(raw), [c for c in raw.columns if c != "source_line"]).first()[0] or 0
    rows = [(1, "empty_to_null", c, counts[c]) for c in strings]
    rows += [(2, "dedup_exact", "*", copies), (3, "dedup_keep_first", "patient_id, admit_date", counts["rows"] - copies - changes["kept"])]
    rows += [(step, rule, column, changes[f"r{i}"]) for i, (step, rule, column, _) in enumerate(row_rules())]
    return raw.sparkSession.createDataFrame(rows, "step int, rule string, column_name string, changed bigint")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """(step, rule, column_name, changed): values each rule changed, on that rule's own input.

    Steps follow the cleaning order: blanks to null on every row, the two deduplications,
    then the per-row rules on the kept rows, each compared with the value it received.
    """
    kept = keep_first_encounter(_blanks_to_null(raw))
    return audit_report(raw, kept.agg(*_row_counts()).first().asDict())


# Clean values that count as a repair for a typo.
_CANONICAL_DEPARTMENTS = sorted(R.DEPARTMENT_BASE_CHARGE)
_CANONICAL_PAYERS = sorted(R.PAYER_WEIGHTS)

RECALL_STATUSES = ["row_removed", "nulled", "repaired", "missed"]


def ledger_cleaning_recall(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per issue type of a fault ledger: logged faults whose row the cleaning removed, whose
    value it nulled or repaired, and those it missed, with recall = share not missed.

    Only what cleaning itself changed counts: a value that was missing before and after is
    missed, and a missing stay that it worked out from the dates is repaired. A logged copy
    counts as removed if deduplication dropped either row of the pair. Faults that cleaning
    doesn't address (broken codes, swapped names) are missed.
    """
    exprs = C.clean_columns()
    cells = [c for c in RAW_DATA_COLUMNS if c in exprs]

    def was_null(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string") == "", F.lit(True))

    def bits(flags: list[Column]) -> Column:
        return reduce(Column.bitwiseOR, [F.when(flag, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, flag in enumerate(flags)])

    # What cleaning did to a row fits into a few bytes, so the wide rows are neither shuffled nor joined. Spark would judge
    # these rows by the compressed size of their table and might send them all to the driver, hence the merge joins.
    stay = exprs["length_of_stay_days"]
    done = keep_first_encounter(raw.select(
        "patient_id", "admit_date", "source_line", bits([~was_null(c) & exprs[c].isNull() for c in cells]).alias("_nulled"),
        bits([was_null(c) & exprs[c].isNotNull() for c in cells]).alias("_filled"),
        exprs["department"].isin(_CANONICAL_DEPARTMENTS).alias("_department"), exprs["insurance_type"].isin(_CANONICAL_PAYERS).alias("_payer"),
        (exprs["charge_sign_corrected"] == 1).alias("_sign"), stay.isNull().alias("_no_stay"),
        (~F.col("length_of_stay_days").eqNullSafe(stay.cast("double"))).alias("_restayed")))
    original = F.when(F.col("issue_type") == "duplicate_row", F.regexp_extract("details", r"source_line (\d+)", 1).try_cast("bigint"))
    pairs = ledger.withColumn("_original", original)
    lines = keep_first_encounter(raw).select(F.col("source_line").alias("_kept_original"))
    lg = (pairs.join(done.hint("merge"), pairs["row_key"] == done["source_line"], "left")
          .join(lines.hint("merge"), F.col("_original") == F.col("_kept_original"), "left"))
    cell_name = F.regexp_extract("details", r"^([a-z0-9_]+)", 1)
    place = F.array_position(F.array(*map(F.lit, cells)), cell_name)
    bit = F.when(place > 0, place.cast("int") - 1)
    nulled, filled = F.getbit("_nulled", bit) == 1, F.getbit("_filled", bit) == 1
    t = F.col("issue_type")
    gone = F.col("source_line").isNull() | (F.col("_original").isNotNull() & F.col("_kept_original").isNull())
    status = (F.when(gone, "row_removed")
              .when(t.isin("impossible_vital", "invalid_satisfaction", "charge_times_100") & nulled, "nulled")
              .when((t == "missing_value") & filled, "repaired")
              .when((t == "department_typo") & F.col("_department"), "repaired")
              .when((t == "insurance_typo") & F.col("_payer"), "repaired")
              .when((t == "negative_charge") & F.col("_sign"), "repaired")
              .when(t.isin("stay_outlier", "discharge_before_admit", "swapped_dates") & F.col("_restayed"),
                    F.when(F.col("_no_stay"), "nulled").otherwise("repaired"))
              .otherwise("missed"))
    by_status = lg.groupBy("issue_type", status.alias("status")).agg(F.count(F.lit(1)).alias("n"))
    counts = by_status.groupBy("issue_type").agg(F.sum("n").alias("logged"), *[
        F.coalesce(F.sum(F.when(F.col("status") == s, F.col("n"))), F.lit(0)).alias(s) for s in RECALL_STATUSES])
    return (counts.withColumn("recall", F.bround(1 - F.col("missed") / F.col("logged"), 4))
            .orderBy(F.desc("logged"), "issue_type"))


def find_remaining_issues(raw: DataFrame) -> DataFrame:
    """(source_line, issue, value): faults that the cleaned encounters still hold.

    Cleaning leaves these alone because the right value can't be known. A null is no issue.
    """
    clean = C.clean_columns()
    discharge, disposition = clean["discharge_date"], clean["discharge_disposition"]
    issues = {
        "discharge_before_admit": (discharge < clean["admit_date"], discharge),
        "unknown_department": (~clean["department"].isin(_CANONICAL_DEPARTMENTS), clean["department"]),
        "unknown_payer": (~clean["insurance_type"].isin(_CANONICAL_PAYERS), clean["insurance_type"]),
        "placeholder_birth_date": (F.col("date_of_birth") == "1900-01-01", clean["birth_year"]),
        "placeholder_zip": (C.valid_zip5("zip_code").isin("00000", "99999"), clean["zip_code"]),
        "survivor_expired": ((disposition == "Expired") & (clean["inpatient_mortality"] == 0), disposition),
    }
    found = F.array(*[F.when(there, F.struct(F.lit(name).alias("issue"), value.cast("string").alias("value")))
                      for name, (there, value) in issues.items()])
    return keep_first_encounter(raw).select("source_line", F.inline(F.array_compact(found)))
