"""Patients back in hospital soon after a discharge, watched over a stream of weekly extracts.

Extracts arrive late and repeatedly, and an earlier stay may be delivered after the admission
that followed it. So the stream keeps all admissions and discharges it has seen, stored by
period of some weeks. A batch compares its admissions with the discharges of the periods
just before them, and its discharges with the admissions just after them. It reads no other
periods, however long the stream has run. An alert only ever changes to a later discharge, so
the last word on an admission is the latest discharge any batch has found.

Each batch writes folders of its own. One that is repeated after a failure replaces them with
the same rows, and nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.dates import parse_iso_date
from wardflow.runtime import exists
from wardflow.streaming.extracts import open_stream

ADMISSIONS = "patient_id string, admit_date date, batch int, period int"
DISCHARGES = "patient_id string, discharge_date date, began date, batch int, period int"
ALERTS = "patient_id string, admit_date date, prior_discharge date"
WITHIN_DAYS = 30


def _period(day: str, within: int) -> F.Column:
    """Days are cut into periods of `within` days, so a discharge matters in its own period and the next."""
    return F.floor(F.unix_date(day) / within).cast("int")


def stays(encounters: DataFrame) -> DataFrame:
    """Distinct stays with a valid admit date; copies and corrections of other columns add nothing."""
    dates = {c: parse_iso_date(c) for c in ["admit_date", "discharge_date"]}
    return encounters.select("patient_id", *[d.alias(c) for c, d in dates.items()]).where("admit_date IS NOT NULL").distinct()


def admissions_of(found: DataFrame, within: int = WITHIN_DAYS) -> DataFrame:
    """Distinct admissions with their period."""
    return found.select("patient_id", "admit_date").distinct().withColumn("period", _period("admit_date", within))


def discharges_of(found: DataFrame, within: int = WITHIN_DAYS) -> DataFrame:
    """Distinct discharges with their period and the first admit date of a stay that ended then."""
    ends = found.where("discharge_date IS NOT NULL").groupBy("patient_id", "discharge_date").agg(F.min("admit_date").alias("began"))
    return ends.withColumn("period", _period("discharge_date", within))


def early_returns(admissions: DataFrame, discharges: DataFrame, within: int = WITHIN_DAYS) -> DataFrame:
    """Admissions up to `within` days after a discharge of the same patient, with the latest such discharge.

    The discharge must belong to a stay with an earlier admit date. An admission meets only the
    discharges of its own period and the one before. Rows are distinct days, so even a patient
    with millions of rows stays small there.
    """
    ends = discharges.select("patient_id", "discharge_date", "began", F.explode(F.array("period", F.col("period") + 1)).alias("period"))
    gap = F.datediff("admit_date", "discharge_date")
    return (admissions.select("patient_id", "admit_date", "period").join(ends, ["patient_id", "period"])
            .where(gap.between(1, within) & (F.col("began") < F.col("admit_date")))
            .groupBy("patient_id", "admit_date").agg(F.max("discharge_date").alias("prior_discharge")))


def _store(rows: DataFrame, table: str, batch: int) -> DataFrame:
    """Replace what a batch has added to a table, a folder for each period, and return it as stored."""
    path = f"{table}/batch={batch}"
    rows.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _periods(rows: DataFrame) -> set[int]:
    return {r["period"] for r in rows.select("period").distinct().collect()}


def _stored(spark: SparkSession, schema: str, table: str, batch: int, periods: set[int]) -> DataFrame:
    """The rows of some periods that batches up to this one have added."""
    return spark.read.schema(schema).parquet(table).where((F.col("batch") <= batch) & F.col("period").isin(periods))


def find_alerts(spark: SparkSession, batch: DataFrame, number: int, table_dir: str) -> DataFrame:
    """Store the stays of a batch and return the early returns that they are part of."""
    found = stays(batch).persist()
    admissions = _store(admissions_of(found), f"{table_dir}/admissions", number)
    discharges = _store(discharges_of(found), f"{table_dir}/discharges", number)
    found.unpersist()
    before = {p - k for p in _periods(admissions) for k in (0, 1)}
    after = {p + k for p in _periods(discharges) for k in (0, 1)}
    returned = early_returns(admissions, _stored(spark, DISCHARGES, f"{table_dir}/discharges", number, before))
    preceded = early_returns(_stored(spark, ADMISSIONS, f"{table_dir}/admissions", number, after), discharges)
    return returned.unionByName(preceded)


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts so far: one row per admission."""
    found = spark.read.schema(ALERTS).parquet(f"{table_dir}/alerts/*") if exists(spark, f"{table_dir}/alerts") else spark.createDataFrame([], ALERTS)
    last = found.groupBy("patient_id", "admit_date").agg(F.max("prior_discharge").alias("prior_discharge"))
    return last.withColumn("days_since_discharge", F.datediff("admit_date", "prior_discharge"))


def watch_readmissions(spark: SparkSession, base: DataFrame, source: str, table_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the extract files that arrived under `source` since the last call and return all alerts.

    `base` holds earlier encounters; the first call stores their discharges. Progress is kept under
    `table_dir`, so a call after a failure goes on where the last one stopped.
    """
    if not exists(spark, f"{table_dir}/discharges/batch=-1/_SUCCESS"):
        _store(discharges_of(stays(base)), f"{table_dir}/discharges", -1)

    def write(batch: DataFrame, number: int) -> None:
        find_alerts(batch.sparkSession, batch, number, table_dir).write.mode("overwrite").parquet(f"{table_dir}/alerts/{number}")

    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    query = (open_stream(spark, source, **options).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{table_dir}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_alerts(spark, table_dir)
