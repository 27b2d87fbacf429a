"""Plan properties: column pruning reaches the scan, no Python UDFs, results independent of partitioning."""

from pyspark.sql import functions as F

from wardflow.operators.keys import staged_ids
from wardflow.operators.model import join_encounter_model as join_tables
from wardflow.plans import model, readmissions, star
from wardflow.sources.buckets import open_bucketed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(df) -> set[str]:
    text = plan_text(df)
    start = text.index("FileScan parquet [") + len("FileScan parquet [")
    return {c.split("#")[0] for c in text[start:text.index("]", start)].split(",")}


def test_rate_query_reads_only_needed_columns(spark, sf001):
    names = scanned_columns(readmissions.rate_by_insurance(spark, sf001))
    assert names == {"source_line", "patient_id", "admit_date", "insurance_type", "readmitted_30day", "inpatient_mortality"}


def test_no_python_udfs(spark, sf001):
    for df in [readmissions.readmission_rate_by_payer(spark, sf001), star.fact_encounters(spark, sf001),
               model.table_patients(spark, sf001)]:
        text = plan_text(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_keys_do_not_depend_on_shuffle_partitions(spark, sf001):
    def snapshot():
        ids = {r["source_line"]: r["encounter_id"] for r in model.assign_encounter_ids(spark, sf001).collect()}
        pk = {tuple(r) for r in star.dim_patients(spark, sf001).collect()}
        return ids, pk

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b
    assert sorted(a[0].values()) == list(range(1, len(a[0]) + 1))


def test_model_tables_join_without_a_shuffle_on_their_key(spark, sf001, tmp_path):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plans = [plan_text(model.join_encounter_model(spark, sf001, buckets=3))]
        model.normalize_encounter_model(spark, sf001, str(tmp_path))
        names = ["patients", "encounters", "vitals", "lab_results", "encounter_outcomes", "ed_utilization"]
        stored = {n: spark.read.parquet(f"{tmp_path}/{n}") if n == "patients" else open_bucketed(spark, f"{tmp_path}/{n}", "encounter_id", 1) for n in names}
        plans.append(plan_text(join_tables(stored)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    for plan in plans:
        assert plan.count("SortMergeJoin") == 5
        assert "hashpartitioning(research_id" in plan and "hashpartitioning(encounter_id" not in plan


def test_numbering_computes_its_input_once(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") * 7 % 1009).alias("source_line"))
    tasks = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            tasks.add(batch.num_rows)
            yield batch

    found = staged_ids(rows.mapInArrow(seen, "source_line long"), str(tmp_path / "stage"), "id", width=64).collect()
    assert tasks.value == 1000
    assert [r["id"] for r in sorted(found, key=lambda r: r["source_line"])] == list(range(1, 1001))
