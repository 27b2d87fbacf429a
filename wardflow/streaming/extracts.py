"""Weekly extracts as a stream: the latest version of every encounter key, restart-safe.

Each micro-batch drops exact re-deliveries with a stateful dropDuplicates on (key, row
hash), so state holds one hash per distinct row rather than the rows. A stateful
aggregation then keeps, per key, the count of distinct rows seen and the latest row by
extracted_at. Late rows carry no watermark and are never dropped. Progress, the dedup
state and the aggregation state live in the checkpoint folder, so a restarted query
resumes after the last committed batch without losing or repeating rows.

Each batch appends the keys it updated, with their new versions, to an update log: one
folder per batch id, so a replayed batch rewrites its own folder and nothing else. A batch
costs what it updated, not the size of the table. The current table is the last update of
every key across committed batch folders, an aggregation with map-side partials. From time to
time the whole table is written, and older batches are no longer read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardflow.operators.quality import require_columns
from wardflow.runtime import finished
from wardflow.schema import EXTRACT_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Batches between two whole versions of the table.
WHOLE_EVERY = 20
KEY = ["patient_id", "admit_date"]
LATEST_COLUMNS = ["extract_id", "extracted_at", "discharge_date", "department", "total_charges_usd",
                  "discharge_disposition", "patient_satisfaction_score"]
OUTPUT_COLUMNS = [*KEY, "versions", *LATEST_COLUMNS]


def latest_per_key(stream: DataFrame) -> DataFrame:
    """Streaming plan: distinct rows per key, then versions and the latest row per key."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in stream.columns])  # the hash skips nulls
    hashed = stream.withColumn("_row", F.xxhash64(nulls, *[F.col(c) for c in stream.columns]))
    distinct = hashed.dropDuplicates([*KEY, "_row"])
    latest = F.max_by(F.struct(*[F.col(c) for c in LATEST_COLUMNS]), F.struct("extracted_at", "_row"))
    return distinct.groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"), latest.alias("_latest"))


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current table: per key, the row of the newest committed batch, or None before any."""
    return _latest(spark, table_dir, None)


def _latest(spark: SparkSession, table_dir: str, upto: int | None) -> DataFrame | None:
    """The table after batch `upto`, or after the last one: the newest whole version before it and the batches since."""
    whole = [n for n in finished(spark, f"{table_dir}/whole") if upto is None or n < upto]
    since = whole[-1] if whole else -1
    batches = [n for n in finished(spark, f"{table_dir}/batches") if n > since and (upto is None or n <= upto)]
    paths = [f"{table_dir}/whole/{since}"] * bool(whole) + [f"{table_dir}/batches/{n}" for n in batches]
    if not paths:
        return None
    payload = F.struct(*[F.col(c) for c in OUTPUT_COLUMNS if c not in KEY], "_batch")
    last = spark.read.parquet(*paths).groupBy(*KEY).agg(F.max_by(payload, F.col("_batch")).alias("_row"))
    return last.select(*KEY, "_row.*")


def write_batch(table_dir: str):
    """foreachBatch writer: the batch's updated keys, tagged with the batch id, in its own folder.

    After every WHOLE_EVERY batches the whole table is written as well, so that readers never
    need more than that many batches.
    """
    def write(updates: DataFrame, batch_id: int) -> None:
        rows = updates.select(*KEY, "versions", *[F.col(f"_latest.{c}").alias(c) for c in LATEST_COLUMNS],
                              F.lit(batch_id).cast("bigint").alias("_batch"))
        rows.write.mode("overwrite").parquet(f"{table_dir}/batches/{batch_id}")
        if batch_id % WHOLE_EVERY == WHOLE_EVERY - 1:
            _latest(updates.sparkSession, table_dir, batch_id).write.mode("overwrite").parquet(f"{table_dir}/whole/{batch_id}")
    return write


def open_stream(spark: SparkSession, source: str, **options: object) -> DataFrame:
    """The extract files under `source` as a stream; stops if those now there lack a required column.

    The state of the stream grows with the rows seen, so it is kept in RocksDB rather than in memory.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    try:
        found = spark.read.parquet(source)
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
    else:
        require_columns({"encounter_extracts": found})
    return spark.readStream.schema(EXTRACT_SCHEMA).options(**options).parquet(source)


def run_extract_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every extract file now under `source` (a folder or a pattern), update the table
    and return its latest version.

    Runs with an available-now trigger, so each call processes what arrived since the last
    committed batch and stops; call it again after new extracts land.
    """
    stream = open_stream(spark, source, **({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
    query = (latest_per_key(stream).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch(table_dir))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = read_latest(spark, table_dir)
    if latest is None:
        kinds = {f.name: f.dataType for f in EXTRACT_SCHEMA} | {"versions": LongType()}
        return spark.createDataFrame([], StructType([StructField(c, kinds[c]) for c in OUTPUT_COLUMNS]))
    return latest.select(*OUTPUT_COLUMNS)


def start_extract_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str, interval: str = "1 hour"):
    """Run the same plan continuously: a micro-batch every `interval`; returns the StreamingQuery.

    Late extracts carry no watermark and are never dropped, so the de-duplication state
    keeps one hash per distinct row it has seen.
    """
    return (latest_per_key(open_stream(spark, source)).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch(table_dir))
            .trigger(processingTime=interval).start())
