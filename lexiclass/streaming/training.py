"""Streaming monitor of fine-tuning logs.

Log entries arrive as a file stream, possibly out of order and repeated. Each
micro-batch is appended to a table, then the status of the runs it touched is
recomputed from all their entries, each ``entry_id`` once, and written as a new
version; the monitor table is the latest version per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiclass.operators.training_log import run_status
from lexiclass.streaming import store

STATUS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("last_step", T.LongType()),
    T.StructField("last_logged_at", T.TimestampNTZType()), T.StructField("entries", T.LongType()),
    T.StructField("best_eval_loss", T.DoubleType()), T.StructField("best_step", T.LongType()),
    T.StructField("finished", T.BooleanType())])


def _paths(state: str) -> dict[str, str]:
    root = state.rstrip("/")
    return {"entries": f"{root}/entries", "status": f"{root}/status", "checkpoint": f"{root}/checkpoint"}


def process_batch(batch: DataFrame, batch_id: int, state: str, log_schema: T.StructType) -> None:
    spark = batch.sparkSession
    p = _paths(state)
    touched = batch.select("run_id").distinct()
    store.write_batch(batch, p["entries"], batch_id, "run_id")
    buckets = [r[0] for r in touched.select(store.bucket_of("run_id")).distinct().collect()]
    entries = store.read_batches(spark, p["entries"], log_schema, batch_id, buckets).drop("batch_id", "bucket")
    # Entries with equal ids are copies, whichever batch brought them.
    status = run_status(entries.join(touched, "run_id", "left_semi").dropDuplicates(["entry_id"]))
    store.write_batch(status.select(*STATUS_SCHEMA.fieldNames()), p["status"], batch_id, "run_id")


def run_training_monitor(spark: SparkSession, source: str, state: str, log_schema: T.StructType,
                         files_per_batch: int = 1000) -> None:
    """Consume every log file now in ``source`` and stop; resumable."""
    p = _paths(state)
    stream = spark.readStream.schema(log_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_batch(df, bid, state, log_schema))
             .option("checkpointLocation", p["checkpoint"])
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_status(spark: SparkSession, state: str) -> DataFrame:
    versions = store.read_batches(spark, _paths(state)["status"], STATUS_SCHEMA)
    return store.latest_versions(versions, ["run_id"])
