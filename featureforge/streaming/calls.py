"""Structured Streaming jobs over the emergency-call feed.

Both jobs read the feed with the file stream source under the declared schema and keep their
progress and operator state in a checkpoint folder, so a restarted query resumes exactly where
it stopped: a re-run micro-batch has the same batch id and the same input, and each batch writes
into its own ``batch=<id>`` folder in overwrite mode, which makes the re-run idempotent.

* :func:`start_call_ingest` keeps one row per call id (first arrival wins; repeats of a call are
  copies, so this is an upsert by call id), quarantines rows with impossible coordinates and
  never drops late rows: there is no watermark, the set of seen call ids lives in the state
  store (RocksDB on large feeds) and is the only state that grows with the feed.
* :func:`start_hourly_call_counts` counts distinct calls per event-time hour and call type in
  update mode; every batch appends the windows it changed, and :func:`read_hourly_call_counts`
  resolves the latest count per window. Late rows update their old window instead of being
  dropped; that state grows with the number of hours, not with the number of calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureforge.operators.learners import input_fingerprint
from featureforge.plans.calls import call_type
from featureforge.session import path_is_dir, work_path
from featureforge.sources.tables import SCHEMAS, table_path

CALL_COLUMNS = ["call_id", "lat", "lng", "zip", "title", "time_stamp", "twp", "addr"]


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The call feed as a stream: a landing folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(SCHEMAS["dispatch_calls"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not path_is_dir(spark, path):
        # The file source watches folders or globs; a one-file glob turns a file into a feed.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def valid_coordinates(lat: str = "lat") -> F.Column:
    return F.col(lat).isNotNull() & (F.col(lat) != 0) & F.col(lat).between(-90.0, 90.0)


def start_call_ingest(spark: SparkSession, source: str, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert the feed into ``table_dir`` (one row per call id); bad coordinates go to quarantine."""
    feed = stream_source(spark, source, max_files_per_trigger)
    first = feed.withColumn("_ok", valid_coordinates()).dropDuplicates(["call_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter("_ok").select(*CALL_COLUMNS).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
        batch.filter(~F.col("_ok")).drop("_ok").write.mode("overwrite") \
            .parquet(f"{quarantine_dir}/batch={batch_id}")
        batch.unpersist()

    writer = first.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_call_table(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = SCHEMAS["dispatch_calls"]
    empty = spark.createDataFrame([], schema).select(*CALL_COLUMNS)
    if not path_is_dir(spark, table_dir):
        return empty
    return spark.read.parquet(table_dir).select(*CALL_COLUMNS)


def start_hourly_call_counts(spark: SparkSession, source: str, updates_dir: str, checkpoint_dir: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Distinct calls per event-time hour and type, appended per batch as updated windows."""
    feed = stream_source(spark, source, max_files_per_trigger).dropDuplicates(["call_id"])
    counts = feed.groupBy(F.window("time_stamp", "1 hour").alias("w"), call_type(F.col("title")).alias("type")) \
        .agg(F.count(F.lit(1)).alias("calls"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), "type", F.col("calls").cast("long")) \
            .write.mode("overwrite").parquet(f"{updates_dir}/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_call_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Latest count of each (hour, type): the value written by the newest batch."""
    if not path_is_dir(spark, updates_dir):
        return spark.createDataFrame([], "window_start timestamp, type string, calls bigint")
    u = spark.read.parquet(updates_dir)
    return u.groupBy("window_start", "type").agg(F.max_by("calls", "batch").alias("calls"))


def _work(spark: SparkSession, job: str, data_dir: str) -> str:
    # A stream skips paths it has seen, so a table rewritten in place needs a work folder of its own.
    return work_path(spark, job, input_fingerprint(spark, [table_path(data_dir, "dispatch_calls")], job))


def run_ingest_call_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call table into the clean calls table (restartable) and return that table."""
    root = _work(spark, "call_ingest", data_dir)
    q = start_call_ingest(spark, table_path(data_dir, "dispatch_calls"), f"{root}/calls", f"{root}/quarantine",
                          f"{root}/checkpoint")
    q.awaitTermination()
    return read_call_table(spark, f"{root}/calls")


INGEST_CALL_STREAM_SQL = """
SELECT call_id, lat, lng, zip, title, time_stamp, twp, addr
FROM dispatch_calls WHERE lat <> 0 AND lat BETWEEN -90 AND 90
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at) = 1
"""


def rejection_reason(lat: str = "lat") -> F.Column:
    """Why a row failed :func:`valid_coordinates`."""
    return F.when(F.col(lat).isNull(), "missing latitude").when(F.col(lat) == 0, "zero latitude") \
        .otherwise("latitude out of range")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined calls with the micro-batch that set them aside and the reason."""
    cols = [*CALL_COLUMNS, "batch", "reason"]
    if not path_is_dir(spark, quarantine_dir):
        return spark.createDataFrame([], SCHEMAS["dispatch_calls"]).select(
            *CALL_COLUMNS, F.lit(None).cast("long").alias("batch"), F.lit(None).cast("string").alias("reason"))
    q = spark.read.parquet(quarantine_dir)
    return q.select(*CALL_COLUMNS, F.col("batch").cast("long"), rejection_reason().alias("reason")).select(*cols)


def run_call_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls the ingest stream set aside for impossible coordinates (one row per call id).

    Runs the same restartable ingest as :func:`run_ingest_call_stream` (a finished run only
    catches up on new files) and returns its quarantine output.
    """
    root = _work(spark, "call_ingest", data_dir)
    q = start_call_ingest(spark, table_path(data_dir, "dispatch_calls"), f"{root}/calls", f"{root}/quarantine",
                          f"{root}/checkpoint")
    q.awaitTermination()
    return read_quarantine(spark, f"{root}/quarantine")


# The quarantine without its run-dependent batch number: the first arrival of each call id whose
# latitude is missing, zero or outside -90..90.
CALL_QUARANTINE_SQL = """
SELECT call_id, lat, lng, zip, title, time_stamp, twp, addr,
       CASE WHEN lat IS NULL THEN 'missing latitude' WHEN lat = 0 THEN 'zero latitude'
            ELSE 'latitude out of range' END AS reason
FROM (SELECT * FROM dispatch_calls QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at) = 1)
WHERE NOT coalesce(lat <> 0 AND lat BETWEEN -90 AND 90, false)
"""


def run_hourly_call_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call table into hourly per-type counts (restartable) and return the latest counts."""
    root = _work(spark, "hourly_call_counts", data_dir)
    q = start_hourly_call_counts(spark, table_path(data_dir, "dispatch_calls"), f"{root}/updates",
                                 f"{root}/checkpoint")
    q.awaitTermination()
    return read_hourly_call_counts(spark, f"{root}/updates")


HOURLY_CALL_COUNTS_STREAM_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, time_stamp) AS window_start, split_part(title, ':', 1) AS type,
       count(DISTINCT call_id) AS calls
FROM dispatch_calls GROUP BY 1, 2
"""
