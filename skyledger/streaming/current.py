"""Streaming jobs over a landing folder of current-reading documents.

Landed documents arrive as parquet files with columns
``doc_id, location_id, fetched_at, status, body``.  Each job reads the
folder as a file stream, validates and flattens with the batch operators,
and keeps its progress in a checkpoint so a restart resumes where it left
off.  Micro-batch writes are idempotent: each batch overwrites only its own
``_batch`` partition, so a replayed batch replaces, not duplicates, its rows.
The current-readings table also keeps streams with different checkpoints apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators import documents as docs_ops
from skyledger.operators.dimensional import global_row_number
from skyledger.operators.series import epoch_ntz, ntz_seconds
from skyledger.operators.sinks import conform
from skyledger.plans.weather import TEXT_LIMITS, WEATHER_DATA_DDL
from skyledger.session import fresh_path

LANDED_SCHEMA = "doc_id bigint, location_id bigint, fetched_at timestamp, status int, body string"
BATCH = "_batch"
STREAM = "_stream"


def read_landed(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """The landing folder (or glob) as a stream of landed documents."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if "*" in landing:
        reader = reader.option("basePath", landing.rsplit("/", 1)[0])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _accepted(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = docs_ops.with_current_checks(batch, air_quality=True)
    flat = docs_ops.flatten_current(checked, air_quality=True,
                                    keep=["doc_id", "location_id", "fetched_at"])
    return flat, docs_ops.rejected(checked)


def accepted_rows(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted readings flattened with air quality, rejected documents)."""
    return _accepted(landed)


def accepted_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Accepted readings of the stream, flattened with air quality."""
    flat, _ = _accepted(read_landed(spark, landing, max_files))
    return flat


def create_readings_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Typed current-readings table partitioned by the stream and micro-batch that wrote it."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({WEATHER_DATA_DDL}, {STREAM} string, {BATCH} bigint) "
              f"USING parquet PARTITIONED BY ({STREAM}, {BATCH}){where}")


def _overwrite_batch(df: DataFrame, table: str) -> None:
    """Replace only the partitions that ``df`` has rows for; ``insertInto`` knows this mode as a setting, not as an option."""
    conf, mode = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        df.write.mode("overwrite").insertInto(table)
    finally:
        conf.set(mode, before)


def store_readings(spark: SparkSession, rows: DataFrame, target: str, stream: str, batch: int, order: list[Column],
                   start: int | None = None) -> DataFrame:
    """Number readings after the largest id stored, or after ``start``, and store them as the batch's own partition.

    Types and text lengths are checked by the job that writes.  Columns that the
    table lacks aren't stored.  Returns the numbered rows.
    """
    table = spark.table(target)
    if start is None:
        own = (F.col(STREAM) == stream) & (F.col(BATCH) == batch)
        start = table.where(~own).agg(F.max("id")).first()[0] or 0
    found = fresh_path(spark, "readings")
    rows.write.parquet(found)  # numbering goes through the rows several times: read the documents once
    numbered = global_row_number(spark.read.schema(rows.schema).parquet(found), order, name="id", offset=int(start))
    stored = numbered.withColumns({STREAM: F.lit(stream), BATCH: F.lit(batch).cast("bigint")})
    _overwrite_batch(conform(stored.select(*(c for c in stored.columns if c in table.columns)), table.schema, TEXT_LIMITS), target)
    spark.catalog.refreshTable(target)  # batches write through a session of their own; this one may know replaced files
    return numbered


def stream_current(spark: SparkSession, landing: str, target: str, checkpoint: str,
                   quarantine_path: str, trigger: dict | None = None,
                   max_files: int | None = None,
                   on_stored: Callable[[int], None] | None = None) -> StreamingQuery:
    """Append accepted readings to ``target`` with serial ids, batch by batch.

    A batch numbers its rows after the largest id stored before it (by
    last_updated, location_name, doc_id), checks text lengths and types, and
    overwrites its own partition: a failed batch stores nothing and a replayed
    batch stores the same rows, and the same rejected documents, again in
    place.  The checkpoint's path names the stream, so one with a new
    checkpoint leaves the rows of earlier ones alone.  ``target`` comes from
    :func:`create_readings_table`; rows loaded otherwise bear another stream
    name.  One stream at a time may write to a table.  ``on_stored`` is called
    with a batch's number once its rows are stored, before the checkpoint records
    the batch; if it raises, the stream stops there and a restart replays the batch.
    """
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    largest: dict[int, int] = {}  # id after each batch of this run

    def write(batch: DataFrame, epoch: int) -> None:
        # a few large files hold few parts that can be read apart: deal the documents out before they are parsed
        flat, bad = _accepted(batch.repartition(2 * spark.sparkContext.defaultParallelism))
        own = {STREAM: F.lit(stream), BATCH: F.lit(epoch).cast("bigint")}
        (bad.withColumns(own).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(STREAM, BATCH).parquet(quarantine_path))
        stored = spark.table(target)
        this_one = (F.col(STREAM) == stream) & (F.col(BATCH) == epoch)
        if epoch - 1 not in largest:  # only the first batch of a run looks through the table
            largest[epoch - 1] = stored.where(~this_one).agg(F.max("id")).first()[0] or 0
        order = [F.col(c).asc_nulls_last() for c in ["last_updated", "location_name", "doc_id"]]
        store_readings(spark, flat, target, stream, epoch, order, largest[epoch - 1])
        largest[epoch] = spark.table(target).where(this_one).agg(F.max("id")).first()[0] or largest[epoch - 1]
        if on_stored:
            on_stored(epoch)

    return (read_landed(spark, landing, max_files).writeStream
            .foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_dedup_current(spark: SparkSession, landing: str, target_path: str,
                         checkpoint: str, trigger: dict | None = None,
                         max_files: int | None = None) -> StreamingQuery:
    """Keep each distinct reading (location_id, last_updated_epoch) once: the
    copy fetched first (ties: smaller doc_id).

    A streaming aggregation holds one state entry per reading and emits the
    best copy whenever it improves; every emitted batch lands in its own
    ``_batch`` partition and :func:`read_dedup` keeps the last emission per
    reading.  No watermark: no reading is ever dropped as late.
    """
    best = (accepted_stream(spark, landing, max_files)
            .groupBy("location_id", "last_updated_epoch")
            .agg(F.min_by(F.struct("doc_id", "last_updated", "temperature_c", "condition_text"),
                          F.struct("fetched_at", "doc_id")).alias("_row")))

    def write(batch: DataFrame, epoch: int) -> None:
        (batch.select("location_id", "last_updated_epoch", "_row.*")
         .withColumn(BATCH, F.lit(epoch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(target_path))

    return (best.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_latest_emission(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Latest emitted row per key from a batch-partitioned update log."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in keys and c != BATCH]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r"))
            .select(*keys, "_r.*"))


def stream_hourly_averages(spark: SparkSession, landing: str, target_path: str,
                           checkpoint: str, lateness: str = "7 days",
                           trigger: dict | None = None,
                           max_files: int | None = None) -> StreamingQuery:
    """Per location and local hour: readings, mean temperature and humidity.

    Windows are appended once the watermark (latest reading time minus
    ``lateness``) passes their end, so each window is written exactly once.
    """
    # Watermarks need an instant: encode the local wall time as the UTC
    # instant with the same clock reading (no session zone involved).
    event = F.timestamp_seconds(ntz_seconds(F.col("last_updated")))
    hourly = (accepted_stream(spark, landing, max_files)
              .withColumn("_event", event)
              .withWatermark("_event", lateness)
              .groupBy("location_id", F.window("_event", "1 hour").alias("_w"))
              .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature_c").alias("avg_temp_c"),
                   F.avg("humidity").alias("avg_humidity"))
              .select("location_id",
                      F.timestamp_add("SECOND", F.unix_seconds(F.col("_w.start")), epoch_ntz())
                      .alias("hour_start"),
                      "readings", "avg_temp_c", "avg_humidity"))
    return (hourly.writeStream.outputMode("append").format("parquet")
            .option("path", target_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def hourly_averages(readings: DataFrame) -> DataFrame:
    """The same hourly aggregate over a static set of accepted readings."""
    hour = F.floor(ntz_seconds(F.col("last_updated")) / 3600) * 3600  # no session zone involved
    return (readings.groupBy("location_id", F.timestamp_add("SECOND", hour, epoch_ntz()).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature_c").alias("avg_temp_c"),
                 F.avg("humidity").alias("avg_humidity")))


def stream_latest_per_location(spark: SparkSession, landing: str, state_path: str,
                               checkpoint: str, trigger: dict | None = None,
                               max_files: int | None = None) -> StreamingQuery:
    """Latest reading per location (greatest last_updated_epoch, then
    fetched_at, then doc_id) upserted into a latest-state table.

    The streaming aggregation emits changed locations; each batch writes the
    merged state (previous state minus changed keys, plus changes) as a new
    ``_batch`` partition, and readers take the newest partition.
    """
    latest = (accepted_stream(spark, landing, max_files)
              .groupBy("location_id")
              .agg(F.max_by(F.struct("doc_id", "last_updated", "temperature_c", "humidity",
                                     "condition_text", "us_epa_index"),
                            F.struct("last_updated_epoch", "fetched_at", "doc_id")).alias("_row")))

    def write(batch: DataFrame, epoch: int) -> None:
        changed = batch.select("location_id", "_row.*")
        try:
            state = spark.read.parquet(state_path)
            previous = state.where(F.col(BATCH) == state.where(F.col(BATCH) < epoch)
                                   .agg(F.max(BATCH)).first()[0]).drop(BATCH)
            merged = previous.join(changed.select("location_id"), "location_id", "left_anti") \
                .unionByName(changed)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            merged = changed
        (merged.withColumn(BATCH, F.lit(epoch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(state_path))

    return (latest.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_latest_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest version of the latest-state table."""
    state = spark.read.parquet(state_path)
    newest = state.agg(F.max(BATCH)).first()[0]
    return state.where(F.col(BATCH) == newest).drop(BATCH)
