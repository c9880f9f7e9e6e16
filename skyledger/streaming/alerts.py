"""Air-quality alerts over a stream of current readings that may land late.

An alert is a run of consecutive unhealthy readings of a location.  A late
reading can start, extend, split or join alerts at any time, so no window ever
closes.  Instead two tables are kept: the readings, and for each location and day
the pieces of runs in it.  A batch works out anew only the days for which it
brought readings; a day's latest pieces count, and runs that go on past midnight
are joined when the alerts are read.  Each batch writes partitions of its own, so
one that is replayed replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources.tables import read_or_empty
from skyledger.streaming.current import BATCH, accepted_rows, read_landed

UNHEALTHY = 4  # US EPA index
DAY = 86_400
PLACE_DAY = ["location_id", "day"]
READING = f"""location_id bigint, last_updated_epoch bigint, fetched_at timestamp, doc_id bigint, us_epa_index int,
    pm2_5 double, day bigint, {BATCH} bigint"""
PIECES = f"""location_id bigint, first_epoch bigint, pieces array<struct<started_epoch bigint, last_epoch bigint,
    cleared_epoch bigint, readings bigint, peak_us_epa_index int, peak_pm2_5 double>>, day bigint, {BATCH} bigint"""


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Each reading once, as its first fetch gave it (of several, that with the smallest doc_id)."""
    best = F.min_by(F.struct("us_epa_index", "pm2_5"), F.struct("fetched_at", "doc_id"))
    return (readings.groupBy("location_id", "last_updated_epoch", "day").agg(best.alias("_best"))
            .select("location_id", "day", "last_updated_epoch", "_best.*"))


def daily_pieces(readings: DataFrame) -> DataFrame:
    """For each location and day, its first reading's time and the runs of unhealthy readings within the day."""
    known = distinct_readings(readings).where(F.col("us_epa_index").isNotNull())
    within = Window.partitionBy(*PLACE_DAY).orderBy("last_updated_epoch")
    well = F.col("us_epa_index") < UNHEALTHY
    marked = known.select("*", F.count_if(well).over(within).alias("_run"), F.lead("last_updated_epoch").over(within).alias("_next"))
    epoch = F.col("last_updated_epoch")
    runs = marked.groupBy(*PLACE_DAY, "_run").agg(
        F.min(epoch).alias("_first"), F.min(F.when(~well, epoch)).alias("started_epoch"), F.max(epoch).alias("last_epoch"),
        F.max_by("_next", epoch).alias("cleared_epoch"), F.count_if(~well).alias("readings"),
        F.max(F.when(~well, F.col("us_epa_index"))).alias("peak_us_epa_index"), F.max(F.when(~well, F.col("pm2_5"))).alias("peak_pm2_5"))
    run = F.struct("started_epoch", "last_epoch", "cleared_epoch", "readings", "peak_us_epa_index", "peak_pm2_5")
    return runs.groupBy(*PLACE_DAY).agg(F.min("_first").alias("first_epoch"), F.sort_array(
        F.collect_list(F.when(F.col("readings") > 0, run))).alias("pieces"))


def join_pieces(days: DataFrame) -> DataFrame:
    """Alerts from the pieces of all days.

    Only a day's first reading and the runs at its edges take part in joining, so
    that the work for one location grows with its days and not with its alerts.
    """
    piece = days.select("location_id", "first_epoch", F.explode("pieces").alias("p")).select("location_id", "first_epoch", "p.*")
    opens, closes = F.col("started_epoch") == F.col("first_epoch"), F.col("cleared_epoch").isNull()
    inner = piece.where(~opens & ~closes).drop("first_epoch")
    calm = days.where((F.size("pieces") == 0) | (F.get("pieces", F.lit(0))["started_epoch"] != F.col("first_epoch"))).select(
        "location_id", F.col("first_epoch").alias("started_epoch"), F.lit(0).cast("long").alias("readings"))
    edges = piece.where(opens | closes).select("*", opens.alias("_opens"), closes.alias("_closes")).unionByName(
        calm.withColumns({"_opens": F.lit(False), "_closes": F.lit(False)}), allowMissingColumns=True)
    by_time = Window.partitionBy("location_id").orderBy("started_epoch")
    goes_on = F.col("_opens") & F.coalesce(F.lag("_closes").over(by_time), F.lit(False))
    marked = edges.select("*", (~goes_on).cast("int").alias("_new"), F.lead("started_epoch").over(by_time).alias("_later"))
    joined = (marked.withColumn("_alert", F.sum("_new").over(by_time)).where("readings > 0")
              .groupBy("location_id", "_alert").agg(
                  F.min("started_epoch").alias("started_epoch"), F.max("last_epoch").alias("last_epoch"),
                  F.max_by(F.coalesce("cleared_epoch", "_later"), "started_epoch").alias("cleared_epoch"),
                  F.sum("readings").alias("readings"), F.max("peak_us_epa_index").alias("peak_us_epa_index"),
                  F.max("peak_pm2_5").alias("peak_pm2_5")).drop("_alert"))
    return inner.unionByName(joined)


def stream_alerts(spark: SparkSession, landing: str, folder: str, checkpoint: str, trigger: dict | None = None,
                  max_files: int | None = None) -> StreamingQuery:
    """Keep the alerts in ``folder`` up to date with the documents landed; read them with :func:`read_alerts`."""
    def write(rows: DataFrame, table: str) -> None:
        (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", BATCH).parquet(f"{folder}/{table}"))

    def correct(batch: DataFrame, epoch: int) -> None:
        number = F.lit(epoch).cast("bigint").alias(BATCH)
        accepted, _ = accepted_rows(batch)
        landed = accepted.where(F.col("last_updated_epoch").isNotNull()).select(
            "location_id", "last_updated_epoch", "fetched_at", "doc_id", "us_epa_index", "pm2_5",
            F.floor(F.col("last_updated_epoch") / DAY).alias("day"), number)
        write(landed, "readings")
        readings = read_or_empty(spark, f"{folder}/readings", READING).where(F.col(BATCH) <= epoch)
        touched = readings.where(F.col(BATCH) == epoch).select(*PLACE_DAY).distinct()
        pieces = daily_pieces(readings.join(touched, PLACE_DAY, "left_semi"))
        write(touched.join(pieces, PLACE_DAY, "left").select("*", number), "pieces")  # a day may have lost its last piece

    return (read_landed(spark, landing, max_files).writeStream.foreachBatch(correct)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts as the readings landed so far give them, one row each.

    ``cleared_epoch`` is the time of the first healthy reading after an alert,
    NULL while it lasts.
    """
    latest = F.max_by(F.struct("first_epoch", "pieces"), BATCH).alias("_latest")
    days = read_or_empty(spark, f"{folder}/pieces", PIECES).groupBy(*PLACE_DAY).agg(latest)
    return join_pieces(days.select(*PLACE_DAY, "_latest.*")).select("location_id", "started_epoch", "last_epoch", "cleared_epoch", "readings",
                                    "peak_us_epa_index", "peak_pm2_5")
