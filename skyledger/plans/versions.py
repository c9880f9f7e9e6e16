"""Every version of the place that a location reports, with the time it was valid.

Documents are first reduced to runs of equal places within a day, so a location
with many documents is spread over its days; only runs are then put in order.
A stored version is such a run too, which lets later documents extend, close or
follow it without reading earlier ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.sinks import replace_table, table_exists

PLACE = ["location_name", "country", "lat", "lon", "tz_id"]
_RUN = ["location_id", *PLACE, "first_document", "last_document", "documents"]


def _changes(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Number the runs of equal places in ``_run``, from 1 in each group."""
    window = Window.partitionBy(*keys).orderBy(*order)
    place = F.struct(*PLACE)
    changed = rows.withColumn("_changed", (~F.lag(place).over(window).eqNullSafe(place)).cast("int"))
    return changed.withColumn("_run", F.sum("_changed").over(window).cast("int")).drop("_changed")


def place_runs(readings: DataFrame) -> DataFrame:
    """Runs of equal places within each location and day of fetching; repeated documents count once."""
    document = F.struct("fetched_at", "doc_id")
    dated = readings.select("location_id", *PLACE, document.alias("_document"), F.to_date("fetched_at").alias("_day"))
    window = Window.partitionBy("location_id", "_day").orderBy("_document")
    counted = dated.withColumn("_new", (~F.lag("_document").over(window).eqNullSafe(F.col("_document"))).cast("int"))
    runs = _changes(counted, ["location_id", "_day"], ["_document"])
    return runs.groupBy("location_id", "_day", "_run", *PLACE).agg(
        F.min("_document").alias("first_document"), F.max("_document").alias("last_document"),
        F.sum("_new").alias("documents")).select(*_RUN)


def place_versions(runs: DataFrame) -> DataFrame:
    """Join successive runs of one place into versions and give each its period of validity."""
    versions = (_changes(runs, ["location_id"], ["first_document"]).groupBy("location_id", F.col("_run").alias("version"), *PLACE)
                .agg(F.min("first_document").alias("first_document"), F.max("last_document").alias("last_document"),
                     F.sum("documents").alias("documents")))
    begin = F.col("first_document.fetched_at")
    following = F.lead(begin).over(Window.partitionBy("location_id").orderBy("version"))
    return versions.select("location_id", "version", *PLACE, begin.alias("valid_from"), following.alias("valid_to"),
                           "documents", "first_document", "last_document")


def update_place_versions(spark: SparkSession, readings: DataFrame, table: str) -> None:
    """Bring the versions stored in ``table`` up to date with further readings.

    ``readings`` has ``location_id``, ``fetched_at``, ``doc_id`` and the columns of
    the place.  Rounds come in the order in which documents landed: a document
    at or before its location's last stored one is taken for a copy.  The table
    has one row per version and is replaced whole; the documents aren't kept.
    """
    if not table_exists(spark, table):
        replace_table(spark, place_versions(place_runs(readings)), table)
        return
    stored = spark.table(table)
    seen = stored.groupBy("location_id").agg(F.max("last_document").alias("_seen"))
    new = readings.join(seen, "location_id", "left").where(
        F.col("_seen").isNull() | (F.struct("fetched_at", "doc_id") > F.col("_seen")))
    replace_table(spark, place_versions(stored.select(*_RUN).unionByName(place_runs(new))), table)
