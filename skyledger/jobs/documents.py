"""Queries over landed documents: validation, flattening and JSON access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json import extract_path as path_lookup
from skyledger.functions.json import json_value, with_parsed
from skyledger.functions.times import parse_local_time as parse_time
from skyledger.operators import documents as docs_ops
from skyledger.operators.series import next_in_group
from skyledger.operators.sinks import quarantine
from skyledger.plans import reports
from skyledger.plans.weather import LOCATION_FIELDS
from skyledger.session import shared_dir
from skyledger.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_docs")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "current_docs")


def quarantine_rejected(spark: SparkSession, checked: DataFrame, source: str, folder: str | None = None) -> None:
    """Keep the rejected documents of a landing table in its quarantine table."""
    quarantine(docs_ops.rejected(checked).withColumn("source", F.lit(source)),
               f"{folder or shared_dir(spark) + '/rejected'}/{source}")


def validate_history_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance and first rejection reason of every landed history document."""
    checked = docs_ops.with_history_checks(_history(spark, data_dir))
    quarantine_rejected(spark, checked, "history_docs")
    return checked.select("doc_id", "accepted", "reason", "hours")


def validate_current_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance and first rejection reason of every landed current reading."""
    landed = _current(spark, data_dir).dropDuplicates(["doc_id"])
    checked = docs_ops.with_current_checks(landed, air_quality=True)
    quarantine_rejected(spark, checked, "current_docs")
    return checked.select("doc_id", "accepted", "reason")


def explode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw hourly row per hour of each accepted history document."""
    checked = docs_ops.with_history_checks(_history(spark, data_dir))
    quarantine_rejected(spark, checked, "history_docs")
    return docs_ops.explode_history(checked)


def flatten_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted current readings as 34 typed columns plus doc_id."""
    checked = docs_ops.with_current_checks(_current(spark, data_dir), air_quality=False)
    quarantine_rejected(spark, checked, "current_docs")
    return docs_ops.flatten_current(checked, air_quality=False, keep=["doc_id"])


def flatten_current_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted current readings with local times worked out from their epochs."""
    checked = docs_ops.with_current_checks(_current(spark, data_dir), air_quality=False, from_epoch=True)
    quarantine_rejected(spark, checked, "current_docs_epoch")
    return docs_ops.flatten_current(checked, air_quality=False, keep=["doc_id"], from_epoch=True)


def flatten_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted current readings as 42 typed columns plus doc_id."""
    checked = docs_ops.with_current_checks(_current(spark, data_dir), air_quality=True)
    quarantine_rejected(spark, checked, "current_docs")
    return docs_ops.flatten_current(checked, air_quality=True, keep=["doc_id"])


_HOURS_PATH = ("forecast", "forecastday", 0, "hour")


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf path of every first-day hour as a column, by path with '_'."""
    records = docs_ops.with_records(_history(spark, data_dir), _HOURS_PATH, ["doc_id"])
    return docs_ops.normalize_records(records, ["doc_id"]).drop("_doc")


def attach_parent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic hourly rows with the document's location fields repeated."""
    records = docs_ops.with_records(_history(spark, data_dir), _HOURS_PATH, ["doc_id"])
    flat = docs_ops.normalize_records(records, ["doc_id"])
    return docs_ops.attach_parent_fields(flat, LOCATION_FIELDS)


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly key paths that differ from the 33 read keys."""
    return docs_ops.schema_drift(_history(spark, data_dir))


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location fields parsed from every status-200 history body."""
    return (with_parsed(_history(spark, data_dir).where(F.col("status") == 200))
            .select("doc_id", F.col("_doc").isNotNull().alias("ok"),
                    json_value(F.col("_doc"), "string", "location", "name").alias("name"),
                    json_value(F.col("_doc"), "string", "location", "country").alias("country"),
                    json_value(F.col("_doc"), "double", "location", "lat").alias("lat"),
                    json_value(F.col("_doc"), "string", "location", "tz_id").alias("tz_id")))


def extract_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and value of the first hour's temperature in each valid history body."""
    present, value = path_lookup(F.col("_doc"), "forecast", "forecastday", 0, "hour", 0,
                                 "temp_c", dtype="double")
    return (with_parsed(_history(spark, data_dir).where(F.col("status") == 200))
            .where(F.col("_doc").isNotNull())
            .select("doc_id", present.alias("present"), value.alias("value")))


def parse_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both local times of every valid current reading, parsed or NULL."""
    doc = F.col("_doc")
    return (with_parsed(_current(spark, data_dir).where(F.col("status") == 200))
            .where(doc.isNotNull())
            .select("doc_id",
                    parse_time(json_value(doc, "string", "location", "localtime")).alias("localtime"),
                    parse_time(json_value(doc, "string", "current", "last_updated")).alias("last_updated"))
            .withColumn("ok", F.col("localtime").isNotNull() & F.col("last_updated").isNotNull()))


def epoch_to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both epochs of each typed reading as wall-clock time of its zone."""
    return reports.epoch_local_times(read_table(spark, data_dir, "weather_data"))


def _accepted_current(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = docs_ops.with_current_checks(_current(spark, data_dir), air_quality=True)
    return docs_ops.flatten_current(checked, air_quality=True,
                                    keep=["doc_id", "location_id", "fetched_at"])


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day: readings, worst landing delay and late readings."""
    readings = _accepted_current(spark, data_dir).dropDuplicates(["doc_id"])
    delay = F.unix_seconds(F.col("fetched_at")) - F.col("last_updated_epoch")
    return (readings.withColumn("_delay", delay)
            .groupBy("location_id", F.to_date("last_updated").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.max("_delay").cast("bigint").alias("max_delay_s"),
                 F.count_if(F.col("_delay") > 3600).alias("late")))


def missing_poll_intervals(spark: SparkSession, data_dir: str, poll_s: int = 1800) -> DataFrame:
    """Gaps longer than the poll interval in each location's current feed."""
    polls = (_accepted_current(spark, data_dir)
             .select("location_id", "localtime_epoch").distinct()
             .where(F.col("localtime_epoch").isNotNull())
             .withColumn("_day", F.floor(F.col("localtime_epoch") / 86400)))
    nxt = next_in_group(polls, ["location_id"], "localtime_epoch", "_day", [])
    diff = F.col("next_localtime_epoch") - F.col("localtime_epoch")
    return (nxt.where(diff > poll_s)
            .select("location_id", F.col("localtime_epoch").alias("gap_start_epoch"),
                    F.col("next_localtime_epoch").alias("gap_end_epoch"),
                    (F.floor(diff / poll_s) - 1).cast("bigint").alias("missed")))
