"""Streaming queries over the landed current readings, run to completion.

Each job streams the landed ``current_docs`` files with an available-now
trigger, checkpointing under the session's shared folder, and returns the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import fresh_path
from skyledger.sources.tables import read_table
from skyledger.streaming import alerts, current


def _landing(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/current_docs.parq*"


def stream_dedup_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading once, from the copy fetched first."""
    run = fresh_path(spark, "stream_dedup_current")
    q = current.stream_dedup_current(spark, _landing(data_dir), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return current.read_latest_emission(spark, f"{run}/table",
                                        ["location_id", "last_updated_epoch"])


def stream_hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and local hour: readings and means, windows final after 7 days.

    Windows still open when the input ends (within the lateness allowance of
    the newest reading) are completed from the same landed rows.
    """
    run = fresh_path(spark, "stream_hourly_averages")
    q = current.stream_hourly_averages(spark, _landing(data_dir), f"{run}/table",
                                       f"{run}/checkpoint")
    q.awaitTermination()
    final = spark.read.schema("location_id bigint, hour_start timestamp_ntz, readings bigint, "
                              "avg_temp_c double, avg_humidity double").parquet(f"{run}/table")
    checked_rows, _ = current.accepted_rows(read_table(spark, data_dir, "current_docs"))
    pending = current.hourly_averages(checked_rows).join(
        final.select("location_id", "hour_start"), ["location_id", "hour_start"], "left_anti")
    return final.unionByName(pending)


def stream_latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reading of each location."""
    run = fresh_path(spark, "stream_latest_per_location")
    q = current.stream_latest_per_location(spark, _landing(data_dir), f"{run}/state",
                                           f"{run}/checkpoint")
    q.awaitTermination()
    return current.read_latest_state(spark, f"{run}/state").select(
        "location_id", "doc_id", "last_updated", "temperature_c", "humidity",
        "condition_text", "us_epa_index")


def stream_air_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of unhealthy readings of each location, with its peaks and the time it cleared."""
    run = fresh_path(spark, "stream_air_quality_alerts")
    alerts.stream_alerts(spark, _landing(data_dir), f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
    return alerts.read_alerts(spark, f"{run}/alerts")
