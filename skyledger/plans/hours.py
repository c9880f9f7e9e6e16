"""One row per place and hour, chosen whole from repeated loads and from both feeds.

A place is its name, coordinates and time zone; the country isn't part of it.
Every choice is one aggregate over whole rows, so copies meet before the shuffle
and no value is mixed from several rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import cast_timestamp
from skyledger.operators.series import epoch_ntz, next_in_group, ntz_seconds
from skyledger.plans.star import STAGING_COLUMNS
from skyledger.plans.weather import RAW_HOURLY_COLUMNS

PLACE = ["name", "lat", "lon", "tz_id"]


def canonical_hours(raw: DataFrame) -> DataFrame:
    """The row of each place and hour that was fetched last.

    Of rows fetched at the same time, the first column in which they differ
    decides: the greater value wins and NULL is least.  Rows without an hour are
    left out.
    """
    row = F.struct(*RAW_HOURLY_COLUMNS)
    latest = F.max(F.struct(F.col("localtime_epoch").alias("fetched"), row.alias("row"))).alias("_latest")
    return (raw.where(F.col("time").isNotNull())
            .groupBy(*(F.col(c).alias(f"_{c}") for c in [*PLACE, "time"])).agg(latest).select("_latest.row.*"))


def complete_hours(raw: DataFrame, readings: DataFrame) -> DataFrame:
    """History for every hour it covers, and for the others the hour's last current reading.

    ``source`` tells which one a row comes from.  History that lands later takes
    the reading's place the next time this runs.
    """
    values = [*PLACE, "country", "time_recorded", "source", *STAGING_COLUMNS[5:]]
    history = canonical_hours(raw).select(
        "*", cast_timestamp(F.col("time")).alias("time_recorded"), F.lit("history").alias("source"),
        F.col("localtime_epoch").alias("_id"), F.lit(None).cast("timestamp_ntz").alias("_at"))
    hour = F.timestamp_add("SECOND", F.floor(ntz_seconds(F.col("last_updated")) / 3600) * 3600, epoch_ntz())
    current = readings.withColumnsRenamed({"location_name": "name", "temperature_c": "temp_c"}).withColumn(
        "humidity", F.col("humidity").cast("bigint")).select(
        "*", hour.alias("time_recorded"), F.lit("current").alias("source"),
        F.col("id").alias("_id"), F.col("last_updated").alias("_at"))

    def ranked(rows: DataFrame) -> DataFrame:
        rank = F.struct((F.col("source") == "history").alias("history"), F.col("_at").alias("at"), F.col("_id").alias("id"),
                        F.struct(*values).alias("row"))
        return rows.select(*(F.col(c).alias(f"_{c}") for c in [*PLACE, "time_recorded"]), rank.alias("_rank"))

    both = ranked(history).unionByName(ranked(current.where(F.col("last_updated").isNotNull())))
    return both.groupBy(*(f"_{c}" for c in [*PLACE, "time_recorded"])).agg(F.max("_rank").alias("_best")).select("_best.row.*")


MEASURES = ["temp_c", "humidity", "pressure_mb", "wind_kph"]


def regular_hours(raw: DataFrame, longest_gap: int = 24) -> DataFrame:
    """The hourly series of each place, with the missing hours of short gaps filled in.

    Two successive rows of a place less than ``longest_gap`` hours apart get a row
    at every whole hour between them, marked ``filled``, whose measures lie on the
    straight line between theirs; a measure that either lacks is NULL.  Longer
    gaps stay open.
    """
    known = canonical_hours(raw).select(*PLACE, cast_timestamp(F.col("time")).alias("time_recorded"),
                                        *(F.col(c).cast("double").alias(c) for c in MEASURES))
    followed = next_in_group(known.withColumn("_day", F.to_date("time_recorded")), PLACE, "time_recorded", "_day", MEASURES)
    seconds = ntz_seconds(F.col("next_time_recorded")) - ntz_seconds(F.col("time_recorded"))
    missing = F.when(seconds < longest_gap * 3600, F.ceil(seconds / 3600) - 1).otherwise(0)
    steps = followed.select("*", seconds.alias("_gap"), F.explode(F.sequence(F.lit(0), F.greatest(missing, F.lit(0)).cast("int"))).alias("_step"))

    def between(measure: str) -> Column:
        own, after = F.col(measure), F.col(f"next_{measure}")
        return F.when(F.col("_step") == 0, own).otherwise(own + (after - own) * (F.col("_step") * 3600 / F.col("_gap"))).alias(measure)

    return steps.select(*PLACE, F.timestamp_add("SECOND", F.col("_step") * 3600, F.col("time_recorded")).alias("time_recorded"),
                        (F.col("_step") > 0).alias("filled"), *(between(c) for c in MEASURES))
