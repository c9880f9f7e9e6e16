"""Star-schema queries over the raw hourly table ``weather_daily``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import keys, times
from skyledger.operators import dimensional
from skyledger.plans import star
from skyledger.sources.tables import read_table

STAGING_ORDER = ["time_recorded", "name", "lat", "lon", "tz_id", "country", "temp_c",
                 "humidity", "pressure_mb", "wind_kph", "condition_text"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_daily")


def _stg(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.stg_weather_data(_raw(spark, data_dir))


def stg_weather_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows of the raw hourly table."""
    return _stg(spark, data_dir)


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's hour text and its zoneless timestamp; bad text fails."""
    return _raw(spark, data_dir).select(
        "time", times.cast_timestamp(F.col("time")).alias("time_recorded"))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct countries of staging, NULL once."""
    return dimensional.distinct_members(_stg(spark, data_dir), ["country"])


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct places of staging; NULLs count as values."""
    return dimensional.distinct_members(
        _stg(spark, data_dir), [F.col("name").alias("district"), "lat", "lon", "tz_id", "country"])


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place key over distinct (name, lat, lon, tz_id)."""
    places = dimensional.distinct_members(_raw(spark, data_dir), ["name", "lat", "lon", "tz_id"])
    return places.withColumn("place_key", keys.surrogate_key(places, "name", "lat", "lon", "tz_id"))


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dimension."""
    return star.dim_country(_stg(spark, data_dir))


def join_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct places with their country key."""
    stg = _stg(spark, data_dir)
    return star.join_country(stg, star.dim_country(stg))


def dim_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """District dimension."""
    stg = _stg(spark, data_dir)
    return star.dim_district(stg, star.dim_country(stg))


def join_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with the keys of every matching district."""
    stg = _stg(spark, data_dir)
    return star.join_district(stg, star.dim_district(stg, star.dim_country(stg)))


def fact_weather_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table numbered by time."""
    return star.star(_raw(spark, data_dir))["fact_weather_data"]


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging row numbered 1..N by one global order."""
    stg = _stg(spark, data_dir)
    order = [F.col(c).asc_nulls_last() for c in STAGING_ORDER]
    numbered = dimensional.global_row_number(stg, order, name="rn")
    return numbered.select("rn", *stg.columns)
