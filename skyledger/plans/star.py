"""The weather star schema: staging view, country and district dimensions, facts.

Keys are deterministic MD5 surrogate keys, so rebuilding from the same raw
rows gives the same dimension keys on any cluster; fact ids number facts
1..N by time with a total tie order, computed without a single-partition
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import surrogate_key
from skyledger.functions.times import cast_timestamp
from skyledger.operators.dimensional import distinct_members, global_row_number, lookup_key

STAGING_COLUMNS = ["name", "lat", "lon", "tz_id", "country", "temp_c", "humidity",
                   "pressure_mb", "wind_kph", "condition_text"]

FACT_ORDER = ["time_recorded", "district_id", "temp_c", "humidity", "pressure_mb",
              "wind_kph", "condition_text"]


def stg_weather_data(raw: DataFrame) -> DataFrame:
    """Eleven columns of the raw hourly table; ``time`` read as timestamp_ntz.

    No filter, no dedup and no cleaning: text is copied unchanged.  Time text
    that does not parse fails the query.
    """
    return raw.select(*STAGING_COLUMNS,
                      cast_timestamp(F.col("time")).alias("time_recorded"))


def dim_country(stg: DataFrame) -> DataFrame:
    """One row per distinct country (NULL included) with ``country_id``."""
    countries = distinct_members(stg, ["country"])
    return countries.select(surrogate_key(countries, "country").alias("country_id"), "country")


def join_country(stg: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct places joined to their country key; NULL countries drop out."""
    places = distinct_members(stg, [F.col("name").alias("district"), "lat", "lon",
                                    "tz_id", "country"])
    return lookup_key(places, countries, [("country", "country")], "country_id")


def dim_district(stg: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per distinct place with a country, keyed by all its columns."""
    places = join_country(stg, countries)
    return places.select(
        surrogate_key(places, "district", "lat", "lon", "tz_id", "country_id").alias("district_id"),
        "district", "lat", "lon", "tz_id", "country_id",
    )


def join_district(stg: DataFrame, districts: DataFrame) -> DataFrame:
    """Observations joined to districts on name, lat, lon, tz_id (not country)."""
    return lookup_key(stg, districts, [("name", "district"), ("lat", "lat"), ("lon", "lon"),
                                       ("tz_id", "tz_id")], "district_id")


def facts_without_ids(stg: DataFrame, districts: DataFrame) -> DataFrame:
    """Facts: each staging row per matching district, for reports that need no fact ids."""
    return join_district(stg, districts).select(
        "district_id", "temp_c", "humidity", "pressure_mb", "wind_kph",
        "condition_text", "time_recorded")


def fact_weather_data(stg: DataFrame, districts: DataFrame) -> DataFrame:
    """Facts numbered by time."""
    facts = facts_without_ids(stg, districts)
    order = [F.col(c).asc_nulls_last() for c in FACT_ORDER]
    numbered = global_row_number(facts, order, name="id")
    return numbered.select("id", "district_id", "temp_c", "humidity", "pressure_mb",
                           "wind_kph", "condition_text", "time_recorded")


def star(raw: DataFrame, numbered: bool = True) -> dict[str, DataFrame]:
    """All four models over one raw hourly table.

    Numbering the facts sorts and stores them; reports leave it out.
    """
    stg = stg_weather_data(raw)
    countries = dim_country(stg)
    districts = dim_district(stg, countries)
    return {
        "stg_weather_data": stg,
        "dim_country": countries,
        "dim_district": districts,
        "fact_weather_data": (fact_weather_data if numbered else facts_without_ids)(stg, districts),
    }


PLACE_COLUMNS = ["name", "lat", "lon", "tz_id", "country"]
READING_MEASURES = ["temperature_c", "humidity", "pressure_mb", "wind_kph", "condition_text", "last_updated",
                    "co", "no2", "o3", "so2", "pm2_5", "pm10", "us_epa_index", "gb_defra_index"]


def all_places(raw: DataFrame, readings: DataFrame) -> DataFrame:
    """The distinct places of hourly history and current readings together, as staging rows for the dimensions."""
    reported = readings.withColumnRenamed("location_name", "name")
    return distinct_members(raw, PLACE_COLUMNS).unionByName(distinct_members(reported, PLACE_COLUMNS)).distinct()


def fact_current_readings(readings: DataFrame, districts: DataFrame) -> DataFrame:
    """Each current reading per matching district, with its own id and measures, air quality included."""
    on = [("location_name", "district"), ("lat", "lat"), ("lon", "lon"), ("tz_id", "tz_id")]
    return lookup_key(readings, districts, on, "district_id").select("id", "district_id", *READING_MEASURES)
