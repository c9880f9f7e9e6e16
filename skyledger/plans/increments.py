"""A weather star that grows load by load instead of being rebuilt.

Each load adds its hourly rows, the countries and districts not seen before and
the new facts, each as a partition of its own.  Readers use the views
``weather_daily``, ``dim_country``, ``dim_district`` and ``fact_weather_data`` of
the database.  These show only loads listed in its table ``loads``, and a load is
listed last: one that fails at any step leaves all four as they were.  One
writer at a time may add loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.dimensional import global_row_number
from skyledger.operators.series import join_null_safe
from skyledger.operators.sinks import conform
from skyledger.plans import star
from skyledger.plans.weather import RAW_HOURLY_FIELDS
from skyledger.session import ensure_database, fresh_name

LOAD = "_load"
MODELS = {
    "weather_daily": ", ".join(f"`{name}` {kind}" for name, _, kind in RAW_HOURLY_FIELDS),
    "dim_country": "country_id string, country string",
    "dim_district": "district_id string, district string, lat double, lon double, tz_id string, country_id string",
    "fact_weather_data": "id bigint, district_id string, temp_c double, humidity bigint, pressure_mb double, "
                         "wind_kph double, condition_text string, time_recorded timestamp_ntz",
}


def open_star(spark: SparkSession, database: str) -> None:
    """Create the star's tables and views in ``database`` where they are absent."""
    ensure_database(spark, database)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.loads (label string, {LOAD} string, last_id bigint) USING parquet")
    for name, columns in MODELS.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name}_rows ({columns}, {LOAD} string) "
                  f"USING parquet PARTITIONED BY ({LOAD})")
        if not spark.catalog.tableExists(f"{database}.{name}"):
            shown = ", ".join(f"`{c}`" for c in spark.table(f"{database}.{name}_rows").columns if c != LOAD)
            spark.sql(f"CREATE VIEW {database}.{name} AS SELECT {shown} FROM {database}.{name}_rows "
                      f"WHERE {LOAD} IN (SELECT {LOAD} FROM {database}.loads)")


def _store(rows: DataFrame, table: str, load: str) -> DataFrame:
    """Write the rows as the load's partition and return what is stored."""
    spark = rows.sparkSession
    conform(rows.withColumn(LOAD, F.lit(load)), spark.table(table).schema).write.mode("append").insertInto(table)
    return spark.table(table).where(F.col(LOAD) == load).drop(LOAD)


def _fact_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in star.FACT_ORDER]


def add_hours(spark: SparkSession, rows: DataFrame, database: str, label: str | None = None) -> bool:
    """Add raw hourly rows to the star in ``database``; return whether it changed.

    Apart from the ids, the star then equals one built from all rows at once.
    Stored facts keep their ids and new ones follow them, by time.  Rows stored
    earlier gain facts when a new row reports their place under a further
    country; only then are they read again.  Repeated rows count as often as
    they occur.  Without rows, or with a ``label`` that an earlier load bears,
    nothing changes.
    """
    open_star(spark, database)
    loads = spark.table(f"{database}.loads")
    if label is not None and not loads.where(F.col("label") == label).isEmpty():
        return False
    load = fresh_name("load")
    earlier = {name: spark.table(f"{database}.{name}") for name in MODELS}

    def store(name: str, found: DataFrame) -> DataFrame:
        return _store(found, f"{database}.{name}_rows", load)

    hours = store("weather_daily", rows)
    if hours.isEmpty():
        return False
    stg = star.stg_weather_data(hours)
    countries = store("dim_country", join_null_safe(
        star.dim_country(stg), earlier["dim_country"], ["country"], "left_anti"))
    every_country = earlier["dim_country"].unionByName(countries)
    places = ["district", "lat", "lon", "tz_id", "country_id"]
    districts = store("dim_district", join_null_safe(
        star.dim_district(stg, every_country), earlier["dim_district"], places, "left_anti"))
    facts = star.facts_without_ids(stg, earlier["dim_district"].unionByName(districts))
    if not districts.isEmpty():
        stored = star.stg_weather_data(earlier["weather_daily"])
        facts = facts.unionByName(star.facts_without_ids(stored, districts))
    last = loads.agg(F.max("last_id")).first()[0] or 0
    added = store("fact_weather_data", global_row_number(facts, _fact_order(), name="id", offset=last))
    list_load(spark, database, label, load, added.agg(F.max("id")).first()[0] or last)
    return True


def list_load(spark: SparkSession, database: str, label: str | None, load: str, last_id: int) -> None:
    """Make a load visible, in all views at once."""
    row = spark.createDataFrame([(label, load, last_id)], spark.table(f"{database}.loads").schema)
    row.coalesce(1).write.mode("append").insertInto(f"{database}.loads")
