"""Loading landed day-of-history documents into the raw hourly table.

A load turns a request table (active locations x dates) into raw rows:
for each request the latest-fetched accepted document answers it, and its
first forecast day is exploded to one row per hour.  The branch between a
seven-day backfill and a one-day increment is decided by probing the catalog
for the target.  Every load appends in one write job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.json import json_has, json_path, with_parsed
from skyledger.operators import documents as docs_ops
from skyledger.operators.sinks import add_columns, append_table, materialize_table, quarantine, replace_table, replace_tables, table_exists
from skyledger.plans import star
from skyledger.plans.weather import GENERIC_HOURLY_COLUMNS, GENERIC_HOURLY_FIELDS, LOCATION_FIELDS, RAW_HOURLY_COLUMNS
from skyledger.session import ensure_database, fresh_name
from skyledger.sources import csv as csv_source
from skyledger.sources.fetch import fetch_history

REQUEST = ["location_id", "request_date"]
_HOURS_PATH = ("forecast", "forecastday", 0, "hour")


def default_as_of(history_docs: DataFrame) -> dt.date:
    """The latest requested day among the landed documents."""
    return history_docs.agg(F.max("request_date")).first()[0]


def requests(locations: DataFrame, as_of: dt.date, first: int, last: int) -> DataFrame:
    """Active locations x dates ``as_of - first`` .. ``as_of - last``."""
    d = F.lit(as_of).cast("date")
    dates = F.sequence(F.date_sub(d, first), F.date_sub(d, last))
    return (locations.where(F.col("active"))
            .select("location_id", F.explode(dates).alias("request_date")))


def backfill_requests(locations: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """The ``days`` days before ``as_of``, excluding ``as_of`` itself."""
    return requests(locations, as_of, days, 1)


def daily_requests(locations: DataFrame, as_of: dt.date) -> DataFrame:
    """Day ``as_of`` only."""
    return requests(locations, as_of, 0, 0)


def requested(history_docs: DataFrame, wanted: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """The documents that answer ``wanted``, all within ``days`` of ``as_of``, before any is parsed."""
    near = F.col("request_date").between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of))
    return history_docs.where(near).join(wanted.distinct(), REQUEST, "left_semi")


def latest_accepted(checked: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Per (location_id, request_date), the accepted document fetched last
    (ties: larger doc_id), restricted to ``wanted`` requests when given."""
    docs = checked.where(F.col("accepted") & F.col("location_id").isNotNull())
    if wanted is not None:
        docs = docs.join(wanted, REQUEST, "left_semi")
    w = Window.partitionBy(*REQUEST).orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc())
    return docs.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_history_per_day(checked: DataFrame) -> DataFrame:
    """One row per (location_id, request_date): latest accepted doc and fetch count."""
    docs = checked.where(F.col("accepted") & F.col("location_id").isNotNull())
    return (docs.groupBy(*REQUEST)
            .agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id"),
                 F.max("fetched_at").alias("fetched_at"),
                 F.count(F.lit(1)).alias("fetch_count")))


def missing_days(checked: DataFrame, wanted: DataFrame) -> DataFrame:
    """Requests with no accepted document."""
    have = checked.where(F.col("accepted")).select(*REQUEST)
    return wanted.join(have, REQUEST, "left_anti").distinct()


def load_rows(checked: DataFrame, wanted: DataFrame) -> DataFrame:
    """Raw hourly rows answering ``wanted``, with location_id and request_date."""
    return docs_ops.explode_history(latest_accepted(checked, wanted), keep=REQUEST)


def choose_requests(spark: SparkSession, locations: DataFrame, as_of: dt.date,
                    target: str) -> tuple[str, DataFrame]:
    """('backfill', D-7..D-1) when ``target`` is absent, else ('daily', D)."""
    if table_exists(spark, target):
        return "daily", daily_requests(locations, as_of)
    return "backfill", backfill_requests(locations, as_of)


def history_daily_load(spark: SparkSession, locations: DataFrame, history_docs: DataFrame,
                       as_of: dt.date, target: str) -> tuple[str, DataFrame]:
    """Probe, choose, explode with the explicit 41-column loader and append.

    Returns the branch and the appended rows (with location_id and
    request_date).  All days of a run are appended by one write.
    """
    branch, wanted = choose_requests(spark, locations, as_of, target)
    rows = load_rows(docs_ops.with_history_checks(requested(history_docs, wanted, as_of)), wanted)
    append_table(spark, rows.select(*RAW_HOURLY_COLUMNS), target)
    return branch, rows


# ------------------------------------------------------- generic loader ---

def with_generic_checks(history_docs: DataFrame) -> DataFrame:
    """Lenient acceptance: status 200, valid JSON, a location, a non-empty forecastday."""
    doc = F.col("_doc")
    days = F.try_variant_get(doc, json_path("forecast", "forecastday"), "array<variant>")
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
              .when(doc.isNull(), F.lit("malformed_json"))
              .when(~json_has(doc, "location"), F.lit("missing_location"))
              .when(F.coalesce(F.size(days), F.lit(-1)) <= 0, F.lit("no_forecastday")))
    return (with_parsed(history_docs, "body", "_doc")
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()))


def generic_rows(checked: DataFrame, wanted: DataFrame, sep: str = "_") -> DataFrame:
    """Schema-agnostic hourly rows of the chosen documents, location fields attached."""
    picked = latest_accepted(checked, wanted)
    hours = F.try_variant_get(F.col("_doc"), json_path(*_HOURS_PATH), "array<variant>")
    records = picked.select(*REQUEST, "_doc", F.explode(hours).alias("_rec"))
    flat = docs_ops.normalize_records(records, REQUEST, sep=sep)
    found = docs_ops.attach_parent_fields(flat, LOCATION_FIELDS)
    # known columns keep their types on every run, whatever values this one has
    known = [(F.col(name) if name in found.columns else F.lit(None)).cast(kind).alias(name)
             for name, _, kind in GENERIC_HOURLY_FIELDS]
    return found.select(*REQUEST, *known, *(c for c in found.columns if c not in {*GENERIC_HOURLY_COLUMNS, *REQUEST}))


def history_generic_load(spark: SparkSession, locations: DataFrame, history_docs: DataFrame,
                         as_of: dt.date, target: str) -> tuple[str, DataFrame]:
    """Probe, choose, flatten every hourly key by path and append by name; keys new to the target become its columns."""
    branch, wanted = choose_requests(spark, locations, as_of, target)
    rows = generic_rows(with_generic_checks(requested(history_docs, wanted, as_of)), wanted)
    if table_exists(spark, target):
        add_columns(spark, target, rows.drop(*REQUEST).schema)
    append_table(spark, rows.drop(*REQUEST), target)
    return branch, rows


# ----------------------------------------------------------- star build ---

STAGING_SQL = """
SELECT name, lat, lon, tz_id, country, temp_c, humidity, pressure_mb, wind_kph,
       condition_text,
       CASE WHEN time IS NOT NULL
                 AND try_to_timestamp(time, 'yyyy-MM-dd H:mm') IS NULL
            THEN raise_error(concat('time is not a yyyy-MM-dd H:mm time: ', time))
            ELSE to_timestamp_ntz(time, 'yyyy-MM-dd H:mm') END AS time_recorded
FROM {raw}
"""


def build_star(spark: SparkSession, raw_table: str, database: str = "transformed") -> DataFrame:
    """Publish the staging view and rebuild the three tables, in dependency order.

    Each table is replaced whole (built under a temporary name, then swapped),
    and each later model reads the stored table of the one before it.
    """
    ensure_database(spark, database)
    view = f"{database}.stg_weather_data"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {STAGING_SQL.format(raw=raw_table)}")
    stg = spark.table(view)
    materialize_table(spark, star.dim_country(stg), f"{database}.dim_country")
    countries = spark.table(f"{database}.dim_country")
    materialize_table(spark, star.dim_district(stg, countries), f"{database}.dim_district")
    districts = spark.table(f"{database}.dim_district")
    materialize_table(spark, star.fact_weather_data(stg, districts),
                      f"{database}.fact_weather_data")
    return spark.table(f"{database}.fact_weather_data")


def build_current_star(spark: SparkSession, raw: DataFrame, readings: DataFrame, database: str = "transformed") -> DataFrame:
    """Rebuild the fact table of current readings and the dimensions that it shares with the hourly star.

    The dimensions hold the places of both feeds under the keys they have in
    either, so hourly facts keep theirs.  All three tables are replaced together
    once all are complete.
    """
    ensure_database(spark, database)
    countries, districts, facts = (f"{database}.{name}" for name in ("dim_country", "dim_district", "fact_current_readings"))
    places = star.all_places(raw, readings)
    replace_tables(spark, {
        countries: lambda made: star.dim_country(places),
        districts: lambda made: star.dim_district(places, made[countries]),
        facts: lambda made: star.fact_current_readings(readings, made[districts]),
    })
    return spark.table(facts)


def elt_weather(spark: SparkSession, locations: DataFrame, history_docs: DataFrame,
                as_of: dt.date, raw_table: str, database: str = "transformed",
                quarantine_path: str | None = None) -> DataFrame:
    """Daily job: load (backfill or day D) into the raw table, then rebuild the star.

    The load commits before the rebuild starts, so the star always sees it.
    Rejected documents go to ``quarantine_path`` with their reason.
    """
    _, wanted = choose_requests(spark, locations, as_of, raw_table)
    checked = docs_ops.with_history_checks(requested(history_docs, wanted, as_of))
    if quarantine_path:
        quarantine(docs_ops.rejected(checked, REQUEST), quarantine_path)
    rows = load_rows(checked, wanted)
    append_table(spark, rows.select(*RAW_HOURLY_COLUMNS), raw_table)
    return build_star(spark, raw_table, database)


def land_history(spark: SparkSession, wanted: DataFrame, locations: DataFrame,
                 transport: Callable[[], object], landing: str) -> DataFrame:
    """Request the ``wanted`` days and store the answers, whatever their status.

    Each run writes a folder of its own under ``landing``.  Returns the stored
    documents, so that later steps never call the service again.
    """
    folder = f"{landing.rstrip('/')}/{fresh_name('run')}"
    answers = fetch_history(wanted, locations, transport)
    (answers.select(F.monotonically_increasing_id().alias("doc_id"), *REQUEST, "fetched_at", "status", "body")
     .write.parquet(folder))
    return spark.read.parquet(folder)


def fetch_and_load(spark: SparkSession, locations: DataFrame, transport: Callable[[], object], as_of: dt.date,
                   raw_table: str, landing: str, database: str = "transformed",
                   quarantine_path: str | None = None) -> DataFrame:
    """The daily job from the service to the star: request the days that are due, land the answers and load them.

    A first run requests the seven days before ``as_of``, later ones ``as_of``
    itself.  Answers that are no weather documents stay in the landing folder
    and go to ``quarantine_path`` with their reason.
    """
    _, wanted = choose_requests(spark, locations, as_of, raw_table)
    landed = land_history(spark, wanted, locations, transport, landing)
    return elt_weather(spark, locations, landed, as_of, raw_table, database, quarantine_path)


# --------------------------------------------------------------- upsert ---

PLACE_DAY = ["name", "lat", "lon", "tz_id", "country", "_date"]


def replace_place_days(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Target rows of place-days absent from ``new_rows``, plus all new rows.

    Place-day = (name, lat, lon, tz_id, country, date part of time), NULLs
    equal; a NULL time is its own place-day.  Applying it twice with the same
    new rows gives the same table.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_date", F.substring("time", 1, 10))

    old, new = keyed(target).alias("o"), keyed(new_rows.select(*target.columns))
    days = new.select(*PLACE_DAY).distinct().alias("n")
    cond = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in PLACE_DAY]
    kept = old.join(days, cond, "left_anti").select(*[F.col(f"o.{c}") for c in target.columns])
    return kept.unionByName(new.drop("_date"))


# ------------------------------------------------------------ csv files ---

def csv_folder_load(spark: SparkSession, path: str, target: str, quarantine_path: str,
                    types: dict[str, str] | None = None) -> str | None:
    """Replace ``target`` with the rows of every CSV file under ``path``; returns what ``replace_table`` does.

    Lines with more fields than their file's header go to ``quarantine_path``
    with their file's name and their text.
    """
    lines = csv_source.file_lines(spark, path)
    quarantine(csv_source.overlong_lines(lines).withColumn("reason", F.lit("too_many_fields")), quarantine_path)
    return replace_table(spark, csv_source.typed_rows(lines, types), target)
