"""Load, sink and CSV queries.

Jobs that write use fresh table names in database ``raw`` (or the model
database ``transformed``) stored under the session's shared folder, and
return what they wrote.  ``as_of`` defaults to the latest requested day among
the landed history documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.urls import request_url as build_url
from skyledger.jobs.documents import quarantine_rejected
from skyledger.operators import documents as docs_ops
from skyledger.operators.dimensional import assign_serial_ids as number_batch
from skyledger.operators.sinks import materialize_table as store_table
from skyledger.operators.sinks import append_table, quarantine, replace_table
from skyledger.plans import loads, reports, star, versions
from skyledger.plans.weather import GENERIC_HOURLY_COLUMNS, RAW_HOURLY_COLUMNS
from skyledger.session import ensure_database, fresh_name, fresh_path, shared_dir
from skyledger.sources import csv as csv_source
from skyledger.sources.tables import read_table, scan_table as scan

RAW_DATABASE = "raw"
MODEL_DATABASE = "transformed"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "history_docs")


def _as_of(history_docs: DataFrame, as_of: dt.date | None) -> dt.date:
    return as_of or loads.default_as_of(history_docs)


def _fresh_target(spark: SparkSession, label: str) -> str:
    ensure_database(spark, RAW_DATABASE)
    return f"{RAW_DATABASE}.{fresh_name(label)}"


def latest_history_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted history document per location and requested day."""
    _, docs = _inputs(spark, data_dir)
    return loads.latest_history_per_day(docs_ops.with_history_checks(docs))


def missing_backfill_days(spark: SparkSession, data_dir: str,
                          as_of: dt.date | None = None) -> DataFrame:
    """Backfill requests (D-7..D-1) without an accepted document."""
    locations, docs = _inputs(spark, data_dir)
    day = _as_of(docs, as_of)
    wanted = loads.backfill_requests(locations, day)
    return loads.missing_days(docs_ops.with_history_checks(loads.requested(docs, wanted, day)), wanted)


def _load(spark: SparkSession, data_dir: str, as_of: dt.date | None, backfill: bool) -> DataFrame:
    locations, docs = _inputs(spark, data_dir)
    day = _as_of(docs, as_of)
    wanted = loads.backfill_requests(locations, day) if backfill else loads.daily_requests(locations, day)
    checked = docs_ops.with_history_checks(loads.requested(docs, wanted, day))
    quarantine_rejected(spark, checked, "history_docs")
    rows = loads.load_rows(checked, wanted)
    target = _fresh_target(spark, "weather_daily")
    append_table(spark, rows.select(*RAW_HOURLY_COLUMNS), target)
    return rows


def backfill_load(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Seven-day backfill for every active location, appended in one write."""
    return _load(spark, data_dir, as_of, backfill=True)


def daily_load(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Day D for every active location, appended."""
    return _load(spark, data_dir, as_of, backfill=False)


def bootstrap_or_increment(spark: SparkSession, data_dir: str,
                           as_of: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Backfill when the target is absent, else the day's increment; the rows appended."""
    locations, docs = _inputs(spark, data_dir)
    target = target or _fresh_target(spark, "weather_daily")
    branch, rows = loads.history_daily_load(spark, locations, docs, _as_of(docs, as_of), target)
    return rows.select(F.lit(branch).alias("branch"), "location_id", "request_date",
                       "name", "time", "temp_c")


def history_daily_load(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                       target: str | None = None) -> DataFrame:
    """Explicit 41-column history load into a target (first run: backfill)."""
    locations, docs = _inputs(spark, data_dir)
    target = target or _fresh_target(spark, "weather_daily")
    day = _as_of(docs, as_of)
    _, wanted = loads.choose_requests(spark, locations, day, target)
    quarantine_rejected(spark, docs_ops.with_history_checks(loads.requested(docs, wanted, day)), "history_docs")
    _, rows = loads.history_daily_load(spark, locations, docs, day, target)
    return rows.select(*RAW_HOURLY_COLUMNS)


def history_generic_load(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                         target: str | None = None) -> DataFrame:
    """Schema-agnostic history load into a target (first run: backfill); its rows in the columns that every run has."""
    locations, docs = _inputs(spark, data_dir)
    target = target or _fresh_target(spark, "weather_daily_generic")
    day = _as_of(docs, as_of)
    _, wanted = loads.choose_requests(spark, locations, day, target)
    checked = loads.with_generic_checks(loads.requested(docs, wanted, day))
    quarantine_rejected(spark, checked, "history_docs_generic")
    _, rows = loads.history_generic_load(spark, locations, docs, day, target)
    return rows.select(*GENERIC_HOURLY_COLUMNS)


def request_url(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                endpoint_history: str = "history.json",
                endpoint_current: str = "current.json") -> DataFrame:
    """History and current request URLs for each active location with a query."""
    locations, docs = _inputs(spark, data_dir)
    day = F.lit(_as_of(docs, as_of)).cast("date")
    return (locations.where(F.col("active") & F.col("query").isNotNull())
            .select("location_id",
                    build_url(endpoint_history, F.col("query"), dt=day).alias("history_url"),
                    build_url(endpoint_current, F.col("query"), aqi=F.col("aqi")).alias("current_url")))


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging view and star tables from the raw hourly table."""
    ensure_database(spark, RAW_DATABASE)
    raw_view = f"{RAW_DATABASE}.{fresh_name('weather_daily_src')}"
    path = f"{data_dir.rstrip('/')}/weather_daily.parquet"
    spark.sql(f"CREATE TABLE {raw_view} USING parquet LOCATION '{path}'")
    return loads.build_star(spark, raw_view, MODEL_DATABASE)


def current_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of current readings, stored with the dimensions it shares with the hourly star."""
    return loads.build_current_star(spark, read_table(spark, data_dir, "weather_daily"),
                                    read_table(spark, data_dir, "weather_data"), MODEL_DATABASE)


def snapshot_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the place each location reported, with its period of validity."""
    checked = docs_ops.with_current_checks(read_table(spark, data_dir, "current_docs"))
    readings = docs_ops.flatten_current(checked, air_quality=True, keep=["location_id", "fetched_at", "doc_id"])
    table = _fresh_target(spark, "place_versions")
    versions.update_place_versions(spark, readings, table)
    return spark.table(table).drop("first_document", "last_document")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country dimension stored twice into the model database: one copy remains."""
    ensure_database(spark, MODEL_DATABASE)
    name = f"{MODEL_DATABASE}.dim_country"
    for _ in range(2):
        store_table(spark, star.dim_country(star.stg_weather_data(
            read_table(spark, data_dir, "weather_daily"))), name)
    return spark.table(name)


def assign_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted current readings numbered after the largest stored id."""
    checked = docs_ops.with_current_checks(read_table(spark, data_dir, "current_docs"))
    batch = docs_ops.flatten_current(checked, air_quality=True, keep=["doc_id"])
    order = [F.col(c).asc_nulls_last() for c in ["last_updated", "location_name", "doc_id"]]
    return number_batch(batch, read_table(spark, data_dir, "weather_data"), order)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the raw hourly table, unchanged."""
    return scan(spark, f"{data_dir.rstrip('/')}/weather_daily.parquet")


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every CSV export, each split by its header."""
    return csv_source.read_csv_lines(read_table(spark, data_dir, "csv_lines"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV data lines with the wrong field count or an open quote."""
    return csv_source.quarantine_lines(read_table(spark, data_dir, "csv_lines"))


def quarantine_overlong(spark: SparkSession, lines: DataFrame, folder: str | None = None) -> None:
    """Keep lines with more fields than their file's header in the quarantine table of CSV lines."""
    found = csv_source.quarantine_lines(lines).where(F.col("fields") > F.col("expected"))
    quarantine(found.withColumns({"reason": F.lit("too_many_fields"), "source": F.lit("csv_lines")}),
               f"{folder or shared_dir(spark) + '/rejected'}/csv_lines")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected documents and CSV lines per source, reason and day, from the tables that checking all of them fills."""
    folder = fresh_path(spark, "quarantine")
    history, current = (read_table(spark, data_dir, name) for name in ("history_docs", "current_docs"))
    quarantine_rejected(spark, docs_ops.with_history_checks(history), "history_docs", folder)
    quarantine_rejected(spark, docs_ops.with_current_checks(current), "current_docs", folder)
    quarantine_overlong(spark, read_table(spark, data_dir, "csv_lines"), folder)
    return reports.rejects_by_day([spark.read.parquet(f"{folder}/{name}") for name in ("history_docs", "current_docs", "csv_lines")])


def csv_full_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace a table with the CSV exports; over-long lines go to quarantine."""
    lines = read_table(spark, data_dir, "csv_lines")
    target = target or _fresh_target(spark, "weather")
    rows = csv_source.read_csv_lines(lines)
    quarantine_overlong(spark, lines)
    replace_table(spark, rows, target)
    return spark.table(target)
