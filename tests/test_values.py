"""Values of the smaller building blocks, on hand-built rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from skyledger.operators import documents, sinks
from skyledger.operators.dimensional import assign_serial_ids
from skyledger.plans.weather import LOCATION_FIELDS
from skyledger.session import ensure_database, fresh_name, fresh_path
from skyledger.sources.fetch import fetch_current
from skyledger.sources.tables import scan_table

from tests.test_readings import body, landed


class Echo:
    """Answers every request with its own address."""

    def get(self, url):
        return (200 if "aqi=yes" in url else 401), url


def test_one_request_per_active_location_with_a_query(spark):
    places = spark.createDataFrame([(1, "São Paulo", True, True), (2, "1.5,2", False, True), (3, "x", True, False), (4, None, True, True)],
                                   "location_id int, query string, aqi boolean, active boolean")
    found = {r.location_id: (r.status, r.body) for r in fetch_current(places, Echo).collect()}
    assert found == {1: (200, "current.json?q=S%C3%A3o+Paulo&aqi=yes"), 2: (401, "current.json?q=1.5%2C2&aqi=no")}


def test_parent_fields_replace_columns_of_the_same_name(spark):
    day = {"hour": [{"name": "hour's own", "temp_c": 1.5}, {"temp_c": 2}]}
    text = json.dumps({"location": {"name": "Place", "lat": 3}, "forecast": {"forecastday": [day]}})
    records = documents.with_records(landed(spark, (1, 1, 0, text)), ("forecast", "forecastday", 0, "hour"), ["doc_id"])
    found = documents.attach_parent_fields(documents.normalize_records(records, ["doc_id"]), LOCATION_FIELDS)
    assert sorted((r.doc_id, r.temp_c, r.name, r.lat, r.country) for r in found.collect()) == [
        (1, 1.5, "Place", 3.0, None), (1, 2.0, "Place", 3.0, None)]


def test_new_ids_follow_the_largest_stored_one(spark):
    stored = spark.createDataFrame([(3,), (40,), (7,)], "id bigint")
    batch = spark.createDataFrame([(2, "b"), (1, "z"), (None, "c"), (2, "a")], "at int, name string").repartition(3)
    order = [F.col("at").asc_nulls_last(), F.col("name")]
    for before, first in ((stored, 41), (None, 1), (stored.limit(0), 1)):
        found = sorted((r.id, r.name) for r in assign_serial_ids(batch, before, order).collect())
        assert found == list(zip(range(first, first + 4), "zabc"))


def test_a_view_shows_later_rows_and_a_scan_changes_none(spark):
    ensure_database(spark, "raw")
    table, view = f"raw.{fresh_name('source')}", f"raw.{fresh_name('shown')}"
    rows = spark.createDataFrame([(1, "a ", dt.datetime(2026, 3, 29, 2, 30)), (1, "a ", None)], "x int, y string, at timestamp_ntz")
    sinks.append_table(spark, rows, table)
    sinks.materialize_view(spark, view, sql=f"SELECT x + 1 AS next, y FROM {table}")
    sinks.append_table(spark, spark.createDataFrame([(5, None)], "x int, y string"), table)
    assert sorted((r.next, r.y) for r in spark.table(view).collect() if r.y) == [(2, "a "), (2, "a ")] and spark.table(view).count() == 3
    path = fresh_path(spark, "copy")
    rows.write.parquet(path)
    assert scan_table(spark, path).exceptAll(rows).isEmpty() and scan_table(spark, path).count() == 2
    assert scan_table(spark, table).schema["at"].dataType == rows.schema["at"].dataType


def test_readings_keep_their_local_time_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        checked = documents.with_current_checks(landed(spark, (1, 1, 0, body(9))))
        row = documents.flatten_current(checked, True, ["doc_id"]).select(F.col("last_updated").cast("string").alias("at")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["at"] == "2026-04-16 09:00:00"
