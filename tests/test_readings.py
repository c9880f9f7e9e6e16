"""Current readings flattened, streamed and upserted, against rows worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.operators import documents, sinks
from skyledger.plans import loads
from skyledger.plans.weather import AIR_QUALITY_FIELDS, CURRENT_FIELDS, CURRENT_LOCATION_FIELDS, RAW_HOURLY_FIELDS
from skyledger.session import ensure_database, fresh_name, fresh_path
from skyledger.streaming import current

SAMPLES = {"string": "x", "double": 1.5, "int": 1, "bigint": 1}
LANDED = "doc_id bigint, location_id bigint, fetched_at timestamp, status int, body string"


def body(hour=9, air=True, without=(), **values):
    """A made-up current reading of the given hour; ``without`` names keys of ``current`` to leave out."""
    def fill(fields):
        found = {}
        for _, path, kind in fields:
            inner = found
            for key in path[:-1]:
                inner = inner.setdefault(key, {})
            inner[path[-1]] = SAMPLES.get(kind, f"2026-04-16 {hour}:00")
        return found

    reading = fill(CURRENT_FIELDS) | {"last_updated": f"2026-04-16 {hour}:00", "last_updated_epoch": hour * 3600} | values
    if air:
        reading["air_quality"] = fill(AIR_QUALITY_FIELDS)
    return json.dumps({"location": fill(CURRENT_LOCATION_FIELDS) | {"localtime": "2026-04-16 9:05"},
                       "current": {k: v for k, v in reading.items() if k not in without}})


def landed(spark, *rows):
    """Documents from (doc_id, location_id, minute fetched, body)."""
    return spark.createDataFrame([(i, place, dt.datetime(2026, 4, 16, 12, m), 200, b) for i, place, m, b in rows], LANDED)


def test_readings_flattened_with_and_without_air_quality(spark):
    half = json.loads(body())
    del half["current"]["air_quality"]["pm10"]
    docs = landed(spark, (1, 1, 0, body(wind_degree=65.0, gust_kph=None, temp_c=-3)), (2, 1, 0, body(air=False)),
                  (3, 1, 0, json.dumps(half)), (4, 1, 0, body(without=["humidity"])), (5, 1, 0, body(last_updated="n/a")),
                  (6, 1, 0, body()[:-9]))
    plain = documents.flatten_current(documents.with_current_checks(docs, False), False, ["doc_id"])
    found = {r.doc_id: r for r in plain.collect()}
    assert set(found) == {1, 2, 3} and len(plain.columns) == 35
    assert (found[1].wind_degree, found[1].gust_kph, found[1].temperature_c, found[1].location_name) == (65, None, -3.0, "x")
    assert found[1].last_updated == dt.datetime(2026, 4, 16, 9) and found[1]["localtime"] == dt.datetime(2026, 4, 16, 9, 5)
    checked = documents.with_current_checks(docs)
    full = {r.doc_id: (r.pm10, r.us_epa_index) for r in documents.flatten_current(checked, True, ["doc_id"]).collect()}
    assert full == {1: (1.5, 1), 2: (None, None)}
    assert {r.doc_id: r.reason for r in documents.rejected(checked).collect()} == {
        3: "missing_key", 4: "missing_key", 5: "bad_time", 6: "malformed_json"}


def test_replacing_place_days_twice_changes_nothing_more(spark):
    blank = [(name, kind) for name, _, kind in RAW_HOURLY_FIELDS]

    def rows(*given):
        table = spark.createDataFrame(given, "name string, country string, time string, temp_c double")
        return table.select(*((F.col(n) if n in table.columns else F.lit(None).cast(k)).alias(n) for n, k in blank))

    stored = rows(("a", None, "2026-04-16 00:00", 1.0), ("a", None, "2026-04-16 01:00", 2.0), ("a", "L", "2026-04-16 00:00", 3.0),
                  ("a", None, "2026-04-17 00:00", 4.0), ("a", None, None, 5.0))
    new = rows(("a", None, "2026-04-16 05:00", 9.0), ("b", None, "2026-04-16 00:00", 8.0))
    once = loads.replace_place_days(stored, new)
    for table in (once, loads.replace_place_days(once, new)):
        assert sorted(r.temp_c for r in table.collect()) == [3.0, 4.0, 5.0, 8.0, 9.0]


@pytest.fixture(scope="module")
def landing(spark):
    """Three files: a reading polled twice, a late older one, and ties for the latest."""
    folder = fresh_path(spark, "landing")
    for rows in ([(1, 7, 5, body(9, temp_c=1)), (2, 7, 9, body(9, temp_c=1)), (3, 8, 1, body(9, temp_c=2))],
                 [(4, 7, 20, body(11, temp_c=3)), (5, 7, 2, body(9, temp_c=1)), (6, 8, 30, body(8, temp_c=4))],
                 [(8, 7, 20, body(11, temp_c=5)), (7, 7, 20, body(11, temp_c=6)), (9, 8, 40, "{}")]):
        landed(spark, *rows).coalesce(1).write.mode("append").parquet(folder)
    return folder


def run_twice(spark, stream, landing):
    """Run a stream file by file, then start it again from its checkpoint."""
    folder = fresh_path(spark, "stream")
    for _ in range(2):
        stream(spark, landing, f"{folder}/table", f"{folder}/checkpoint", max_files=1).awaitTermination()
    return f"{folder}/table"


def test_each_reading_is_stored_from_its_first_fetch(spark, landing):
    table = run_twice(spark, current.stream_dedup_current, landing)
    rows = current.read_latest_emission(spark, table, ["location_id", "last_updated_epoch"]).collect()
    assert sorted((r.location_id, r.last_updated_epoch // 3600, r.doc_id) for r in rows) == [(7, 9, 5), (7, 11, 4), (8, 8, 6), (8, 9, 3)]


def test_a_late_reading_never_replaces_a_newer_one(spark, landing):
    rows = current.read_latest_state(spark, run_twice(spark, current.stream_latest_per_location, landing)).collect()
    assert sorted((r.location_id, r.doc_id, r.temperature_c) for r in rows) == [(7, 8, 5.0), (8, 3, 2.0)]


def test_quarantine_holds_each_rejected_document_once(spark):
    folder = fresh_path(spark, "rejects")
    rows = spark.createDataFrame([(1, "status"), (1, "status"), (2, None)], "doc_id int, reason string")
    for more in (rows, rows, rows.unionByName(spark.createDataFrame([(3, "bad_time")], rows.schema))):
        sinks.quarantine(more, folder)
    assert sorted(r.doc_id for r in spark.read.parquet(folder).collect()) == [1, 2, 3]


def test_a_replaced_table_stays_under_another_name(spark):
    name = f"replaced_{fresh_path(spark, 'x')[-12:]}"
    assert sinks.replace_table(spark, spark.range(3), name) is None
    old = sinks.replace_table(spark, spark.range(5).withColumn("a", F.lit(1)), name)
    assert (spark.table(name).count(), spark.table(old).count()) == (5, 3)


def test_a_stream_stopped_after_storing_a_batch_neither_loses_nor_repeats_rows(spark, landing):
    ensure_database(spark, "raw")
    table, folder = f"raw.{fresh_name('readings')}", fresh_path(spark, "stopped")
    current.create_readings_table(spark, table)

    def start(on_stored=None):
        current.stream_current(spark, landing, table, f"{folder}/checkpoint", f"{folder}/rejects", max_files=1,
                               on_stored=on_stored).awaitTermination()

    def rows():
        return {r.id: (r[current.BATCH], r.temperature_c) for r in spark.table(table).collect()}

    def stop(batch):
        if batch == 1:
            raise RuntimeError("stopped for the test")

    with pytest.raises(StreamingQueryException):
        start(stop)
    before = rows()
    assert len(before) == 6 and {batch for batch, _ in before.values()} == {0, 1}  # batch 1 is stored but not recorded
    start()
    after = rows()
    assert spark.table(table).count() == len(after) == 8
    assert {i: r for i, r in after.items() if r[0] == 0} == {i: r for i, r in before.items() if r[0] == 0}
    assert min(i for i, r in after.items() if r[0] > 0) > max(i for i, r in after.items() if r[0] == 0)
    assert [r.doc_id for r in spark.read.parquet(f"{folder}/rejects").collect()] == [9]


def test_readings_are_worked_out_once(spark):
    ensure_database(spark, "raw")
    table, seen = f"raw.{fresh_name('once')}", spark.sparkContext.accumulator(0)
    current.create_readings_table(spark, table)

    @F.udf("double")
    def temperature(i):
        seen.add(1)
        return float(i)

    rows = spark.range(20).select(F.col("id").alias("localtime_epoch"), temperature("id").alias("temperature_c"))
    current.store_readings(spark, rows, table, "once", 0, [F.col("localtime_epoch")])
    assert {(r.id, r.temperature_c) for r in spark.table(table).collect()} == {(i + 1, float(i)) for i in range(20)}
    assert seen.value == 20
