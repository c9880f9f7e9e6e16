"""Column functions: keys, local times, JSON paths, URLs."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions import keys, times
from skyledger.functions.json import extract_path, json_has, parse_document
from skyledger.functions.urls import request_url


def test_surrogate_key_prints_doubles_plainly(spark):
    df = spark.createDataFrame(
        [("Nepal", 27.0, 0.0005), (None, 85.3167, None), ("", 100.5, -3.25)],
        "c string, a double, b double")
    out = df.select(keys.surrogate_key(df, "c").alias("k"),
                    keys.plain_number_text(F.col("a")).alias("a"),
                    keys.plain_number_text(F.col("b")).alias("b")).collect()
    assert out[0].k == "7fef6b003c726890ea5ca3708fe8ff56"
    assert out[1].k == "d41d8cd98f00b204e9800998ecf8427e"
    assert out[2].k == out[1].k  # NULL and '' collide by design
    assert [r.a for r in out] == ["27", "85.3167", "100.5"]
    assert [r.b for r in out] == ["0.0005", None, "-3.25"]


def test_parse_local_time_accepts_one_digit_hour(spark):
    df = spark.createDataFrame([("2025-04-16 9:05",), ("2025-04-16 09:05",), ("n/a",), (None,)], "t string")
    got = [r.p for r in df.select(times.parse_local_time(F.col("t")).alias("p")).collect()]
    assert got == [dt.datetime(2025, 4, 16, 9, 5), dt.datetime(2025, 4, 16, 9, 5), None, None]


def test_cast_timestamp_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2025-04-16 00:00",), ("not a time",)], "t string")
    try:
        df.select(times.cast_timestamp(F.col("t"))).collect()
    except Exception as exc:
        assert "not a yyyy-MM-dd H:mm time" in str(exc)
    else:
        raise AssertionError("bad time text must fail the query")


def test_epoch_to_local_time_uses_the_reading_zone(spark):
    df = spark.createDataFrame([(1744761600, "Asia/Kathmandu"), (1744761600, None)], "e long, tz string")
    got = [r.t for r in df.select(times.epoch_to_local_time(F.col("e"), F.col("tz")).alias("t")).collect()]
    assert got == [dt.datetime(2025, 4, 16, 5, 45), None]


def test_missing_key_differs_from_explicit_null(spark):
    df = spark.createDataFrame([('{"a": {"b": null, "c": 65.0}}',), ('{"a": {}}',), ('{"a": ',)], "body string")  # the last body is truncated JSON, made up for the test
    doc = parse_document(F.col("body"))
    present, value = extract_path(doc, "a", "c", dtype="bigint")
    rows = df.select(json_has(doc, "a", "b").alias("hb"), present.alias("pc"), value.alias("vc")).collect()
    assert [(r.hb, r.pc, r.vc) for r in rows] == [(True, True, 65), (False, False, None), (False, False, None)]


def test_request_url_encodes_query_and_keeps_no_key(spark):
    df = spark.createDataFrame([("  belurelost ", True)], "q string, aqi boolean")
    row = df.select(request_url("history.json", F.col("q"), dt=F.lit(dt.date(2026, 5, 1))).alias("h"),
                    request_url("current.json", F.col("q"), aqi=F.col("aqi")).alias("c")).first()
    assert row.h == "history.json?q=++belurelost+&dt=2026-05-01"
    assert row.c == "current.json?q=++belurelost+&aqi=yes"
