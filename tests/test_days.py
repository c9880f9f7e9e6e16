"""Place-days replaced in place, and tables that gain columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.functions.json import json_value, with_parsed
from skyledger.operators import documents, sinks
from skyledger.plans import days, loads, reports
from skyledger.session import ensure_database, fresh_name

from tests.test_hours import raw
from tests.test_readings import body, landed


def new_table(spark, label):
    ensure_database(spark, "raw")
    return f"raw.{fresh_name(label)}"


def hour(day, h, temp, name="a"):
    return {"name": name, "time": day and f"2026-04-{day} {h:02d}:00", "temp_c": temp}


def test_upsert_rewrites_only_the_days_it_touches(spark, monkeypatch):
    name = new_table(spark, "days")
    first = [hour(14, 0, 1.0), hour(15, 0, 2.0), hour(15, 1, 3.0), hour(15, 1, 4.0, "b"), hour(None, 0, 5.0)]
    days.upsert_days(spark, raw(spark, first), name)

    def temperatures():
        return sorted(r.temp_c for r in spark.table(name).collect())

    def files(day):
        return {r.f for r in spark.table(f"{name}_rows").where(F.col(days.DAY) == day).select(F.input_file_name().alias("f")).collect()}

    assert temperatures() == [1.0, 2.0, 3.0, 4.0, 5.0]
    before = files("2026-04-14") | files("none")
    new = raw(spark, [hour(15, 7, 6.0), hour(16, 0, 7.0)])
    expected = sorted(r.temp_c for r in loads.replace_place_days(raw(spark, first), new).collect())
    assert expected == [1.0, 4.0, 5.0, 6.0, 7.0]
    with monkeypatch.context() as patched:
        patched.setattr(days, "list_days", lambda *given: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            days.upsert_days(spark, new, name)
    assert temperatures() == [1.0, 2.0, 3.0, 4.0, 5.0]
    for _ in range(2):
        days.upsert_days(spark, new, name)
        assert temperatures() == expected
    assert files("2026-04-14") | files("none") == before
    days.upsert_days(spark, raw(spark, []), name)
    assert temperatures() == expected


def test_a_new_key_becomes_a_column_of_the_target(spark):
    name = new_table(spark, "generic")
    sinks.append_table(spark, spark.sql("SELECT 1 AS a"), name)
    rows = spark.sql("SELECT 2 AS A, 'x' AS `air quality`")
    sinks.add_columns(spark, name, rows.schema)
    sinks.append_table(spark, rows.toDF("a", "air quality"), name)
    assert sorted((r[0], r[1]) for r in spark.table(name).select("a", "`air quality`").collect()) == [(1, None), (2, "x")]


def test_json_integers_keep_their_digits(spark):
    text = '{"big": 9007199254740993, "large": 10000000000, "half": 65.5, "whole": 65.0, "huge": 1e30, "none": null, "word": "x"}'
    docs = with_parsed(spark.createDataFrame([(text,)], "body string"))

    def read(kind, *keys):
        return tuple(docs.select(*(json_value(F.col("_doc"), kind, k) for k in keys)).first())

    assert read("bigint", "big", "large", "half", "whole", "huge", "none", "word", "absent") == (
        9007199254740993, 10000000000, 66, 65, None, None, None, None)
    assert read("int", "large", "whole") == (None, 65)


def test_local_times_from_epochs(spark):
    docs = landed(spark, (1, 1, 0, body(last_updated="n/a", last_updated_epoch=1744761600)), (2, 1, 0, body(without=["last_updated"])),
                  (3, 1, 0, body(last_updated_epoch=None)), (4, 1, 0, body(without=["last_updated_epoch"])))
    docs = docs.withColumn("body", F.regexp_replace("body", '"tz_id": "x"', '"tz_id": "Asia/Kathmandu"'))
    checked = documents.with_current_checks(docs, False, from_epoch=True)
    found = {r.doc_id: r.last_updated for r in documents.flatten_current(checked, False, ["doc_id"], from_epoch=True).collect()}
    assert found == {1: dt.datetime(2025, 4, 16, 5, 45), 2: dt.datetime(1970, 1, 1, 14, 30), 3: None}


def test_frequent_texts_among_many_rare_ones(spark):
    rare = F.when(F.col("id") % 5 == 0, "Sunny").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("c"), "id"))
    found = reports.approx_top_conditions(spark.range(200_000).select(rare.alias("condition_text")), 3).collect()
    assert found[0].condition_text == "Sunny" and abs(found[0].hours - 40_000) < 2_000
    assert all(abs(r.hours - 1) < 2_000 for r in found[1:])
