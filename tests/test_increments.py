"""A star that grows load by load equals one built at once, and a failed load leaves it alone."""

import pytest
from pyspark.sql import functions as F

from skyledger.plans import increments, star
from skyledger.plans.weather import RAW_HOURLY_FIELDS
from skyledger.session import fresh_name

FACTS = ["district_id", "temp_c", "humidity", "pressure_mb", "wind_kph", "condition_text", "time_recorded"]
FIRST = [("Border", 1.5, "UTC", "A", 3, 1.0), ("Border", 1.5, "UTC", "A", 1, 2.0), ("Border", 1.5, "UTC", "A", 1, 2.0),
         ("Nowhere", 2.5, "UTC", None, 0, 3.0), ("NoZone", 3.5, None, "A", 0, 4.0)]
SECOND = [("Border", 1.5, "UTC", "B", 2, 5.0),  # a further country for three stored hours
          ("Border", 1.5, "UTC", "A", 1, 2.0),  # loaded once more
          ("Nowhere", 2.5, "UTC", "C", 5, 6.0),  # gives a country to an hour that had none
          ("New", -0.5, "UTC", None, 9, 7.0)]


def hours(spark, rows):
    found = spark.createDataFrame([(n, lat, z, c, f"2026-04-16 {h:02d}:00", t) for n, lat, z, c, h, t in rows],
                                  "name string, lat double, tz_id string, country string, time string, temp_c double")
    other = {name: F.lit(1.0 if name == "lon" else None).cast(kind) for name, _, kind in RAW_HOURLY_FIELDS if name not in found.columns}
    return found.withColumns(other).select(*(name for name, _, _ in RAW_HOURLY_FIELDS))


def state(spark, database):
    return {name: sorted(map(str, spark.table(f"{database}.{name}").collect())) for name in increments.MODELS}


def assert_equals_rebuild(spark, database):
    models = star.star(spark.table(f"{database}.weather_daily"))
    for name, columns in (("dim_country", "*"), ("dim_district", "*"), ("fact_weather_data", FACTS)):
        found, expected = (df.select(*columns).collect() for df in (spark.table(f"{database}.{name}"), models[name]))
        assert sorted(map(str, found)) == sorted(map(str, expected))


def ids(spark, database):
    return {r.id: tuple(r)[1:] for r in spark.table(f"{database}.fact_weather_data").collect()}


def test_two_loads_equal_one_rebuild(spark):
    database = fresh_name("star")
    assert increments.add_hours(spark, hours(spark, FIRST), database, "monday")
    assert_equals_rebuild(spark, database)
    first = ids(spark, database)
    assert sorted(first) == [1, 2, 3] and [first[i][-1].hour for i in (1, 2, 3)] == [1, 1, 3]
    assert increments.add_hours(spark, hours(spark, SECOND), database)
    assert_equals_rebuild(spark, database)
    second = ids(spark, database)
    assert {i: second[i] for i in first} == first and sorted(second) == list(range(1, len(second) + 1))
    # new rows under A and B twice each, three stored hours under B, and Nowhere's two hours under C
    assert len(second) == 3 + 2 * 2 + 3 + 2
    times = [second[i][-1] for i in range(4, len(second) + 1)]
    assert times == sorted(times)
    before = state(spark, database)
    assert not increments.add_hours(spark, hours(spark, FIRST), database, "monday")  # loaded already
    assert not increments.add_hours(spark, hours(spark, []), database)
    assert state(spark, database) == before


@pytest.mark.parametrize("step", ["reading", "listing"])
def test_a_failed_load_changes_nothing(spark, monkeypatch, step):
    database = fresh_name("star")
    increments.add_hours(spark, hours(spark, FIRST), database)
    before = state(spark, database)
    rows = hours(spark, SECOND)
    with monkeypatch.context() as patched:
        if step == "listing":
            patched.setattr(increments, "list_load", lambda *given: 1 / 0)
        bad = rows.withColumn("time", F.lit("soon")) if step == "reading" else rows
        with pytest.raises(Exception):
            increments.add_hours(spark, bad, database, "tuesday")
    assert state(spark, database) == before
    assert increments.add_hours(spark, rows, database, "tuesday")
    assert_equals_rebuild(spark, database)
    assert sorted(ids(spark, database)) == list(range(1, 13))
