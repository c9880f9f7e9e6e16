"""The choice of one row per place and hour, on hand-built loads."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from skyledger.plans import hours
from skyledger.plans.weather import RAW_HOURLY_COLUMNS, RAW_HOURLY_FIELDS, WEATHER_DATA_DDL

KINDS = {name: kind for name, _, kind in RAW_HOURLY_FIELDS}


def raw(spark, rows):
    """Raw hourly rows from dicts; columns that are left out are NULL."""
    schema = ", ".join(f"`{c}` {k}" for c, k in KINDS.items())
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_HOURLY_COLUMNS) for r in rows], schema)


def hour(h=0, fetched=1, **values):
    return {"name": "a", "lat": 1.0, "localtime_epoch": fetched, "time": f"2026-04-16 {h:02d}:00"} | values


def least_first(row):
    """Sort key of a row: when it was fetched, then every column in order, NULL least."""
    return [(row.get(c) is not None, row.get(c) or 0) if KINDS[c] != "string" else (row.get(c) is not None, (row.get(c) or "").encode())
            for c in ["localtime_epoch", *RAW_HOURLY_COLUMNS]]


def test_canonical_hours_equal_a_plain_choice(spark):
    chance = random.Random(3)
    rows = [hour(chance.randint(0, 2), chance.choice([None, 1, 2]), country=chance.choice([None, "A", "é", "Z", "𝒵", "￮"]),
                 temp_c=chance.choice([None, -1.0, 2.5]), uv=chance.choice([None, 1.0, 2.0]), tz_id=chance.choice([None, "UTC"]))
            for _ in range(300)]
    best = {}
    for row in rows:
        key = (row["tz_id"], row["time"])
        best[key] = max(best.get(key, row), row, key=least_first)
    expected = sorted(str(tuple(r.get(c) for c in RAW_HOURLY_COLUMNS)) for r in best.values())
    for order in (rows, rows[::-1] * 2):  # loaded again, in another order
        found = hours.canonical_hours(raw(spark, order + [{"name": "a"}]).repartition(5))
        assert sorted(str(tuple(r)) for r in found.collect()) == expected


def test_history_takes_the_place_of_a_reading_whole(spark):
    schema = re.sub(r"varchar\(\d+\)", "string", WEATHER_DATA_DDL)
    names = [part.split()[0] for part in schema.split(", ")]

    def reading(i, h, minute, temp):
        given = {"id": i, "location_name": "a", "lat": 1.0, "temperature_c": temp, "humidity": 50, "condition_text": "Sunny",
                 "last_updated": dt.datetime(2026, 4, 16, h, minute)}
        return tuple(given.get(c) for c in names)

    readings = spark.createDataFrame([reading(1, 9, 45, 1.0), reading(2, 9, 15, 2.0), reading(3, 10, 0, 3.0), reading(4, 10, 0, 4.0)],
                                     schema)

    def series(*history):
        found = hours.complete_hours(raw(spark, history), readings)
        return sorted((r.time_recorded.hour, r.source, r.temp_c, r.humidity) for r in found.collect())

    assert series() == [(9, "current", 1.0, 50), (10, "current", 4.0, 50)]
    assert series(hour(9), hour(8, temp_c=7.0)) == [(8, "history", 7.0, None), (9, "history", None, None), (10, "current", 4.0, 50)]
    assert series(hour(9, lat=None))[:2] == [(9, "current", 1.0, 50), (9, "history", None, None)]  # another place
    assert hours.complete_hours(raw(spark, []), readings.where(F.lit(False))).count() == 0
