"""From requests to stored rows: a client that answers by URL stands for the service."""

import datetime as dt
import json
import sys
from urllib.parse import parse_qs, urlparse

from pyspark import cloudpickle
from pyspark.sql import functions as F

from skyledger.plans import loads
from skyledger.plans.weather import RAW_HOURLY_FIELDS
from skyledger.session import ensure_database, fresh_name, fresh_path
from skyledger.sources import fetch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACES = {"Northby": 50.5, "Southby": -10.25}
HOUR = {name: "x" if kind == "string" else 1.5 if kind == "double" else 1 for name, _, kind in RAW_HOURLY_FIELDS}


class Service:
    """Made-up answers: two hours for each known place and day, an error for any other place."""

    def get(self, url):
        asked = parse_qs(urlparse(url).query)
        place, day = asked["q"][0], asked["dt"][0]
        if place not in PLACES:
            return 400, '{"error": {"code": 1006}}'
        hours = [HOUR | {"time": f"{day} {h:02d}:00", "time_epoch": h, "condition": {"text": "Sunny", "icon": "i", "code": 1}}
                 for h in (0, 1)]
        location = {"name": place, "region": "", "country": "Land", "lat": PLACES[place], "lon": 1.5, "tz_id": "UTC",
                    "localtime_epoch": 1, "localtime": f"{day} 9:05"}
        return 200, json.dumps({"location": location, "forecast": {"forecastday": [{"date": day, "hour": hours}]}})


def test_first_run_fetches_seven_days_and_the_next_one_day(spark):
    locations = spark.createDataFrame([(1, "Northby", True), (2, "Southby", True), (3, "Nowhere", True), (4, "Northby", False)],
                                      "location_id bigint, query string, active boolean")
    ensure_database(spark, "raw")
    table, models = f"raw.{fresh_name('fetched')}", fresh_name("models")
    landing, rejects = fresh_path(spark, "landing"), fresh_path(spark, "rejects")

    def run(day):
        facts = loads.fetch_and_load(spark, locations, Service, day, table, landing, models, rejects)
        days = spark.table(table).groupBy("name", F.substring("time", 1, 10).alias("day")).count().collect()
        return facts.count(), {(r.name, r.day): r["count"] for r in days}

    week = [f"2026-04-{d:02d}" for d in range(9, 16)]
    assert run(dt.date(2026, 4, 16)) == (28, {(p, d): 2 for p in PLACES for d in week})
    assert run(dt.date(2026, 4, 16)) == (32, {(p, d): 2 for p in PLACES for d in [*week, "2026-04-16"]})
    rejected = spark.read.parquet(rejects)
    assert {r.reason for r in rejected.select("reason").collect()} == {"status"} and rejected.count() == 8


def test_clients_grow_with_the_requests(spark):
    def clients(n):
        rows = spark.range(n).select(F.lit("history.json?q=Northby&dt=2026-04-16").alias("url"))
        return fetch.fetch(rows, Service).select(F.spark_partition_id()).distinct().count()

    assert clients(10) == 1 and clients(5 * fetch.REQUESTS_PER_CLIENT) == 6
