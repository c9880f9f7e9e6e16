"""Ingestion from an unreliable service: retries, a stop half-way, shared requests and rounds started twice."""

import datetime as dt
import http.client
import urllib.request

import pytest
from pyspark.sql import functions as F

from skyledger.operators import documents
from skyledger.plans import ingest
from skyledger.session import ensure_database, fresh_name, fresh_path
from skyledger.sources import fetch, landing

from tests.test_fetch_load import Service
from tests.test_readings import body

DAYS = [dt.date(2026, 4, d) for d in (14, 15, 16)]


def flaky(failures):
    """Answers of the made-up service, except that the first ``failures`` calls for Southby meet an error."""
    def ask(rows):
        found = fetch.fetch(rows, Service)
        down = (F.col("query") == "Southby") & (F.col("call") <= failures)
        return found.withColumn("status", F.when(down, 503).otherwise(F.col("status")))
    return ask


def requests(spark):
    places = [(1, "Northby"), (2, "Southby"), (3, "Nowhere"), (4, "Northby"), (5, None)]
    days = spark.createDataFrame([(d,) for d in DAYS], "request_date date")
    return spark.createDataFrame(places, "location_id int, query string").crossJoin(days)


def log(spark, folder):
    return sorted((r.query, r.request_date.day, r.call) for r in spark.read.parquet(f"{folder}/answers").collect())


def test_failed_requests_are_repeated_and_then_given_up(spark):
    for failures, hours in ((1, 2), (2, 0)):
        folder, rejects = fresh_path(spark, "landing"), fresh_path(spark, "rejects")
        rows = ingest.ingest_history(spark, requests(spark), flaky(failures), folder, fresh_name("star"), "week", rejects)
        counts = {(r.location_id, r.request_date): r["count"] for r in rows.groupBy("location_id", "request_date").count().collect()}
        expected = {(i, d): 2 for i in (1, 4) for d in DAYS} | ({(2, d): hours for d in DAYS} if hours else {})
        assert counts == expected
        # one call for the place that two locations share, two where the first one failed
        assert log(spark, f"{folder}/week") == sorted([("Northby", d.day, 1) for d in DAYS]
                                                      + [(p, d.day, n) for p in ("Southby", "Nowhere") for d in DAYS for n in (1, 2)])
        rejected = {(r.query, r.day is not None) for r in spark.read.parquet(rejects).collect()}
        assert rejected == {("Nowhere", True)} | ({("Southby", True)} if not hours else set())


def test_a_stopped_round_asks_only_for_what_is_missing(spark):
    folder, database, rejects = fresh_path(spark, "landing"), fresh_name("star"), fresh_path(spark, "rejects")
    calls = []

    def run(stop_at=None):
        def ask(rows):
            calls.append(sorted((r.query, r.request_date) for r in rows.collect()))
            if len(calls) == stop_at:
                raise ConnectionError("stopped for the test")
            return flaky(0)(rows)
        known = requests(spark).where("query <> 'Nowhere'")
        return ingest.ingest_history(spark, known, ask, folder, database, "week", rejects, at_once=2)

    with pytest.raises(ConnectionError):
        run(stop_at=3)
    landed = log(spark, f"{folder}/week")
    assert landed and not spark.catalog.tableExists(f"{database}.weather_daily")
    first = {request for part in calls[:-1] for request in part}
    del calls[:]
    assert run().count() == 18
    again = [request for part in calls for request in part]
    assert not first & set(again) and len(first) + len(again) == 6
    del calls[:]
    for _ in range(2):  # a finished round asks for nothing and adds nothing
        assert run().count() == 18 and spark.table(f"{database}.weather_daily").count() == 18 and not calls


def test_judged_answers_are_not_checked_again(spark, monkeypatch):
    folder, database, rejects = fresh_path(spark, "landing"), fresh_name("star"), fresh_path(spark, "rejects")
    check, checked = documents.with_history_checks, []

    def counted(answers):
        checked.append(answers.count())
        return check(answers)

    monkeypatch.setattr(documents, "with_history_checks", counted)
    known = requests(spark).where("query <> 'Nowhere'")
    assert ingest.ingest_history(spark, known, flaky(0), folder, database, "week", rejects).count() == 18
    assert sum(checked) == 6  # two places on three days


def test_a_polling_round_is_stored_once(spark):
    ensure_database(spark, "raw")
    places = spark.createDataFrame([(1, "a", True, True), (2, "a", True, True), (3, "a", False, True), (4, "b", None, True),
                                    (5, "a", True, False), (6, None, True, True)],
                                   "location_id int, query string, aqi boolean, active boolean")
    table, folder = f"raw.{fresh_name('polled')}", fresh_path(spark, "landing")

    def ask(rows):
        good = F.when(F.col("aqi"), body()).otherwise(body(air=False))
        return rows.withColumns({"status": F.lit(200), "fetched_at": F.current_timestamp(),
                                 "body": F.when(F.col("query") == "a", good).otherwise("{")})

    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    for name, ids in (("noon", [1, 2, 3]), ("noon", [1, 2, 3]), ("one", [4, 5, 6])):
        rows = ingest.poll_current(spark, places, ask, folder, table, name, fresh_path(spark, "rejects")).collect()
        assert sorted((r.location_id, r.pm10) for r in rows) == [(1, 1.5), (2, 1.5), (3, None)] and sorted(r.id for r in rows) == ids
    assert sorted(r.id for r in spark.table(table).collect()) == [1, 2, 3, 4, 5, 6]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


@pytest.mark.parametrize("error", [TimeoutError(), ConnectionRefusedError(), http.client.IncompleteRead(b"")])
def test_a_broken_connection_is_an_answer_to_retry(monkeypatch, error):
    def fail(*given, **more):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", fail)
    assert fetch.HttpClient("http://weather.invalid", "k").get("current.json?q=a") == (fetch.NO_ANSWER, type(error).__name__)


def test_a_large_round_is_asked_in_few_slices(spark):
    wanted, calls = spark.range(60).select(F.col("id").cast("string").alias("query")), []

    def ask(rows):
        calls.append(rows.count())
        return rows.withColumns({"status": F.lit(200), "body": F.lit("made up"), "fetched_at": F.current_timestamp()})

    def judge(answers):
        return answers.withColumns({"accepted": F.col("call") == 2, "reason": F.lit(None).cast("string")})

    last = landing.land_answers(wanted, ask, judge, fresh_path(spark, "landing"), at_once=1).collect()
    assert len(calls) == 2 * landing.MOST_SLICES and sum(calls) == 120
    assert sorted(int(r.query) for r in last) == list(range(60)) and {(r.calls, r.accepted) for r in last} == {(2, True)}


def test_last_answers_of_an_unknown_round(spark):
    wanted = spark.createDataFrame([("a",)], "query string")
    assert landing.last_answers(wanted, fresh_path(spark, "none")).count() == 0
