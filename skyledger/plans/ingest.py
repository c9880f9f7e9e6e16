"""Loading from the weather service itself: request, land, load.

Requests are made once for each distinct place text, however many locations share
it.  A round has a name; running it again after a stop goes on where it stopped,
and running it again after its end changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.urls import request_url
from skyledger.operators import documents
from skyledger.operators.sinks import quarantine
from skyledger.plans.increments import add_hours
from skyledger.plans.weather import RAW_HOURLY_COLUMNS
from skyledger.session import fresh_path
from skyledger.sources.landing import Table, land_answers
from skyledger.streaming.current import create_readings_table, store_readings


def with_urls(requests: DataFrame, endpoint: str, **options: str) -> DataFrame:
    """Add the ``url`` of each request; ``options`` name its columns for the date or the air-quality flag."""
    return requests.withColumn("url", request_url(endpoint, F.col("query"), **{k: F.col(c) for k, c in options.items()}))


def _set_aside(answers: DataFrame, path: str, source: str) -> None:
    """Quarantine rejected answers: what was asked, why the answer was rejected, and the day it landed."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    asked = [c for c in answers.columns if c not in ("calls", "fetched_at", "status", "body", "accepted", "reason")]
    quarantine(answers.where(~F.col("accepted")).select(F.lit(source).alias("source"), *asked, "reason", day.alias("day")), path)


def ingest_history(spark: SparkSession, requests: DataFrame, ask: Table, landing: str, database: str, round_name: str,
                   quarantine_path: str, tries: int = 2, at_once: int = 10_000) -> DataFrame:
    """Fetch a day of history for each (location_id, query, request_date) and add its hours to the star in ``database``.

    ``ask`` adds ``status``, ``body`` and ``fetched_at`` to rows of ``query``,
    ``request_date`` and ``url``; see :func:`skyledger.sources.fetch.fetch`.
    Returns the hours of this round with the location and date that asked for
    them; they are added once and together, however often the round is started.
    """
    def history(rows: DataFrame) -> DataFrame:
        return ask(with_urls(rows, "history.json", dt="request_date"))

    known = requests.where(F.col("query").isNotNull() & F.col("request_date").isNotNull())
    wanted = known.select("query", "request_date").distinct()
    answers = land_answers(wanted, history, documents.with_history_checks, f"{landing}/{round_name}", tries, at_once)
    _set_aside(answers, quarantine_path, "history")
    hours = documents.explode_history(documents.accepted_before(answers.where("accepted")), keep=["query", "request_date"])
    asked = known.select("location_id", "query", "request_date")
    stored = fresh_path(spark, "hours")
    hours.join(asked, ["query", "request_date"]).select("location_id", "request_date", *RAW_HOURLY_COLUMNS).write.parquet(stored)
    rows = spark.read.parquet(stored)
    add_hours(spark, rows.select(*RAW_HOURLY_COLUMNS), database, round_name)
    return rows


def poll_current(spark: SparkSession, locations: DataFrame, ask: Table, landing: str, target: str, round_name: str,
                 quarantine_path: str, tries: int = 2, at_once: int = 10_000) -> DataFrame:
    """Fetch the current reading of every active location and insert the round into the typed table ``target``.

    The round is stored whole or not at all, as a partition of its own: started
    again, it takes its own place.  Returns its rows with their location.
    """
    def current(rows: DataFrame) -> DataFrame:
        return ask(with_urls(rows, "current.json", aqi="aqi"))

    known = locations.where(F.col("active") & F.col("query").isNotNull()).select(
        "location_id", "query", F.coalesce("aqi", F.lit(False)).alias("aqi"))
    answers = land_answers(known.select("query", "aqi").distinct(), current, documents.with_current_checks,
                           f"{landing}/{round_name}", tries, at_once)
    _set_aside(answers, quarantine_path, "current")
    good = documents.accepted_before(answers.where("accepted"))
    rows = documents.flatten_current(good, air_quality=True, keep=["query", "aqi"]).join(known, ["query", "aqi"]).drop("query", "aqi")
    create_readings_table(spark, target)
    order = [F.col(c).asc_nulls_last() for c in ("last_updated", "location_name", "location_id")]
    return store_readings(spark, rows, target, f"poll {round_name}", 0, order)
