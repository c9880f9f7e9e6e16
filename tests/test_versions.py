"""Revised days, versions of places, gapless hours and the star of current readings, against plain versions of each."""

import datetime as dt
import json
import os
import random

import pytest

from skyledger.jobs import duckdb_sql, loads as load_jobs, reports
from skyledger.operators import documents
from skyledger.operators.sinks import replace_tables
from skyledger.plans import revisions, versions
from skyledger.plans.weather import HOUR_FIELDS
from skyledger.session import ensure_database, fresh_name
from tests.util import compare_with_duckdb


def value_at(hour, path):
    for key in path:
        hour = hour[key]
    return hour


def plain_revisions(docs):
    """The same comparison over rows held in memory."""
    found, days = set(), {}
    for d in docs:
        if d.location_id is not None:
            days.setdefault((d.location_id, d.request_date), []).append(d)
    for fetches in days.values():
        fetches.sort(key=lambda d: (d.fetched_at, d.doc_id))
        hours = [{h["time"]: h for h in json.loads(d.body)["forecast"]["forecastday"][0]["hour"] if h["time"] is not None} for d in fetches]
        for before, after, old, new in zip(fetches, fetches[1:], hours, hours[1:]):
            for time in old.keys() | new.keys():
                for name, path, _ in HOUR_FIELDS[1:]:
                    a, b = (value_at(side[time], path) if time in side else None for side in (old, new))
                    if a != b:
                        found.add((after.doc_id, before.doc_id, time, name, a, b))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_revisions_against_comparing_documents(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "history_docs.parquet"))
    accepted = documents.with_history_checks(docs).where("accepted").select(*docs.columns).collect()
    rows = revisions.history_revisions(docs).collect()
    found = {(r.doc_id, r.previous_doc_id, r.time, r.column_name,
              r.old_text if r.old_number is None else r.old_number, r.new_text if r.new_number is None else r.new_number) for r in rows}
    assert len(rows) == len(found) and found == plain_revisions(accepted)
    assert folder != "sf0.01" or rows


def test_place_versions_in_one_round_and_in_several(spark):
    pick, start = random.Random(4), dt.datetime(2026, 4, 1)
    rows = []
    for i in range(400):
        place = pick.choice([("a", "X", 1.0, None, "UTC"), ("a", None, 1.0, None, "UTC")] if i % 90 > 9 else [("b", "X", 1.0, 2.0, "UTC")])
        rows.append((pick.choice([1, 1, 1, 2, 3]), start + dt.timedelta(hours=2 * (i // 2)), i, *place))
        rows += rows[-1:] * (i % 7 == 0)  # landed twice
    expected = []
    for location in (1, 2, 3):
        last = None
        for row in dict.fromkeys(r for r in rows if r[0] == location):
            if last is None or last[2:7] != list(row[3:]):
                if last:
                    last[8] = row[1]
                last = [location, (last[1] if last else 0) + 1, *row[3:], row[1], None, 0]
                expected.append(last)
            last[9] += 1
    schema = "location_id bigint, fetched_at timestamp_ntz, doc_id bigint, location_name string, country string, lat double, lon double, tz_id string"
    ensure_database(spark, "places")
    for cuts in ([0, len(rows)], [0, 1, 150, 151, 300, len(rows)]):
        table = f"places.{fresh_name('versions')}"
        for a, b in zip(cuts, cuts[1:]):
            versions.update_place_versions(spark, spark.createDataFrame(rows[a:b], schema).repartition(3), table)
        found = spark.table(table).drop("first_document", "last_document").orderBy("location_id", "version").collect()
        assert [list(r) for r in found] == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, name", [(reports, "regular_hours"), (load_jobs, "current_star")])
def test_equal_to_sql(spark, data_root, folder, module, name):
    compare_with_duckdb(spark, os.path.join(data_root, folder), getattr(module, name), getattr(duckdb_sql, name.upper()))


def test_tables_are_replaced_together_or_not_at_all(spark):
    ensure_database(spark, "places")
    a, b = (f"places.{fresh_name(n)}" for n in "ab")
    replace_tables(spark, {a: lambda made: spark.range(3), b: lambda made: made[a].where("id > 0")})
    with pytest.raises(Exception, match="stop"):
        replace_tables(spark, {a: lambda made: spark.range(9), b: lambda made: made[a].selectExpr("raise_error('stop') AS id")})
    assert (spark.table(a).count(), spark.table(b).count()) == (3, 2)
    replace_tables(spark, {a: lambda made: spark.range(1), b: lambda made: made[a]})
    assert (spark.table(a).count(), spark.table(b).count()) == (1, 1)
