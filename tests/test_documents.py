"""Document validation and flattening, CSV lines, loads: hand-built rows."""

import json

from pyspark.sql import functions as F

from skyledger.operators import documents as d
from skyledger.plans import loads
from skyledger.plans.weather import HOUR_FIELDS
from skyledger.sources import csv as csv_source


def _hour(i, **over):
    h = {name: 1.0 for name, _, _ in HOUR_FIELDS if "_" in name or name in ("uv", "cloud")}
    h.update({"time": f"2026-04-16 {i:02d}:00", "humidity": 65.0, "wind_dir": "N",
              "condition": {"text": "Clear", "icon": "//i.png", "code": 1000}})
    for k in ("condition_text", "condition_icon"):
        h.pop(k, None)
    h.update(over)
    return h


LOCATION = {"name": "Kathmandu", "region": "Bagmati", "country": "Nepal", "lat": 27.7, "lon": 85.3,
            "tz_id": "Asia/Kathmandu", "localtime_epoch": 1, "localtime": "2026-04-16 9:05"}


def history_docs(spark):
    # Made-up landed documents for the test, one per acceptance rule.
    def body(hours, loc=LOCATION, days=1):
        fd = [{"date": "2026-04-16", "hour": hours}] * days
        return json.dumps({"location": loc, "forecast": {"forecastday": fd}})
    no_tz = {k: v for k, v in LOCATION.items() if k != "tz_id"}
    rows = [
        (1, 10, 200, body([_hour(0), _hour(1, extra_key=3)], days=2)),
        (2, 10, 200, body([])),
        (3, 10, 503, '{"error": {"code": 1006}}'),
        (4, 10, 200, body([_hour(0)])[:-20]),
        (5, 10, 200, body([_hour(0)], loc=no_tz)),
        (6, 10, 200, json.dumps({"location": LOCATION, "forecast": {"forecastday": []}})),
        (7, 10, 200, body([{k: v for k, v in _hour(0).items() if k != "uv"}])),
        (8, 10, 200, body([_hour(0, humidity=None)])),
    ]
    return spark.createDataFrame(rows, "doc_id long, location_id long, status int, body string")


def test_history_reasons_and_explode(spark):
    checked = d.with_history_checks(history_docs(spark))
    got = {r.doc_id: (r.accepted, r.reason, r.hours) for r in
           checked.select("doc_id", "accepted", "reason", "hours").collect()}
    assert got == {1: (True, None, 2), 2: (True, None, 0), 3: (False, "status", None),
                   4: (False, "malformed_json", None), 5: (False, "missing_location_key", None),
                   6: (False, "no_forecastday", None), 7: (False, "missing_hour_key", None),
                   8: (True, None, 1)}
    rows = d.explode_history(checked, keep=["doc_id"]).collect()
    assert sorted(r.doc_id for r in rows) == [1, 1, 8]  # second forecast day ignored
    assert {r.humidity for r in rows} == {65, None}
    assert rows[0].condition_text == "Clear" and len(rows[0]) == 42


def test_differing_hour_keys_come_from_one_pass(spark):
    found = d.schema_drift(history_docs(spark))
    # condition.code is read by nobody; documents 1, 5, 7 and 8 have hours, 7 lacks uv
    assert {tuple(r) for r in found.collect()} == {("condition.code", "extra", 4), ("extra_key", "extra", 1), ("uv", "missing", 1)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate explode(array(") == 1


def test_a_picked_document_moves_without_a_second_copy_of_its_hours(spark):
    docs = history_docs(spark).withColumns({"request_date": F.lit("2026-04-16").cast("date"), "fetched_at": F.current_timestamp()})
    picked = loads.latest_accepted(d.with_history_checks(docs))
    assert not [f.name for f in picked.schema if f.dataType.typeName() == "array"]
    assert d.explode_history(picked).count() == 1


def test_an_hour_is_not_searched_again_for_every_key(spark):
    plan = d.explode_history(d.with_history_checks(history_docs(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert "_hour#" in plan and "variant_get(_hour#" not in plan


def test_checks_make_no_copy_of_each_hour(spark):
    plan = d.with_history_checks(history_docs(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "forall(" in plan and "variant_get(lambda" not in plan and "ArrayType(VariantType" not in plan


def test_location_is_read_once_for_all_hours(spark):
    plan = d.explode_history(d.with_history_checks(history_docs(spark)))._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Generate explode(try_variant_get(")
    assert below and "$.location" not in above


def test_explicit_nulls_differ_from_missing_keys_within_a_condition(spark):
    # made-up documents for the test
    conditions = [{"text": None, "icon": None}, {"text": "Clear"}, None, "Clear"]
    rows = [(i, 200, json.dumps({"location": LOCATION, "forecast": {"forecastday": [{"hour": [_hour(0, condition=c)]}]}}))
            for i, c in enumerate(conditions)]
    checked = d.with_history_checks(spark.createDataFrame(rows, "doc_id long, status int, body string"))
    assert {r.doc_id: r.reason for r in checked.collect()} == {0: None} | dict.fromkeys((1, 2, 3), "missing_hour_key")


def test_generic_flatten_names_paths_and_rejects_collisions(spark):
    recs = d.with_records(history_docs(spark), ("forecast", "forecastday", 0, "hour"), ["doc_id"])
    flat = d.normalize_records(recs, ["doc_id"])
    assert {"condition_text", "condition_icon", "condition_code", "extra_key"} <= set(flat.columns)
    assert dict(flat.dtypes)["humidity"] == "bigint"
    clash = spark.createDataFrame(
        [(200, json.dumps({"r": [{"a_b": 1, "a": {"b": 2}}]}))], "status int, body string"
    ).withColumn("doc_id", F.lit(1))
    try:
        d.normalize_records(d.with_records(clash, ("r",), ["doc_id"]), ["doc_id"])
    except ValueError as exc:
        assert "a_b" in str(exc)
    else:
        raise AssertionError("colliding flattened names must fail")


def test_latest_document_wins_per_request(spark):
    import datetime as dt
    rows = [(1, 5, dt.date(2026, 4, 16), dt.datetime(2026, 4, 17), 200, "{}"),
            (2, 5, dt.date(2026, 4, 16), dt.datetime(2026, 4, 18), 200, "{}"),
            (3, 5, dt.date(2026, 4, 16), dt.datetime(2026, 4, 18), 200, "{}"),
            (4, 5, dt.date(2026, 4, 16), dt.datetime(2026, 4, 19), 500, "{}")]
    docs = spark.createDataFrame(
        rows, "doc_id long, location_id long, request_date date, fetched_at timestamp, status int, body string"
    ).withColumn("accepted", F.col("status") == 200)
    out = loads.latest_history_per_day(docs).first()
    assert (out.doc_id, out.fetch_count) == (3, 3)


def test_backfill_window_excludes_as_of(spark):
    import datetime as dt
    locs = spark.createDataFrame([(1, True), (2, False)], "location_id long, active boolean")
    days = sorted(r.request_date for r in loads.backfill_requests(locs, dt.date(2026, 5, 8)).collect())
    assert days == [dt.date(2026, 5, d) for d in range(1, 8)]


def test_csv_lines_quotes_na_and_field_counts(spark):
    # Made-up CSV export for the test.
    lines = ["a,b,c,note", '1,2.5,x,"a ""b"", c"', "2,NA,y,2026-04-16", "", "3,4,,", "4,5,z,1,extra",
             '5,6,w,"open']
    df = spark.createDataFrame([(7, i + 1, line) for i, line in enumerate(lines)],
                               "file_id long, line_no int, line string")
    rows = csv_source.read_csv_lines(df).orderBy("a").collect()
    assert dict(csv_source.read_csv_lines(df).dtypes) == {"a": "bigint", "b": "double", "c": "string",
                                                         "note": "string"}
    assert [r.a for r in rows] == [1, 2, 3, 5]
    assert rows[0].note == 'a "b", c' and rows[1].b is None and rows[1].note == "2026-04-16"
    q = {(r.line_no, r.fields, r.expected) for r in csv_source.quarantine_lines(df).collect()}
    assert q == {(6, 5, 4), (7, 4, 4)}
