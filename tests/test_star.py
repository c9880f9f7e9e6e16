"""Star schema: hand-built edge rows and DuckDB cross-checks."""

import os

import pytest

from skyledger.jobs import duckdb_sql, reports, star as star_jobs
from skyledger.plans import star
from skyledger.plans.weather import RAW_HOURLY_COLUMNS

from tests.util import compare_with_duckdb

EDGE = [
    ("Kathmandu", 27.7167, 85.3167, "Asia/Kathmandu", "Nepal", "2025-04-16 00:00"),
    ("Kathmandu", 27.7167, 85.3167, "Asia/Kathmandu", "Nepal", "2025-04-16 01:00"),
    ("Kathmandu", 27.7167, 85.3167, "Asia/Kathmandu", "Nepal", "2025-04-16 01:00"),
    ("Whole", 27.0, 85.0, "Asia/Kathmandu", "Nepal", "2025-04-16 00:00"),
    ("Border", 27.5, 84.5, "Asia/Kathmandu", "Nepal", "2025-04-16 02:00"),
    ("Border", 27.5, 84.5, "Asia/Kathmandu", "India", "2025-04-16 03:00"),
    ("NoCountry", 10.5, 10.5, "UTC", None, "2025-04-16 04:00"),
    ("NoLat", None, 85.5, "Asia/Kathmandu", "Nepal", "2025-04-16 05:00"),
    ("NoZone", 28.5, 84.25, None, "Nepal", "2025-04-16 05:00"),
    ("Kathmandu", 27.7167, 85.3167, "Asia/Kathmandu", None, "2025-04-16 06:00"),
    ("Tiny", 0.0005, 0.0, "UTC", "Ghana", None),
]


def edge_raw(spark):
    schema = "name string, lat double, lon double, tz_id string, country string, time string"
    df = spark.createDataFrame(EDGE, schema)
    from pyspark.sql import functions as F
    for c in RAW_HOURLY_COLUMNS:
        if c not in df.columns:
            value = {"temp_c": F.lit(20.5), "humidity": F.lit(50).cast("bigint"),
                     "pressure_mb": F.lit(1010.0), "wind_kph": F.lit(3.6),
                     "condition_text": F.lit("Clear")}.get(c, F.lit(None))
            df = df.withColumn(c, value)
    return df.select(*RAW_HOURLY_COLUMNS)


def test_edge_case_keys_and_fact_ids(spark):
    models = star.star(edge_raw(spark))
    countries = {r.country: r.country_id for r in models["dim_country"].collect()}
    assert countries == {
        "Nepal": "7fef6b003c726890ea5ca3708fe8ff56", "India": "7d31e0da1ab99fe8b08a22118e2f402b",
        "Ghana": "e7400496f1ce70cb62c2c44ca2ddc469", None: "d41d8cd98f00b204e9800998ecf8427e"}
    districts = models["dim_district"].collect()
    assert len(districts) == 7
    by_id = {r.district_id: r.district for r in districts}
    assert by_id["3d2abf53c742fd7a6e94ba3df1dcc5b1"] == "Kathmandu"
    assert by_id["734426e76d8273b628924eddf8a6520d"] == "Whole"
    assert by_id["9d75b6306345200b72145e2c032500eb"] == "Tiny"
    facts = models["fact_weather_data"].collect()
    ids = {}
    for r in facts:
        ids.setdefault(r.district_id, []).append(r.id)
    assert sorted(r.id for r in facts) == list(range(1, 11))
    assert sorted(ids["3d2abf53c742fd7a6e94ba3df1dcc5b1"]) == [1, 3, 4, 9]
    assert ids["734426e76d8273b628924eddf8a6520d"] == [2]
    assert sorted(ids["48ec7dc650b7a4f4d0ba3bb5eedd6130"]) == [5, 7]
    assert sorted(ids["94a9f60d68f2bf256d4fb27b0e80dba1"]) == [6, 8]
    assert ids["9d75b6306345200b72145e2c032500eb"] == [10]


def test_global_numbering_spans_partitions(spark):
    from pyspark.sql import functions as F
    from skyledger.operators.dimensional import global_row_number
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 1000)
    out = global_row_number(df, [F.col("k"), F.col("id")], name="rn").collect()
    assert sorted(r.rn for r in out) == list(range(1, 5001))
    ordered = sorted(out, key=lambda r: (r.k, r.id))
    assert [r.rn for r in ordered] == list(range(1, 5001))


@pytest.mark.parametrize("name", ["stg_weather_data", "dim_country", "dim_district",
                                  "fact_weather_data", "global_row_number",
                                  "distinct_countries", "distinct_locations"])
def test_star_matches_duckdb(spark, sf001, name):
    compare_with_duckdb(spark, sf001, getattr(star_jobs, name), getattr(duckdb_sql, name.upper()))


@pytest.mark.parametrize("name", ["daily_district_summary", "air_quality_daily", "condition_share",
                                  "missing_hours_report", "duplicate_load_report", "fan_out_places",
                                  "heat_runs", "rain_episodes", "temperature_change_lag",
                                  "rolling_24h_temperature", "unit_consistency_check",
                                  "asof_current_to_history", "canonical_hours", "complete_hours"])
def test_reports_match_duckdb(spark, sf001, name):
    compare_with_duckdb(spark, sf001, getattr(reports, name), getattr(duckdb_sql, name.upper()))


def test_reports_match_duckdb_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder beside the scale folders")
    for name in ["fact_weather_data", "daily_district_summary", "rain_episodes", "heat_runs",
                 "duplicate_load_report", "temperature_change_lag", "asof_current_to_history",
                 "canonical_hours", "complete_hours"]:
        mod = star_jobs if hasattr(star_jobs, name) else reports
        compare_with_duckdb(spark, odd, getattr(mod, name), getattr(duckdb_sql, name.upper()))
