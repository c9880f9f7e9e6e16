"""CSV files loaded from a folder, and the quarantine that loaders fill."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.operators import documents
from skyledger.operators.sinks import quarantine
from skyledger.plans import loads, reports
from skyledger.session import ensure_database, fresh_name, fresh_path
from skyledger.sources import csv

FILES = {
    "1 north+.csv": 'name,temp_c,note\nA,1.5,"x, ""y"""\n\nB,NA\nC,2,2026-04-16,surplus\nA,1.5,"x, ""y"""\n',
    "2.csv": "﻿temp_c,humidity,name\r\n3,50,é\r\nname,7,temp_c\r\n",  # with a byte-order mark and Windows line ends
    "deep/3.txt": "name,temp_c,note,empty\nname,temp_c,note,empty\n",  # a data line that repeats its header
    "4.csv": "name,note\n",
}


def write(spark, tmp_path, files):
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    return str(tmp_path)


@pytest.mark.parametrize("split", ["128m", "16"])
def test_csv_folder_replaces_a_table(spark, tmp_path, split):
    ensure_database(spark, "raw")
    files = {k: v for k, v in FILES.items() if k != "deep/3.txt"}
    table, rejects = f"raw.{fresh_name('exports')}", fresh_path(spark, "rejects")
    spark.range(5).write.saveAsTable(table)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        loads.csv_folder_load(spark, write(spark, tmp_path, files), table, rejects, {"empty": "bigint"})
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = spark.table(table)
    assert dict(found.dtypes) == {"file": "string", "name": "string", "temp_c": "string", "note": "string", "humidity": "bigint"}
    rows = sorted(tuple(r[c] or "" for c in ("file", "name", "temp_c", "note", "humidity")) for r in found.collect())
    assert rows == [("1 north+", "A", "1.5", 'x, "y"', ""), ("1 north+", "A", "1.5", 'x, "y"', ""), ("1 north+", "B", "", "", ""),
                    ("2", "temp_c", "name", "", 7), ("2", "é", "3", "", 50)]
    assert [(r.file, r.line, r.reason) for r in spark.read.parquet(rejects).collect()] == [
        ("1 north+", "C,2,2026-04-16,surplus", "too_many_fields")]


def test_types_over_all_files(spark, tmp_path):
    found = csv.read_csv(spark, write(spark, tmp_path, {"a.csv": "x,y,z\n1,2,\n", "b.csv": "z,x\nNA,2.5\n"}), {"z": "double"})
    assert dict(found.dtypes) == {"file": "string", "x": "double", "y": "bigint", "z": "double"}
    assert sorted((r.file, r.x) for r in found.collect()) == [("a", 1.0), ("b", 2.5)]
    same = csv.read_csv(spark, write(spark, tmp_path, {"a.csv": "", "b.csv": FILES["deep/3.txt"]}))
    assert [(r.file, r.name, r.empty) for r in same.collect()] == [("b", "name", "empty")]


def test_a_failed_csv_load_keeps_the_table(spark, tmp_path):
    ensure_database(spark, "raw")
    table = f"raw.{fresh_name('exports')}"
    spark.range(5).write.saveAsTable(table)
    with pytest.raises(ValueError, match="file"):
        loads.csv_folder_load(spark, write(spark, tmp_path, {"a.csv": "file,x\n1,2\n"}), table, fresh_path(spark, "rejects"))
    assert spark.table(table).count() == 5


def test_quarantine_report_counts_each_document_once(spark):
    at = dt.datetime(2026, 4, 16, 23, 30)
    rows = [(1, at, 500, ""), (1, at, 500, ""), (2, at, 200, "{"), (3, at + dt.timedelta(hours=1), 200, "{}"), (4, None, 404, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, fetched_at timestamp, status int, body string")
    folder = fresh_path(spark, "rejects")
    for air_quality in (True, False, True):  # loaders with different rules, and one that runs again
        found = documents.rejected(documents.with_current_checks(docs, air_quality)).withColumn("source", F.lit("current_docs"))
        quarantine(found, f"{folder}/docs")
    quarantine(found.where("doc_id = 3").withColumn("reason", F.lit("bad_time")), f"{folder}/docs")
    lines = spark.createDataFrame([(1, 7, "too_many_fields", "csv_lines")], "file_id bigint, line_no int, reason string, source string")
    quarantine(lines, f"{folder}/lines")
    report = reports.rejects_by_day([spark.read.parquet(f"{folder}/{t}") for t in ("docs", "lines")])
    assert {tuple(r) for r in report.collect()} == {
        ("current_docs", "status", dt.date(2026, 4, 16), 1), ("current_docs", "malformed_json", dt.date(2026, 4, 16), 1),
        ("current_docs", "missing_key", dt.date(2026, 4, 17), 1), ("current_docs", "status", None, 1),
        ("csv_lines", "too_many_fields", None, 1)}
    assert spark.read.parquet(f"{folder}/docs").count() == 5
