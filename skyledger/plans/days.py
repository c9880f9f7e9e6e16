"""An hourly table whose place-days are replaced without rewriting other days.

A load writes new versions of the days that it touches; the view shows the last
version of every day.  All days of a load appear together, when its line in the
table of versions is written, so a load that fails changes nothing.  Replaced
versions stay until the table's owner drops their partitions.  One load at a
time may write to a table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.loads import replace_place_days
from skyledger.plans.weather import RAW_HOURLY_FIELDS
from skyledger.session import fresh_path

DAY, VERSION = "_day", "_version"


def open_days(spark: SparkSession, name: str) -> None:
    """Create the hourly table ``name`` (a view), the rows behind it and their versions where they are absent."""
    columns = [f"`{c}` {kind}" for c, _, kind in RAW_HOURLY_FIELDS]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_rows ({', '.join(columns)}, {DAY} string, {VERSION} bigint) "
              f"USING parquet PARTITIONED BY ({DAY}, {VERSION})")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_versions ({DAY} string, {VERSION} bigint) USING parquet")
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW {name} AS SELECT {', '.join(f'`{c}`' for c, _, _ in RAW_HOURLY_FIELDS)} FROM {name}_rows "
                  f"JOIN (SELECT {DAY}, max({VERSION}) AS {VERSION} FROM {name}_versions GROUP BY {DAY}) USING ({DAY}, {VERSION})")


def upsert_days(spark: SparkSession, rows: DataFrame, name: str) -> None:
    """Replace every place-day of ``rows`` in the table ``name``, as ``replace_place_days`` does.

    Only partitions of the days in ``rows`` are read and written.  Running it
    again with the same rows gives the same table.
    """
    open_days(spark, name)
    columns = [c for c, _, _ in RAW_HOURLY_FIELDS]
    day = F.coalesce(F.substring("time", 1, 10), F.lit("none"))
    found = fresh_path(spark, "days")
    rows.select(*columns).write.parquet(found)  # read several times below
    new = spark.read.parquet(found)
    touched = new.select(day.alias(DAY)).distinct()
    versions = spark.table(f"{name}_versions")
    last = versions.groupBy(DAY).agg(F.max(VERSION).alias(VERSION)).join(touched, DAY, "left_semi")
    stored = spark.table(f"{name}_rows").join(last, [DAY, VERSION], "left_semi").select(*columns)
    # the time, as a failed load may have left rows of the next number
    version = F.lit(max(time.time_ns(), (versions.agg(F.max(VERSION)).first()[0] or 0) + 1)).alias(VERSION)
    (replace_place_days(stored, new).select(*columns, day.alias(DAY), version)
     .hint("rebalance", DAY).write.mode("append").insertInto(f"{name}_rows"))
    list_days(touched.select(DAY, version), name)


def list_days(versions: DataFrame, name: str) -> None:
    """Make a load's days visible by one small file."""
    versions.coalesce(1).write.mode("append").insertInto(f"{name}_versions")
