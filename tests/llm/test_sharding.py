"""Shards along a Hilbert curve: its steps, equal counts, and files that a filter can skip."""

import datetime as dt
import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm import sharding
from skyledger.session import fresh_path


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 2), (4, 2)])
def test_the_curve_visits_every_cell_and_moves_to_a_neighbour(spark, dimensions, bits):
    names = [f"c{i}" for i in range(dimensions)]
    points = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=dimensions)), names)
    rows = points.select(sharding.curve_index([F.col(c) for c in names], bits).alias("at"), *names).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(1 << bits * dimensions))
    assert all(sum(abs(a - b) for a, b in zip(x[1:], y[1:])) == 1 for x, y in zip(rows, rows[1:]))


def documents(spark, n=3000):
    """A third of the rows share one place in all dimensions."""
    hot = F.col("id") % 3 == 0
    return spark.range(n).select(
        "id", F.when(hot, "https://a/").otherwise(F.concat(F.lit("https://"), F.hex(F.hash("id") % 50))).alias("site"),
        F.when(hot, 5).otherwise(F.pmod(F.hash("id", F.lit(1)), F.lit(1000))).alias("length"),
        F.when(hot, None).otherwise(F.date_add(F.lit(dt.date(2026, 1, 1)), (F.col("id") % 300).cast("int"))).alias("day"),
        F.lit("mine").alias("Slot"))


def test_counts_differ_by_one_and_slots_have_no_gaps(spark):
    found = sharding.shard_by_curve(documents(spark), ["site", "length", "day"], 7, ["id"])
    assert found.columns == ["id", "site", "length", "day", "curve", "shard", "slot"]
    slots = defaultdict(list)
    for r in found.collect():
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and sum(map(len, slots.values())) == 3000
    assert {len(s) for s in slots.values()} == {428, 429}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_filters_on_any_dimension_skip_most_shards(spark):
    folder = fresh_path(spark, "shards")
    sharding.write_shards(sharding.shard_by_curve(documents(spark), ["site", "length"], 64, ["id"]), folder)
    ranges = spark.read.parquet(folder).groupBy("shard").agg(
        *(f(c).alias(f"{n}_{c}") for c in ("site", "length") for n, f in (("low", F.min), ("high", F.max)))).collect()
    some = spark.read.parquet(folder).where("id % 3 != 0").orderBy("id").limit(20).collect()
    for c in ("site", "length"):
        opened = [sum(r[f"low_{c}"] <= row[c] <= r[f"high_{c}"] for r in ranges) for row in some]
        assert sum(opened) / len(opened) < 64 / 3
    assert spark.read.parquet(folder).count() == 3000


def test_odd_tables(spark):
    rows = [(1, None, None), (1, None, None), (2, "", 0.5), (3, "é" * 50, float("nan")), (4, "a", -1.0)]
    schema = "id int, name string, size double"
    found = sharding.shard_by_curve(spark.createDataFrame(rows, schema), ["name", "size"], 10, ["id"]).collect()
    assert len(found) == 5 and len({r.shard for r in found}) == 5 and {r.slot for r in found} == {0}
    assert sharding.shard_by_curve(spark.createDataFrame([], schema), ["name", "size"], 10, ["id"]).count() == 0
    nothing = spark.createDataFrame([(1, None, None)] * 3, schema)
    assert sharding.shard_by_curve(nothing, ["name", "size"], 2, ["id"]).count() == 3
