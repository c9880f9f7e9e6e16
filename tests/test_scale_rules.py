"""Cases that small, tidy tables don't have: long chains, lossy casts, failed swaps, odd lines."""

import pytest
from pyspark.sql import functions as F

from skyledger.functions.keys import plain_number_text
from skyledger.operators import sinks
from skyledger.operators.spatial import nearby_groups, nearest_neighbour
from skyledger.session import ensure_database, fresh_name
from skyledger.sources.csv import raw_fields


def new_table(spark, label):
    ensure_database(spark, "raw")
    return f"raw.{fresh_name(label)}"


def test_a_chain_of_200_points_is_one_site(spark):
    chain = spark.range(200).select((F.col("id") * 0.005).alias("lat"), F.lit(1.0).alias("lon"))
    far = spark.createDataFrame([(50.0, 50.0)], "lat double, lon double")
    roots = {(r.root_lat, r.root_lon) for r in nearby_groups(chain.unionByName(far), 0.0051).collect()}
    assert roots == {(0.0, 1.0), (50.0, 50.0)}


def test_doubles_print_in_plain_decimal(spark):
    given = {1e20: "1" + "0" * 20, 1e-19: "0." + "0" * 18 + "1", 1.25e-7: "0.000000125", -3.5e9: "-3500000000",
             1.2345678e10: "12345678000", 123456789.5: "123456789.5", 27.0: "27", 0.0005: "0.0005", -0.0: "0", 100.0: "100"}
    rows = spark.createDataFrame([(x,) for x in given], "x double").select("x", plain_number_text(F.col("x")).alias("t")).collect()
    assert {r.x: r.t for r in rows} == given


def test_append_refuses_a_value_the_column_cannot_hold(spark):
    name = new_table(spark, "pressure")
    sinks.append_table(spark, spark.range(2).select(F.col("id").alias("pressure_mb")), name)
    with pytest.raises(Exception, match="pressure_mb"):
        sinks.append_table(spark, spark.sql("SELECT 1013.7D AS pressure_mb"), name)
    sinks.append_table(spark, spark.sql("SELECT 1013.0D AS pressure_mb"), name)
    assert spark.table(name).count() == 3


def test_a_failed_replace_keeps_the_old_rows(spark, monkeypatch):
    name = new_table(spark, "kept")
    sinks.replace_table(spark, spark.range(3), name)
    run = type(spark).sql

    def failing(self, query, *args, **kw):
        if "_new_" in query and "RENAME" in query:
            raise RuntimeError("the catalog is away")
        return run(self, query, *args, **kw)

    monkeypatch.setattr(type(spark), "sql", failing)
    with pytest.raises(RuntimeError):
        sinks.replace_table(spark, spark.range(9), name)
    monkeypatch.undo()
    assert spark.table(name).count() == 3
    sinks.replace_table(spark, spark.range(9), name)
    assert spark.table(name).count() == 9


@pytest.mark.parametrize("line, fields", [
    (",2,3", ["", "2", "3"]), ('a,"b,c",d', ["a", '"b,c"', "d"]), ('a,"b,c', ["a", '"b,c']), ("a,,", ["a", "", ""]),
    ('"x ""y"", z",1', ['"x ""y"", z"', "1"])])
def test_csv_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(raw_fields(F.col("line"))).first()[0] == fields


def test_neighbours_across_the_date_line(spark):
    points = spark.createDataFrame([(1, 0.0, -179.0), (2, 0.0, 170.0), (3, 0.0, -160.0), (4, 10.0, 180.0)], "id int, lat double, lon double")
    found = {r.id: r.neighbor_id for r in nearest_neighbour(points, "id").collect()}
    assert found == {1: 4, 2: 1, 3: 1, 4: 1}
