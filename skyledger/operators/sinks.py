"""Writing tables: create-if-absent, typed insert, append, replace, views, merges.

Targets are catalog tables (parquet).  Appends are single Spark jobs, so a
failed append adds no rows.  Replacements build the new table under a
temporary name first and swap only after it is complete, so a failed rebuild
keeps the old table.  A replaced table stays under another name: dropping data
that an earlier run wrote is left to its owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.session import fresh_path
from skyledger.sources.tables import read_or_empty


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when the catalog holds ``name`` (an empty table counts)."""
    return spark.catalog.tableExists(name)


def ensure_table(spark: SparkSession, name: str, ddl: str) -> bool:
    """Create ``name`` with schema ``ddl`` when absent; return True if created.

    An existing table is left untouched, whatever its schema or rows.
    """
    if table_exists(spark, name):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet")
    return True


def quarantine(df: DataFrame, path: str) -> None:
    """Add rejected rows (with their reason) to the quarantine table at ``path``.

    The table is cut by ``day``, the date on which a row landed (NULL where
    unknown).  Rows that it holds already aren't added again, so a repeated load
    leaves it as it is; only the days of the new rows are searched for them.  All
    writers of one table use the same columns.
    """
    spark = df.sparkSession
    if "day" not in df.columns:
        df = df.withColumn("day", F.lit(None).cast("date"))
    found = fresh_path(spark, "rejects")
    df.distinct().write.parquet(found)  # finding them may take long: do it once
    rejects = spark.read.parquet(found)
    days = [r.day for r in rejects.select("day").distinct().collect()]
    stored = read_or_empty(spark, path, rejects.schema).where(F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() if None in days else F.lit(False)))
    rejects.subtract(stored.select(*rejects.columns)).write.mode("append").partitionBy("day").parquet(path)


def loses_digits(source: T.DataType, target: T.DataType) -> bool:
    """Whether a cast between these number types could round a value."""
    fractional = isinstance(source, (T.FractionalType, T.DecimalType))
    return source != target and fractional and isinstance(target, (T.IntegralType, T.DecimalType))


def conform(df: DataFrame, schema: T.StructType, strict_text: dict[str, int] | None = None) -> DataFrame:
    """Select the target's columns by name and cast to its types.

    Omitted columns become NULL; a column the target lacks raises.  Casts
    are ANSI (a bad value fails the job).  A number that the target's type
    can't hold exactly fails the job, as does text longer than its limit in
    ``strict_text``.
    """
    target = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in target]
    if unknown:
        raise ValueError(f"columns not in target table: {unknown}")
    cols = []
    for f in schema.fields:
        source = F.col(f.name) if f.name in df.columns else F.lit(None)
        value = source.cast(f.dataType)
        if f.name in df.columns and loses_digits(df.schema[f.name].dataType, f.dataType):
            kept = value.cast(df.schema[f.name].dataType).eqNullSafe(source)
            value = F.when(kept, value).otherwise(F.raise_error(F.concat(
                F.lit(f"{f.name} can't be stored as {f.dataType.simpleString()}: "), source.cast("string"))))
        limit = (strict_text or {}).get(f.name)
        if limit is not None:
            value = F.when(F.length(value) > limit, F.raise_error(
                F.lit(f"{f.name} longer than {limit} characters"))).otherwise(value)
        cols.append(value.alias(f.name))
    return df.select(*cols)


def add_columns(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Give a table the columns of ``schema`` that it lacks; they are NULL in its rows."""
    known = {c.lower() for c in spark.table(name).columns}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")


def append_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append by column name, creating the table on first write.

    Duplicates are kept; target columns missing from ``df`` become NULL; a
    column the target lacks fails the append before anything is written.
    """
    if not table_exists(spark, name):
        df.write.format("parquet").saveAsTable(name)
        return
    conform(df, spark.table(name).schema).write.mode("append").insertInto(name)


def insert_typed(spark: SparkSession, df: DataFrame, name: str,
                 text_limits: dict[str, int]) -> None:
    """Insert a batch into a typed table, all or nothing, with text length checks.

    The batch is cast to the target's types and checked in the same job that
    writes it; any failed cast or over-long text fails the job, and a failed
    append job commits no files, so the table is unchanged.
    """
    schema = spark.table(name).schema
    conform(df, schema, text_limits).write.mode("append").insertInto(name)


def replace_tables(spark: SparkSession, models: dict[str, Callable[[dict[str, DataFrame]], DataFrame]]) -> dict[str, str]:
    """Replace the rows and schemas of several tables together.

    ``models`` gives for each table a function that gets the new tables made so
    far, by name, and returns its rows.  All are written under temporary names
    first.  The old tables are then renamed aside; if any new one can't take its
    name, they get theirs back.  Returns the old tables' new names, for their
    owner to drop.
    """
    run = uuid.uuid4().hex[:8]

    def other(name: str, kind: str) -> str:
        db, _, table = name.rpartition(".")
        return f"{db + '.' if db else ''}_{table}_{kind}_{run}"

    aside: dict[str, str] = {}
    placed: list[str] = []
    try:
        made: dict[str, DataFrame] = {}
        for name, build in models.items():
            build(made).write.format("parquet").saveAsTable(other(name, "new"))
            made[name] = spark.table(other(name, "new"))
        for name in models:
            if table_exists(spark, name):
                spark.sql(f"ALTER TABLE {name} RENAME TO {other(name, 'old')}")
                aside[name] = other(name, "old")
            spark.sql(f"ALTER TABLE {other(name, 'new')} RENAME TO {name}")
            placed.append(name)
    except Exception:
        for name in placed:
            spark.sql(f"ALTER TABLE {name} RENAME TO {other(name, 'new')}")
        for name, old in aside.items():
            spark.sql(f"ALTER TABLE {old} RENAME TO {name}")
        for name in models:
            spark.sql(f"DROP TABLE IF EXISTS {other(name, 'new')}")
        raise
    return aside


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> str | None:
    """Full load: replace rows and schema of ``name`` with ``df``, or leave it as it is if that fails.

    Returns the old table's new name, None if there was none, for its owner to
    drop.
    """
    return replace_tables(spark, {name: lambda made: df}).get(name)


def materialize_view(spark: SparkSession, name: str, df: DataFrame | None = None,
                     sql: str | None = None) -> None:
    """Publish a query as a view; later appends to its sources show through.

    With ``sql`` a persistent catalog view is created; with a DataFrame a
    session view (the DataFrame's plan re-reads its sources on every use).
    """
    if sql is not None:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    else:
        df.createOrReplaceTempView(name)


def materialize_table(spark: SparkSession, df: DataFrame, name: str) -> str | None:
    """Store a query result as a table, rebuilt whole on each run; returns what ``replace_table`` does."""
    return replace_table(spark, df, name)
