"""Dimensional-model building blocks: distinct members, key lookups, dense ids.

Dense numbering (``global_row_number``) never funnels rows through a single
partition: rows are range-partitioned on the full sort order, each partition
is sorted locally and checkpointed once, and a per-partition count (one row
per partition, so its size is bounded by the partition count) supplies each
partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import use_shared_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def distinct_members(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL counts as one value."""
    return df.select(*cols).distinct()


def lookup_key(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
               key: str) -> DataFrame:
    """Inner equi-join adding ``dim[key]``: NULLs never match; many matches fan out.

    ``on`` pairs (column of df, column of dim).  Join strategy is left to
    Spark: AQE broadcasts the dimension when its measured size allows and
    splits skewed keys otherwise.
    """
    d = dim.select(*[F.col(b).alias(f"_k{i}") for i, (_, b) in enumerate(on)], F.col(key))
    cond = [df[a] == d[f"_k{i}"] for i, (a, _) in enumerate(on)]
    return df.join(d, cond, "inner").drop(*[f"_k{i}" for i in range(len(on))])


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rn",
                      offset: Column | int = 0) -> DataFrame:
    """Number all rows ``offset+1 .. offset+N`` by ``order``, without gaps.

    ``order`` must be a total order up to identical rows (ties between
    different rows would make the numbering arbitrary).  The result has the
    columns of ``df`` followed by ``name``.
    """
    cols = df.columns
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range bounds are sampled with a per-run seed, so the partitioning must be
    # computed once: the tagged rows are checkpointed to the shared folder and
    # both the counts and the numbering read that one copy.
    use_shared_checkpoint_dir(df.sparkSession)
    tagged = (
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    base = offset if isinstance(offset, Column) else F.lit(offset)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .select(*cols, (base.cast("bigint") + F.col("_offset") + F.col("_local") + 1)
                .cast("bigint").alias(name))
    )


def assign_serial_ids(batch: DataFrame, existing: DataFrame | None, order: Sequence[Column],
                      id_col: str = "id") -> DataFrame:
    """Ids continuing after the largest id already stored (0 if none).

    Only the id column of ``existing`` is read; its maximum is one partial
    aggregate.  New ids are dense, distinct and increase along ``order``.
    """
    if existing is None:
        start = 0
    else:
        start = existing.agg(F.max(id_col)).first()[0] or 0
    numbered = global_row_number(batch, order, name=id_col, offset=int(start))
    return numbered.select(id_col, *[c for c in batch.columns if c != id_col])
