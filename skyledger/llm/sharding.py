"""Cut a table into shards along a Hilbert curve through its metadata.

Each dimension (a number, date or text) is cut into cells of about equal row
counts, the cells of a row give its place on the curve, and runs of equal length
of the rows in that order become shards.  A shard then spans a small box in all
dimensions at once, so readers that filter on any of them skip most files.

Nulls lie in the first cell.  Rows in one place are ordered by the tie columns,
so a place that holds a large share of the rows is cut like any other.  Repeated
rows stay; an empty table gives an empty result.  Input columns named ``curve``,
``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.expressions import let
from skyledger.operators.dimensional import global_row_number

PREFIX = 7  # bytes of a text that fit a positive long


def _rotate(value: int, by: int, width: int) -> int:
    """Rotate the low ``width`` bits to the left."""
    by %= width
    return (value << by | value >> (width - by)) & ((1 << width) - 1)


def curve_steps(dimensions: int) -> tuple[list[int], list[int]]:
    """How a Hilbert curve passes through the halves of each dimension.

    A state is the corner where the curve enters a cube and the direction in
    which it leaves.  For state ``s`` and half ``h`` (one bit a dimension), entry
    ``s << dimensions | h`` of the lists holds the half's number along the curve,
    and the state of the curve within it.
    """
    halves = 1 << dimensions

    def gray(n: int) -> int:
        return n ^ n >> 1

    def entry(n: int) -> int:
        return gray((n - 1) // 2 * 2) if n else 0

    def direction(n: int) -> int:
        odd = n if n % 2 else n - 1
        return (~odd & odd + 1).bit_length() - 1 if n else 0  # trailing ones

    numbers, states = [], []
    place = {gray(n): n for n in range(halves)}
    for state in range(halves * dimensions):
        corner, axis = divmod(state, dimensions)
        for half in range(halves):
            n = place[_rotate(half ^ corner, dimensions - axis - 1, dimensions)]
            inner = corner ^ _rotate(entry(n), axis + 1, dimensions)
            numbers.append(n)
            states.append(inner * dimensions + (axis + direction(n) + 1) % dimensions)
    return numbers, states


def curve_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point whose cells are numbers of ``bits`` bits."""
    n = len(cells)
    numbers, states = (F.array(*(F.lit(x) for x in table)) for table in curve_steps(n))

    def along(point: Column) -> Column:
        def half(level: int) -> Column:
            return sum((F.shiftright(point[i], level).bitwiseAND(1) * (1 << i) for i in range(n)), F.lit(0))

        def step(path: Column, half: Column) -> Column:
            at = path["state"] * (1 << n) + half
            return F.struct((path["index"] * (1 << n) + F.get(numbers, at)).alias("index"), F.get(states, at).alias("state"))

        start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
        return F.aggregate(F.array(*(half(level) for level in reversed(range(bits)))), start, step)["index"]

    return let(F.array(*cells), along)


def _as_numbers(table: DataFrame, dimensions: list[str]) -> dict[str, Column]:
    """Each dimension as a number that keeps its order: of a text, the bytes after the start that all texts share."""
    texts = [d for d in dimensions if isinstance(table.schema[d].dataType, T.StringType)]
    ends = table.agg(*(f(F.col(f"`{d}`")) for d in texts for f in (F.min, F.max))).first() if texts else ()
    found = {d: F.col(f"`{d}`") for d in dimensions}
    for d, low, high in zip(texts, ends[::2], ends[1::2]):
        shared = len(os.path.commonprefix([(low or "").encode(), (high or "").encode()]))
        after = F.substring(F.encode(found[d], "UTF-8"), shared + 1, PREFIX)
        found[d] = F.conv(F.rpad(F.hex(after), 2 * PREFIX, "0"), 16, 10).cast("long")
    for d in dimensions:
        if isinstance(table.schema[d].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            found[d] = F.unix_seconds(found[d].cast("timestamp"))
    return found


def cells_of(table: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """For each dimension the number of a row's cell, from 0 to 2 to the power of ``bits`` less one."""
    numbers = _as_numbers(table, dimensions)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = table.agg(*(F.percentile_approx(numbers[d], shares).alias(f"_{i}") for i, d in enumerate(dimensions))).first()

    def cell(number: Column, bounds: list | None) -> Column:
        limits = F.array(*(F.lit(b) for b in bounds or [0]))
        return let(number, lambda x: F.size(F.filter(limits, lambda b: F.coalesce(b < x, F.lit(False)))))

    return [cell(numbers[d], bounds) for d, bounds in zip(dimensions, found)]


def shard_by_curve(table: DataFrame, dimensions: list[str], shards: int, ties: list[str], bits: int = 5) -> DataFrame:
    """Add each row's place on the ``curve``, its ``shard`` and its ``slot`` there, both counted from 0.

    The row counts of any two shards differ by one at most.  ``ties`` order rows
    of one place; rows that agree in these, too, should be equal.
    """
    kept = [F.col(f"`{c}`") for c in table.columns if c.lower() not in ("curve", "shard", "slot", "_place")]
    placed = table.select(*kept, curve_index(cells_of(table, dimensions, bits), bits).alias("curve"))
    order = [F.col("curve"), *(F.col(f"`{c}`").asc_nulls_last() for c in ties)]
    rows = F.lit(table.count()).cast("long")
    before = F.col("_place") - 1
    shard = F.call_function("div", before * shards, rows)
    first = F.call_function("div", shard * rows + (shards - 1), F.lit(shards).cast("long"))
    return (global_row_number(placed, order, name="_place")
            .select(*kept, "curve", shard.cast("int").alias("shard"), (before - first).alias("slot")))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to a folder of its own, its rows in the curve's order."""
    rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    rows.write.partitionBy("shard").parquet(folder)
