"""Column expressions shared by the text operators; all stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK = 256


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``.

    Naming an expensive expression inside a lambda would otherwise evaluate it
    again for each element.
    """
    return F.transform(F.array(value), body)[0]


def running_totals(sizes: Column) -> Column:
    """For each element of an array of longs, the sum of those before it.

    Totals are built in blocks, so the work stays near linear in long arrays.
    """
    zero = F.array(F.lit(0).cast("long"))

    def add(totals: Column, size: Column) -> Column:
        return F.concat(totals, F.array(F.element_at(totals, -1) + size))

    def blocks(items: Column) -> Column:
        count = F.ceil(F.size(items) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(1), count),
                           lambda b: F.aggregate(F.slice(items, (b - 1) * BLOCK + 1, BLOCK), zero, add))

    def shifted(parts: Column) -> Column:
        starts = F.aggregate(parts, zero, lambda t, part: add(t, F.element_at(part, -1)))
        return let(starts, lambda s: F.flatten(F.transform(
            parts, lambda part, b: F.transform(F.slice(part, 1, F.size(part) - 1), lambda x: x + s[b]))))

    return let(sizes, lambda items: F.when(F.size(items) > 0, let(blocks(items), shifted))
               .otherwise(F.array().cast("array<bigint>")))


def match_spans(text: Column, pattern: str, *signs: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` with their places.

    Returns an array of (start, end, match), counted in code points with the
    end exclusive; empty when nothing matches.  The pattern must not match the
    empty string.  Where every match has one of ``signs`` in it, naming them
    spares texts without any the regular expression.
    """
    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g).cast("long"))

        def spans(gap: Column) -> Column:
            sizes = F.zip_with(F.slice(gap, 1, F.size(found)), found, lambda g, m: g + F.length(m))
            return F.zip_with(F.zip_with(running_totals(sizes), gap, lambda t, g: t + g), found,
                              lambda start, m: F.struct(start.alias("start"), (start + F.length(m)).alias("end"),
                                                        m.alias("match")))

        return F.filter(let(gaps, spans), lambda s: s["match"].isNotNull())

    nothing = F.array().cast("array<struct<start:bigint,end:bigint,match:string>>")
    worth = reduce(lambda a, b: a | b, [F.contains(text, F.lit(s)) for s in signs] or [F.lit(True)])
    return F.when(worth & text.rlike(pattern),
                  let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)).otherwise(nothing)
