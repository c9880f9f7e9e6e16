"""Local wall-clock times.

Readings carry local time as text (``yyyy-MM-dd H:mm``, one- or two-digit
hour) plus a separate zone name, so every parsed time is a zoneless
``timestamp_ntz``; nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})$"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_local_time(c: Column) -> Column:
    """``yyyy-MM-dd H:mm`` text to timestamp_ntz; anything else gives NULL."""
    def part(i: int) -> Column:
        return F.regexp_extract(c, _LOCAL_TIME, i).cast("int")

    matched = c.rlike(_LOCAL_TIME)
    return F.when(
        matched,
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)),
    )


def cast_timestamp(c: Column, what: str = "time") -> Column:
    """Strict cast of local time text: NULL stays NULL, bad text fails the query."""
    parsed = parse_local_time(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a yyyy-MM-dd H:mm time: "), c)),
    ).otherwise(parsed).cast("timestamp_ntz")


def epoch_to_local_time(epoch: Column, tz: Column) -> Column:
    """Epoch seconds to the wall-clock time of zone ``tz`` (NULL zone: NULL)."""
    utc_wall = F.timestamp_add("SECOND", epoch, F.expr(_EPOCH_NTZ))
    return F.when(tz.isNotNull(), F.convert_timezone(F.lit("UTC"), tz, utc_wall))
