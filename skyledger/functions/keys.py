"""Deterministic surrogate keys.

KEY(v1, ..., vn) is the lower-case hex MD5 of the values printed as text and
joined by ``-``, with NULL printed as empty text (so NULL and '' collide, as
in the dimensional models this library reproduces).  Doubles print in plain
decimal, without exponent or trailing zeros: 27, 0.0005, 85.3167.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCIENTIFIC = r"^-?(\d)\.(\d+)E(-?\d+)$"


def plain_number_text(c: Column) -> Column:
    """Print a double in plain decimal: no exponent, no trailing zeros, every digit kept."""
    text = c.cast("string")
    mantissa = F.regexp_replace(F.concat(F.regexp_extract(text, _SCIENTIFIC, 1), F.regexp_extract(text, _SCIENTIFIC, 2)), "0+$", "")
    exponent = F.regexp_extract(text, _SCIENTIFIC, 3).try_cast("int")
    large = F.concat(F.rpad(F.substring(mantissa, F.lit(1), exponent + 1), exponent + 1, F.lit("0")), F.lit("."),
                     F.substring(mantissa, exponent + 2, F.length(mantissa)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), mantissa)
    spread = F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), F.when(exponent >= 0, large).otherwise(small))
    plain = F.regexp_replace(F.when(text.rlike(_SCIENTIFIC), spread).otherwise(text), r"(\.\d*?)0+$", "$1")
    plain = F.regexp_replace(plain, r"\.$", "")
    return F.when(c == 0, F.lit("0")).when(F.isnan(c) | c.isin(float("inf"), float("-inf")), text).otherwise(plain)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a value of type ``dtype`` as used inside a key."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_number_text(c.cast("double"))
    if isinstance(dtype, T.DecimalType):
        return F.regexp_replace(c.cast("string"), r"(\.\d*?)0+$|\.$", "$1")
    return c.cast("string")


def surrogate_key(df: DataFrame, *names: str) -> Column:
    """MD5 key over the named columns of ``df``, typed by ``df``'s schema."""
    parts = [
        F.coalesce(value_text(F.col(n), df.schema[n].dataType), F.lit(""))
        for n in names
    ]
    return F.md5(F.concat_ws("-", *parts))
