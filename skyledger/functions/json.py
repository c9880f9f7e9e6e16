"""JSON documents as Spark variants.

A landed body is parsed once with ``try_parse_json`` (malformed text gives
NULL instead of failing the job) and fields are then read by path with
``variant_get``.  A variant read distinguishes a *missing* key (SQL NULL) from
an explicit JSON ``null`` (a variant null), which strict loaders need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_document(body: Column) -> Column:
    """Parse JSON text to a variant; malformed text gives NULL."""
    return F.try_parse_json(body)


def with_parsed(df: DataFrame, body: str = "body", name: str = "_doc") -> DataFrame:
    """Add the parsed document as column ``name``, computed once per row.

    The parse sits under a one-element generator, so filters on fields of
    the document cannot be pushed below it (pushing them would repeat the
    parse for every field the filter reads).
    """
    return df.select("*", F.explode(F.array(parse_document(F.col(body)))).alias(name))


def _path(*steps: str | int) -> str:
    out = "$"
    for s in steps:
        if isinstance(s, int):
            out += f"[{s}]"
        elif s.replace("_", "").isalnum():
            out += f".{s}"
        else:
            out += f"['{s}']"
    return out


def json_path(*steps: str | int) -> str:
    """Variant path text for a sequence of keys and array indexes."""
    return _path(*steps)


def json_has(doc: Column, *steps: str | int) -> Column:
    """True when every step of the path exists (an explicit null counts)."""
    return _has(doc, _path(*steps))


def _has(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant").isNotNull()


#: Type in which numbers are read that become whole ones.
NUMBER = "decimal(38,18)"


def whole_number(value: Column, dtype: str) -> Column:
    """A ``NUMBER`` rounded to ``dtype``; NULL where that can't hold it."""
    return F.round(value).try_cast(dtype)


def json_value(doc: Column, dtype: str, *steps: str | int) -> Column:
    """Value at path cast to ``dtype``; missing, null or unconvertible gives NULL.

    Integral types accept numbers written with a fraction (``65.0``), rounded, and
    keep every digit of whole ones.
    """
    path = _path(*steps)
    if dtype in ("int", "bigint"):
        return whole_number(F.try_variant_get(doc, path, NUMBER), dtype)
    return F.try_variant_get(doc, path, dtype)


def extract_path(doc: Column, *steps: str | int, dtype: str = "double") -> tuple[Column, Column]:
    """(present, value) for a path: present is true when every step exists."""
    return _has(doc, _path(*steps)), json_value(doc, dtype, *steps)
