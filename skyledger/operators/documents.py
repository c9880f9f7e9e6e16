"""Validating and flattening landed weather-service documents.

Landed documents are rows ``(doc_id, ..., status, body)``.  Each body is
parsed once into a variant; checks and field reads are JVM-side variant
expressions, so validation, explode and projection run in one narrow stage
with no Python and no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json import NUMBER, json_has, json_path, json_value, whole_number, with_parsed
from skyledger.functions.times import epoch_to_local_time, parse_local_time
from skyledger.plans.weather import (
    AIR_QUALITY_FIELDS,
    CURRENT_FIELDS,
    CURRENT_LOCATION_FIELDS,
    HOUR_FIELDS,
    LOCATION_FIELDS,
)

_DOC = "_doc"


def _hour_type(unread: bool = False) -> str:
    """The 33 read keys of an hour as a struct, so that an hour is gone through once and not once for every key.

    ``unread`` leaves their values as they are, so that an explicit null differs from a missing key.
    """
    parts: dict[str, list[str]] = {}
    for _, path, dtype in HOUR_FIELDS:
        kind = "variant" if unread else NUMBER if dtype == "bigint" else dtype
        parts.setdefault(path[0], []).append(": ".join([*path[1:], kind]))
    return "struct<" + ", ".join(f"{key}: {found[0] if ': ' not in found[0] else 'struct<' + ', '.join(found) + '>'}"
                                 for key, found in parts.items()) + ">"


def accepted_before(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed document to rows whose ``accepted`` an earlier check has set, without checking them again."""
    return with_parsed(docs, body, _DOC)


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _read(doc: Column, base: tuple, path: tuple, dtype: str) -> Column:
    if dtype == "local_time":
        return parse_local_time(json_value(doc, "string", *base, *path))
    return json_value(doc, dtype, *base, *path)


# ---------------------------------------------------------------- history ---

_FIRST_DAY_HOURS = ("forecast", "forecastday", 0, "hour")


def with_history_checks(docs: DataFrame, body: str = "body", status: str = "status") -> DataFrame:
    """Add ``accepted``, ``reason``, ``hours`` and the parsed document.

    A day-of-history document is accepted when the status is 200, the body is
    valid JSON, ``location`` holds the eight location keys, ``forecastday``
    is non-empty and every hour of the first day holds all 33 read keys
    (explicit nulls allowed).  ``reason`` is the first failing check:
    status, malformed_json, missing_location_key, no_forecastday,
    missing_hour_key.  ``hours`` is the first day's hour count when accepted.
    """
    parsed = with_parsed(docs, body, _DOC)
    doc = F.col(_DOC)
    location_ok = _all([json_has(doc, "location", *p) for _, p, _ in LOCATION_FIELDS])
    # days are only counted: as booleans they are NULL, but cost no copy of their hours
    days = F.try_variant_get(doc, json_path("forecast", "forecastday"), "array<boolean>")
    hours = F.try_variant_get(doc, json_path(*_FIRST_DAY_HOURS), f"array<{_hour_type(unread=True)}>")
    hour_ok = F.coalesce(
        F.forall(hours, lambda h: _all([reduce(Column.getField, p, h).isNotNull() for _, p, _ in HOUR_FIELDS])),
        F.lit(False),
    )
    reason = (
        F.when(F.col(status).isNull() | (F.col(status) != 200), F.lit("status"))
        .when(doc.isNull(), F.lit("malformed_json"))
        .when(~location_ok, F.lit("missing_location_key"))
        .when(F.coalesce(F.size(days), F.lit(-1)) <= 0, F.lit("no_forecastday"))
        .when(~hour_ok, F.lit("missing_hour_key"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("hours", F.when(F.col("accepted"), F.size(hours).cast("bigint")))
    )


def validate_history(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, accepted, reason, hours."""
    return with_history_checks(docs).select("doc_id", "accepted", "reason", "hours")


def explode_history(checked: DataFrame, keep: list[str] | None = None, position: str | None = None) -> DataFrame:
    """One row per hour of the first forecast day of each accepted document.

    ``checked`` comes from :func:`with_history_checks`.  Output columns are
    ``keep`` (carried from the document row), the eight location fields and
    the 33 hourly fields in raw-table order; later forecast days and extra
    keys are ignored, an empty hour array yields no rows.  ``position`` names a
    further column for an hour's place in its array.
    """
    keep = keep or []
    doc = F.col(_DOC)
    loc = [_read(doc, ("location",), p, t).alias(n) for n, p, t in LOCATION_FIELDS]
    hours = F.try_variant_get(doc, json_path(*_FIRST_DAY_HOURS), f"array<{_hour_type()}>")
    per_hour = [(whole_number(F.col(".".join(("_hour", *p))), t) if t == "bigint" else F.col(".".join(("_hour", *p)))).alias(n)
                for n, p, t in HOUR_FIELDS]
    place = [position] if position else []
    kept = [*keep, *(n for n, _, _ in LOCATION_FIELDS)]
    return (
        checked.where(F.col("accepted"))
        .select(*keep, *loc, _DOC)  # apart from the explode, which would read the location again for every hour
        .select(*kept, F.posexplode(hours).alias(*place, "_hour") if place else F.explode(hours).alias("_hour"))
        .select(*kept, *per_hour, *place)
    )


def rejected(checked: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rejected documents with their reason and the UTC day on which they landed, for a quarantine table."""
    landed = F.unix_seconds("fetched_at") if "fetched_at" in checked.columns else F.lit(None).cast("bigint")
    day = F.date_from_unix_date(F.floor(landed / 86400).cast("int")).alias("day")
    return checked.where(~F.col("accepted")).select("doc_id", *(extra or []), "reason", day)


# ---------------------------------------------------------------- current ---


#: Local times that can be worked out from the epoch of the same name.
_LOCAL_TIMES = ("localtime", "last_updated")


def with_current_checks(docs: DataFrame, air_quality: bool = True, body: str = "body", status: str = "status",
                        from_epoch: bool = False) -> DataFrame:
    """Add ``accepted``, ``reason`` and the parsed document for current readings.

    Accepted: status 200, valid JSON, every location and current key read
    present (explicit nulls allowed), and both local times parse.  With
    ``air_quality``, an ``air_quality`` object that is present must hold all
    eight of its keys; an absent one gives NULL columns.  With ``from_epoch``
    neither local time is read, so it may be missing or unreadable.
    Reasons in order: status, malformed_json, missing_key, bad_time.
    """
    parsed = with_parsed(docs, body, _DOC)
    doc = F.col(_DOC)
    keys = [json_has(doc, base, *p) for base, fields in (("location", CURRENT_LOCATION_FIELDS), ("current", CURRENT_FIELDS))
            for name, p, _ in fields if not (from_epoch and name in _LOCAL_TIMES)]
    if air_quality:
        aq = F.try_variant_get(doc, json_path("current", "air_quality"), "variant")
        aq_absent = aq.isNull() | F.is_variant_null(aq)
        keys.append(aq_absent | _all(
            [json_has(doc, "current", "air_quality", *p) for _, p, _ in AIR_QUALITY_FIELDS]))
    times_ok = (
        parse_local_time(json_value(doc, "string", "location", "localtime")).isNotNull()
        & parse_local_time(json_value(doc, "string", "current", "last_updated")).isNotNull()
    )
    if from_epoch:
        times_ok = F.lit(True)
    reason = (
        F.when(F.col(status).isNull() | (F.col(status) != 200), F.lit("status"))
        .when(doc.isNull(), F.lit("malformed_json"))
        .when(~_all(keys), F.lit("missing_key"))
        .when(~times_ok, F.lit("bad_time"))
    )
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def validate_current(docs: DataFrame, air_quality: bool = True) -> DataFrame:
    """One row per document: doc_id, accepted, reason."""
    return with_current_checks(docs, air_quality).select("doc_id", "accepted", "reason")


def flatten_current(checked: DataFrame, air_quality: bool = False, keep: list[str] | None = None,
                    from_epoch: bool = False) -> DataFrame:
    """One flat typed row per accepted current reading.

    34 columns (``name`` as location_name, ``temp_c/f`` as temperature_c/f,
    ``condition.text/code`` as condition_text/code, both local times parsed),
    plus the six pollutants and two indexes with ``air_quality``.  With
    ``from_epoch`` the local times are those of the epochs in the reading's zone.
    """
    doc = F.col(_DOC)
    cols = [_read(doc, ("location",), p, t).alias(n) for n, p, t in CURRENT_LOCATION_FIELDS]
    cols += [_read(doc, ("current",), p, t).alias(n) for n, p, t in CURRENT_FIELDS]
    if air_quality:
        cols += [_read(doc, ("current", "air_quality"), p, t).alias(n)
                 for n, p, t in AIR_QUALITY_FIELDS]
    flat = checked.where(F.col("accepted")).select(*(keep or []), *cols)
    if from_epoch:
        flat = flat.withColumns({c: epoch_to_local_time(F.col(f"{c}_epoch"), F.col("tz_id")) for c in _LOCAL_TIMES})
    return flat


# ------------------------------------------------------- generic flattening ---

_WHOLE = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _split_top(s: str) -> list[str]:
    """Split ``s`` on commas that are not nested inside ``<...>`` or ``(...)``."""
    parts, depth, cur = [], 0, []
    for ch in s:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if cur and "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


def variant_leaves(schema: str, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], str]]:
    """Leaf (path, Spark type) pairs of a ``schema_of_variant`` type string.

    Objects are descended into; arrays and mixed values stay whole (their
    JSON text).  Whole numbers map to bigint, other numbers to double.
    """
    schema = schema.strip()
    if schema.startswith("OBJECT<") and schema.endswith(">"):
        out = []
        for field in _split_top(schema[len("OBJECT<"):-1]):
            name, _, ftype = field.partition(":")
            out += variant_leaves(ftype, prefix + (name.strip().strip("`"),))
        return out
    if schema in _WHOLE or (schema.startswith("DECIMAL(") and schema.endswith(",0)")):
        return [(prefix, "bigint")]
    if schema in ("DOUBLE", "FLOAT") or schema.startswith("DECIMAL("):
        return [(prefix, "double")]
    if schema == "BOOLEAN":
        return [(prefix, "boolean")]
    if schema in ("STRING", "VOID"):
        return [(prefix, "string")]
    return [(prefix, "json")]


def with_records(docs: DataFrame, record_path: tuple, keep: list[str]) -> DataFrame:
    """Valid documents (status 200, parsable) exploded to one row per record."""
    records = F.try_variant_get(F.col(_DOC), json_path(*record_path), "array<variant>")
    return (with_parsed(docs.where(F.col("status") == 200), "body", _DOC)
            .where(F.col(_DOC).isNotNull())
            .select(*keep, _DOC, F.explode(records).alias("_rec")))


def normalize_records(records: DataFrame, keep: list[str], sep: str = "_") -> DataFrame:
    """Every leaf path of the records as a column named by its path.

    ``records`` comes from :func:`with_records`.  The column set is the union
    of leaf paths over all records (one aggregate pass infers it); a path
    missing in a record gives NULL.  Two paths that join to the same name
    raise ``ValueError``.
    """
    schema = records.agg(F.schema_of_variant_agg("_rec")).first()[0]
    leaves = variant_leaves(schema or "OBJECT<>")
    names = [sep.join(p) for p, _ in leaves]
    dupes = sorted({n for n in names if names.count(n) > 1} | (set(names) & set(keep)))
    if dupes:
        raise ValueError(f"flattened column names collide: {dupes}")
    rec = F.col("_rec")
    cols = []
    for (path, dtype), name in zip(leaves, names):
        if dtype == "json":
            value = F.to_json(F.try_variant_get(rec, json_path(*path), "variant"))
        else:
            value = json_value(rec, dtype, *path)
        cols.append(value.alias(name))
    return records.select(*keep, _DOC, *cols)


def attach_parent_fields(flat: DataFrame, fields: list[tuple[str, tuple, str]],
                         base: tuple = ("location",)) -> DataFrame:
    """Repeat parent-document fields on every child row, replacing same-named columns.

    Absent parent keys give NULL.  The parent document travels with each
    child row from the explode, so no join is needed.
    """
    doc = F.col(_DOC)
    added = {name: json_value(doc, dtype, *base, *path) for name, path, dtype in fields}
    kept = [c for c in flat.columns if c not in added and c != _DOC]
    return flat.select(*kept, *[v.alias(k) for k, v in added.items()])


def hour_key_paths(hour: Column) -> Column:
    """Dotted key paths of an hour object, two levels deep."""
    def leaves(entry: Column) -> Column:
        inner = F.try_variant_get(entry["value"], "$", "map<string,variant>")
        return F.coalesce(F.transform(F.map_keys(inner), lambda k: F.concat(entry["key"], F.lit("."), k)), F.array(entry["key"]))

    entries = F.map_entries(F.try_variant_get(hour, "$", "map<string,variant>"))
    return F.flatten(F.transform(entries, leaves))


def schema_drift(docs: DataFrame) -> DataFrame:
    """Hourly key paths that are extra or missing, with the documents concerned."""
    expected = [".".join(p) for _, p, _ in HOUR_FIELDS]
    hours = (with_records(docs, _FIRST_DAY_HOURS, ["doc_id"])
             .select("doc_id", hour_key_paths(F.col("_rec")).alias("_paths")))
    exp = F.array(*[F.lit(e) for e in expected])

    def found(paths: Column, kind: str) -> Column:
        return F.transform(paths, lambda p: F.struct(p.alias("path"), F.lit(kind).alias("kind")))

    differing = F.concat(found(F.array_except("_paths", exp), "extra"), found(F.array_except(exp, "_paths"), "missing"))
    return (hours.select("doc_id", F.inline(differing))
            .groupBy("path", "kind").agg(F.count_distinct("doc_id").alias("docs")))
