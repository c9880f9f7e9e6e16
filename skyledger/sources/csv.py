"""CSV exports read from their lines, with pandas-like conventions.

Files are read from a path, or given as lines ``(file_id, line_no, line)``.  Splitting, unquoting,
NA handling and type inference are JVM-side expressions: fields split on
commas outside double quotes, a doubled quote inside a quoted field stands
for one quote, empty fields and ``NA`` are NULL, a column is bigint when
every value is an integer, double when every value is a number, else text
(date-like text stays text).  Lines with more fields than the header are
left out (and reported by :func:`quarantine_lines`); lines with fewer are
padded with NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import fresh_path

# One field after its comma: commas inside quotes belong to it, and an open quote runs to the end.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NA_TOKENS = ["", "NA"]


def raw_fields(line: Column) -> Column:
    """The fields of one CSV line as written (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip surrounding quotes and undouble inner quotes; NA tokens become NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(value)


def ends_inside_quotes(line: Column) -> Column:
    """True when the line leaves a quoted field open (odd number of quotes)."""
    return (F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2 == 1


def split_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their raw fields, field count and header field count."""
    lines = lines.dropDuplicates(["file_id", "line_no"])
    nonblank = lines.where(F.trim(F.col("line")) != "")
    split = nonblank.withColumn("_raw", raw_fields(F.col("line")))
    headers = (split.where(F.col("line_no") == 1)
               .select("file_id", F.size("_raw").alias("expected")))
    return (split.where(F.col("line_no") > 1)
            .join(headers, "file_id")
            .withColumn("fields", F.size("_raw")))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the header, or that end inside quotes."""
    split = split_lines(lines)
    return (split.where((F.col("fields") != F.col("expected")) | ends_inside_quotes(F.col("line")))
            .select("file_id", "line_no", F.col("fields").cast("int"),
                    F.col("expected").cast("int")))


def header_names(lines: DataFrame) -> list[str]:
    """Column names from line 1; all selected files must share one header."""
    heads = (lines.where(F.col("line_no") == 1)
             .select(F.transform(raw_fields(F.col("line")), unquote).alias("h"))
             .distinct().collect())
    if len(heads) != 1:
        raise ValueError(f"files do not share one header: {[h.h for h in heads]}")
    return list(heads[0].h)


def with_types(values: DataFrame, names: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Cast text columns to bigint or double where all their values allow it; other columns stay as they are."""
    # One aggregate decides each column's type from all of its non-NULL values.
    probe = values.agg(*[
        F.struct(F.bool_and(F.col(f"`{n}`").rlike(_INTEGER)).alias("i"), F.bool_and(F.col(f"`{n}`").rlike(_NUMBER)).alias("d")).alias(n)
        for n in names]).first()
    kinds = {n: "bigint" if probe[n]["i"] else "double" if probe[n]["d"] else "string" if probe[n]["d"] is False
             else (types or {}).get(n, "string") for n in names}
    return values.select(*(F.col(f"`{c}`").cast(kinds[c]).alias(c) if c in kinds else F.col(c) for c in values.columns))


def read_csv_lines(lines: DataFrame, file_ids: list[int] | None = None) -> DataFrame:
    """Typed rows of the selected CSV files (all files when ``file_ids`` is None)."""
    if file_ids is not None:
        lines = lines.where(F.col("file_id").isin(file_ids))
    names = header_names(lines)
    kept = split_lines(lines).where(F.col("fields") <= F.col("expected"))
    values = kept.select(*[unquote(F.get(F.col("_raw"), i)).alias(n)
                           for i, n in enumerate(names)])
    return with_types(values, names)


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Non-blank lines of all files under ``path`` with their file's name and first line.

    ``file`` is the name without its extension; ``fields`` and ``names`` are the
    fields of the line and of its file's first line.  However a file is split
    among tasks, its first line is the first one of its first block.
    """
    text = (spark.read.option("recursiveFileLookup", True).text(path)
            .select("_metadata.file_path", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"),
                    F.regexp_replace("value", "^\ufeff|\r$", "").alias("line")))
    stored = fresh_path(spark, "csv_lines")
    text.write.parquet(stored)  # line ids hold for one reading of the files only
    lines = spark.read.parquet(stored)
    first = lines.where("block = 0").groupBy("file_path").agg(F.min("id").alias("first"), F.min_by("line", "id").alias("header"))
    name = F.regexp_extract(F.url_decode(F.regexp_replace("file_path", r"\+", "%2B")), r"([^/]*?)(\.[^./]*)?$", 1)
    return (lines.join(first, "file_path").where((F.col("id") != F.col("first")) & (F.trim("line") != ""))
            .select(name.alias("file"), "line", raw_fields(F.col("line")).alias("fields"),
                    F.transform(raw_fields(F.col("header")), unquote).alias("names")))


def overlong_lines(lines: DataFrame) -> DataFrame:
    """Lines with more fields than their file's header, as ``file_lines`` gives them."""
    return lines.where(F.size("fields") > F.size("names")).select("file", "line")


def typed_rows(lines: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """One row per line of ``file_lines``, columns matched by name over all files.

    A column that a file lacks is NULL there, as are the fields that a short line
    lacks; lines with too many fields are left out.  Columns come in the order in
    which the files name them, after ``file``.  ``types`` gives the type of columns
    that hold no value in any file; without it they are text.
    """
    headers = [r.names for r in lines.select("names").distinct().collect()]  # a few kinds of files, however many files
    names = list(dict.fromkeys(n for h in sorted(headers, key=lambda h: (-len(h), h)) for n in h if n))
    if "file" in names:
        raise ValueError("a column named 'file' would hide the name of the file")
    place = {n: F.array_position("names", F.lit(n)).cast("int") for n in names}
    values = lines.where(F.size("fields") <= F.size("names")).select(
        "file", *(F.when(place[n] > 0, unquote(F.get("fields", place[n] - 1))).alias(n) for n in names))
    return with_types(values, names, types)


def read_csv(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """Typed rows of every headed CSV file under ``path``, with the name of its file."""
    return typed_rows(file_lines(spark, path), types)
