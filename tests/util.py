"""Cross-check a Spark query against the same query in DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows, cols) -> list[tuple]:
    out = [tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols))
           for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark, sf_dir: str, fn, sql: str) -> tuple[bool, str]:
    df = fn(spark, sf_dir)
    cols, drows = duckdb_rows(sf_dir, sql)
    srows = [r.asDict() for r in df.select(*cols).collect()]
    a, b = normalized(srows, cols), normalized([dict(zip(cols, r)) for r in drows], cols)
    if a == b:
        return True, f"{len(a)} rows equal"
    diff = [x for x in a if x not in set(b)][:3], [x for x in b if x not in set(a)][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {diff[0]}; only duckdb {diff[1]}"


def compare_with_duckdb(spark, sf_dir, fn, sql):
    ok, msg = compare(spark, sf_dir, fn, sql)
    assert ok, msg
