"""Compare a Spark DataFrame with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_differ(spark_rows, sql_rows, rel: float = 1e-9, limit: int = 5):
    """Return a list of differences between two row multisets (empty when equal)."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in sql_rows], key=_key)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}"]
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            out.append(f"spark {x}\n   sql {y}")
            if len(out) >= limit:
                break
    return out


def compare(df, con, sql: str, rel: float = 1e-9):
    """Differences between a Spark DataFrame and the rows of ``sql``."""
    spark_rows = [tuple(r) for r in df.collect()]
    sql_rows = con.execute(sql).fetchall()
    return rows_differ(spark_rows, sql_rows, rel)
