"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

import bagspark

SQL_ROOT = Path(bagspark.__file__).parent


def query_sql(name: str) -> str:
    """The SQL stored beside the query's code."""
    matches = list(SQL_ROOT.rglob(f"{name}.sql"))
    assert matches, f"no SQL for {name}"
    return matches[0].read_text()


def duckdb_rows(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(table_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if type(v).__name__ == "Decimal":
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _round_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((False, f"{x:.6g}"))
        else:
            out.append((x is None, str(x)))
    return tuple(out)


def compare(spark_df, sql: str, table_dir: str, tol: float = 1e-9) -> None:
    """Assert the Spark result equals the SQL result as a multiset of rows."""
    cols, expected = duckdb_rows(sql, table_dir)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_round_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_round_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e, tol), f"row differs:\n got {g}\n exp {e}"
