"""Comparing a Spark result with the reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb

from scholarmail.operators.reference_sql import reference_sql
from scholarmail.schemas import TABLE_NAMES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row: tuple):
    """Sort on the exact columns first, floats (rounded) last, so engine rounding rarely reorders rows."""
    exact = tuple((0, "") if v is None else (1, str(v)) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 6) for v in row if isinstance(v, float))
    return exact, approx


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (float, int)) and isinstance(b, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(got: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
                     rel: float = 1e-9) -> None:
    """Both results hold the same columns and the same multiset of rows (floats within ``rel``)."""
    cols, g = got
    ecols, e = expected
    assert cols == ecols, f"columns differ: {cols} vs {ecols}"
    g = sorted(g, key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in e], key=_key)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs reference {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel), f"row {i} column {c}: spark {x!r} vs reference {y!r}\n{a}\n{b}"


def assert_matches_reference(spark_df, folder: str, name: str, rel: float = 1e-9) -> None:
    assert_same_rows(spark_rows(spark_df), duck_rows(folder, reference_sql(name)), rel)
