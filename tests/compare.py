"""Helpers to compare a Spark result with a DuckDB query stating the expected result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

SHEETS = ("indicator_detail", "indicator_totals", "school_ratings_wide", "district_ratings_wide")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SHEETS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "__int__") and not isinstance(v, str) and type(v).__name__ in ("int", "Decimal", "int64"):
        return int(v)
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(x, y, rel: float = 1e-9, abs_: float = 1e-7) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple((v is None, str(round(v, 3)) if isinstance(v, float) else str(v)) for v in row)


def diff(spark_rows, ref_rows, show: int = 5) -> str:
    """Empty string when equal as multisets (floats within a tolerance),
    else a short description of the rows that differ."""
    a = [tuple(_norm(v, 12) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, 12) for v in r) for r in ref_rows]
    if len(a) == len(b):
        sa, sb = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
        if all(_close(x, y) for x, y in zip(sa, sb)):
            return ""
    ca, cb = normalize(spark_rows, 6), normalize(ref_rows, 6)
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return (
        f"spark={len(a)} ref={len(b)}\n"
        f"only in spark: {only_a}\nonly in SQL: {only_b}"
    )
