"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    return ("other", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "num" and nb[0] == "num":
        x, y = na[1], nb[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return na == nb


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((1, "", 0.0, ""))
            continue
        tag, v = _norm(x)
        if tag == "num":
            out.append((0, tag, round(v, 6) if not math.isnan(v) else float("inf"), ""))
        else:
            out.append((0, tag, 0.0, str(v)))
    return tuple(out)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> int:
    cols, got = rows_of_spark(spark_df)
    rel = con.sql(sql)
    want_cols = rel.columns
    want = [tuple(r) for r in rel.fetchall()]
    assert cols == want_cols, f"columns differ: {cols} vs {want_cols}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    norm = lambda rows: sorted(rows, key=_sort_key)
    g = got if ordered else norm(got)
    w = want if ordered else norm(want)
    for i, (a, b) in enumerate(zip(g, w)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i} differs: spark {a} vs sql {b}"
    return len(got)
