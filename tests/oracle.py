"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, rel=1e-9, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows vs {len(want)} expected"
    got_s, want_s = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got_s, want_s):
        assert len(g) == len(w), f"{label}: width {len(g)} vs {len(w)}"
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{label}: {g} vs {w}"
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), f"{label}: {g} vs {w}"
            else:
                assert a == b, f"{label}: {g} vs {w}"


def check_against_sql(df, folder, sql, label="", columns=None):
    if columns is not None:
        assert df.columns == columns, f"{label}: columns {df.columns} vs {columns}"
    con = duckdb_for(folder)
    assert_same_rows(spark_rows(df), sql_rows(con, sql), label=label)
