"""Compare a Spark result with DuckDB running a SQL statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["taxi_trips", "file_deliveries", "vendor_names", "payment_codes"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 3)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        else:
            out.append((3, str(v)))
    return tuple(out)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-9,
                     abs_tol: float = 1e-6) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows.

    Doubles compare with a tolerance: sums depend on the order they are added in.
    """
    cols = spark_df.columns
    a = sorted(spark_rows(spark_df), key=_key)
    want_cols, want = duckdb_rows(sql, tables_dir)
    assert want_cols == cols, (want_cols, cols)
    b = sorted([tuple(_norm(v) for v in r) for r in want], key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
    return len(a)
