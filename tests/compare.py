"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["bar_landing", "vendor_responses", "listings", "chart_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_rows(df: DataFrame) -> pd.DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return pd.DataFrame([list(r) for r in rows], columns=df.columns, dtype=object)


def _duck_rows(con, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    out = {}
    data = rel.fetchall()
    for i, (n, t) in enumerate(zip(names, types)):
        vals = [r[i] for r in data]
        if t.startswith("TIMESTAMP"):
            conv = []
            for v in vals:
                if v is None:
                    conv.append(None)
                else:
                    if v.tzinfo is None:
                        import datetime as dt
                        v = v.replace(tzinfo=dt.timezone.utc)
                    conv.append(int(round(v.timestamp() * 1_000_000)))
            vals = conv
        elif t == "DATE":
            import datetime as dt
            vals = [None if v is None else (v - dt.date(1970, 1, 1)).days for v in vals]
        out[n] = vals
    return pd.DataFrame(out, columns=names, dtype=object)


def _same(a, b, tol: float) -> bool:
    if b is None:
        return a is None
    if a is None:
        return False
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _clean(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def assert_matches(df: DataFrame, con, sql: str, key=None, tol: float = 1e-9) -> int:
    """Assert that ``df`` and ``sql`` return the same rows (order ignored).

    Rows are matched after sorting by ``key`` (all columns when omitted); doubles
    agree within ``tol`` relative, NULL only equals NULL and NaN only NaN.
    """
    got = _spark_rows(df)
    want = _duck_rows(con, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = list(got.columns)
    key = list(key) if key else cols
    idx = [cols.index(k) for k in key]
    g = sorted(([_clean(v) for v in r] for r in got.itertuples(index=False)),
               key=lambda r: _sort_key([r[i] for i in idx]))
    w = sorted(([_clean(v) for v in r] for r in want.itertuples(index=False)),
               key=lambda r: _sort_key([r[i] for i in idx]))
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            assert _same(a, b, tol), f"column {c}: {a!r} != {b!r}\n spark {rg}\n duck  {rw}"
    return len(got)
