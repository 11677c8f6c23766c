"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq

from barlake import schemas

UTC = dt.timezone.utc


def silver_rows(spark, closes, ticker="AAA", start=dt.date(2024, 1, 1)):
    rows = [(start + dt.timedelta(days=i), float(c), float(c), float(c), float(c), 100, ticker)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, schemas.SILVER)


def landing_rows(spark, rows):
    """Rows of (ticker, day, close, fetch_id, fetched_at[, volume]) as landed bars."""
    out = []
    for r in rows:
        ticker, day, close, fid, at = r[:5]
        vol = r[5] if len(r) > 5 else 100.0
        ts = dt.datetime(day.year, day.month, day.day, 6, tzinfo=UTC)
        out.append((ts, close, close, close, close, vol, ticker, fid, at))
    return spark.createDataFrame(out, schemas.LANDING)


def stored_rows(folder, column):
    """Rows in all Parquet files below ``folder`` that have ``column``, whether a reader uses them or not."""
    files = (pq.ParquetFile(path) for path in Path(folder).rglob("*.parquet") if path.is_file())
    return sum(file.metadata.num_rows for file in files if column in file.schema_arrow.names)
