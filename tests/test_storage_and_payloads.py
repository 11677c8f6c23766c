"""Layer storage guards and round trips, and vendor response parsing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barlake import jobs, schemas
from barlake.sources.storage import LayerMissingError, read_layer, write_layer
from tests.builders import landing_rows, silver_rows

UTC = dt.timezone.utc


def test_overwrite_replaces_whole_table(spark, workdir):
    path = os.path.join(workdir, "silver")
    a, b = silver_rows(spark, [1.0, 2.0], "A"), silver_rows(spark, [3.0], "B")
    write_layer(a.unionByName(b), path, "ticker")
    write_layer(a, path, "ticker")
    assert {r.ticker for r in read_layer(spark, path, schemas.SILVER).collect()} == {"A"}


def test_files_do_not_grow_with_the_tickers(spark, workdir):
    rows = spark.range(500).selectExpr("cast(id as string) AS ticker", "id AS close")
    assert write_layer(rows, workdir + "/layer", "ticker").n_rows == 500
    layer = read_layer(spark, workdir + "/layer", rows.schema)
    assert layer.count() == 500 and 1 < len(layer.inputFiles()) <= 64


# Response bodies below are made up for the test.
GOOD = ('{"Meta Data": {"Symbol": "aaa", "Time Zone": "US/Central"}, "Time Series (Daily)": {'
        '"2024-01-03": {"1. open": "10", "2. high": "12", "3. low": "9", "4. close": "11", '
        '"5. volume": "100"}, "2024-01-02": {"1. open": " 9", "2. high": "10.5", "3. low": "8.5", '
        '"5. volume": "80.5"}, "2024-02-30": {"4. close": "1"}, "bad": {"4. close": "1"}, '
        '"2024-01-04": 5}}')
BODIES = [
    (1, "AAA", 1, GOOD), (2, "AAA", 0, GOOD.replace('"10"', '"99"')),   # older: ignored
    (3, "BBB", 5, '{"Note": "Rate limit reached."}'),
    (4, "CCC", 5, '{"Time Series (Daily)": {"2024-01-0'), (5, "DDD", 5, "  "),
    (6, "EEE", 5, None), (7, "FFF", 5, "[1, 2]"),
    (8, "GGG", 5, '{"Error Message": "Invalid call", "Time Series (Daily)": "none"}'),
    (9, "HHH", 5, '{"Time Series (Daily)": {}}'),
]


def _responses(spark):
    rows = [(rid, t, dt.datetime(2024, 3, 1, tzinfo=UTC) + dt.timedelta(hours=h), "full", 200, body)
            for rid, t, h, body in BODIES]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def _listings(spark, tickers):
    rows = [(t, "x", None, "USD", None, None, True, dt.datetime(2024, 1, 1, tzinfo=UTC))
            for t in tickers]
    return spark.createDataFrame(rows, schemas.LISTINGS)


def test_layer_format_is_a_parameter(spark, workdir):
    path = os.path.join(workdir, "silver_orc")
    df = silver_rows(spark, [1.0, 2.0], "0700")
    assert write_layer(df, path, "ticker", fmt="orc").status == "written"
    back = read_layer(spark, path, schemas.SILVER, fmt="orc")
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(LayerMissingError):
        read_layer(spark, os.path.join(workdir, "absent"), schemas.SILVER, fmt="orc")


def test_an_empty_landing_keeps_the_layers(spark, workdir):
    landed = landing_rows(spark, [("A", dt.date(2024, 1, day), float(day), 1, dt.datetime(2024, 2, 1, tzinfo=UTC)) for day in (2, 3)])
    folder, store = os.path.join(workdir, "tables"), os.path.join(workdir, "store")
    for name, rows in (("some", landed), ("none", landed.limit(0))):
        rows.write.parquet(os.path.join(folder, name, "bar_landing.parquet"))
    none = os.path.join(folder, "none")
    assert jobs.silver_table(spark, none).collect() == jobs.gold_table(spark, none).collect() == []
    assert jobs.gold_table(spark, os.path.join(folder, "some"), store).count() == 1
    assert jobs.gold_table(spark, none, store).count() == 1 and jobs.silver_table(spark, none, store).count() == 2
