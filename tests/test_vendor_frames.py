"""Vendor-shaped inputs brought into the Bronze shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barlake import jobs, schemas
from barlake.sources import vendor_frames


def test_rename_tag_conform_and_combine(spark):
    vendor = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2), "10", 12.0, 9.0, 11.0, 100.0)],
        "date timestamp, `1. open` string, `2. high` double, `3. low` double, "
        "`4. close` double, `5. volume` double")
    a = vendor_frames.tag_ticker(vendor_frames.rename_vendor(vendor), "AAA")
    b = vendor_frames.tag_ticker(vendor_frames.rename_vendor(vendor.drop("5. volume")), "BBB")
    both = vendor_frames.conform_bronze(vendor_frames.combine([a, b]))
    assert [(f.name, f.dataType) for f in both.schema] == [(f.name, f.dataType) for f in schemas.BRONZE]
    rows = sorted(both.collect(), key=lambda r: r.Ticker)
    assert (rows[0].Open, rows[0].Volume, rows[1].Volume) == (10.0, 100.0, None)
    silver_named = vendor_frames.normalize_names(both.drop("High"))
    assert silver_named.columns == ["date", "open", "low", "close", "volume", "ticker"]


def test_a_folder_of_responses_becomes_layers(spark, workdir):
    """Response bodies and listings made up for the test."""
    folder = os.path.join(workdir, "responses")
    os.makedirs(folder)
    with open(os.path.join(folder, "AAA.json"), "w") as fh:
        fh.write('{"Time Series (Daily)": {"2024-01-02": {"4. close": "11"}, "2024-01-03": {"4. close": "12"}}}')
    listed = spark.createDataFrame([("AAA", True)], "ticker string, in_universe boolean")
    columns = [listed[f.name] if f.name in listed.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in schemas.LISTINGS]
    listed.select(*columns).write.parquet(f"{workdir}/listings.parquet")
    report = jobs.refresh_from_files(spark, workdir, folder)
    assert [tuple(r) for r in report.collect()] == [("bronze", "written", 2), ("silver", "written", 2), ("gold", "written", 1)]
