"""Silver typing and cleaning, and the data-quality quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.clean import build_silver, silver_types
from barlake.operators.validation import quarantine, rule_counts

UTC = dt.timezone.utc
NAN = float("nan")


def _bronze(spark, rows):
    out = [(dt.datetime(2024, 1, 2 + i, 6, tzinfo=UTC), o, h, l, c, v, t)
           for i, (o, h, l, c, v, t) in enumerate(rows)]
    return spark.createDataFrame(out, schemas.BRONZE)


def test_types_and_drops(spark):
    bronze = _bronze(spark, [
        (1.0, 2.0, 0.5, None, 10.0, "A"),      # NULL close: dropped
        (1.0, 2.0, 0.5, NAN, 10.0, "A"),       # NaN close: dropped
        (None, 2.0, 0.5, 1.5, 12.9, "A"),      # NULL open kept; volume truncated
        (1.0, 2.0, 0.5, 1.5, NAN, "A"),        # NaN volume becomes NULL
        (1.0, 0.5, 2.0, 0.0, -3.5, "A"),       # zero close, high below low: kept
        (1.0, 2.0, 0.5, 1.5, 1e30, "A"),       # out of BIGINT range: NULL
    ])
    typed = silver_types(bronze).collect()
    assert len(typed) == 6
    silver = build_silver(bronze).orderBy("date").collect()
    assert [r.volume for r in silver] == [12, None, -3, None]
    assert silver[0].open is None and silver[2].close == 0.0
    assert silver[0].date == dt.date(2024, 1, 4)


def test_extra_column_passes_through_types(spark):
    bronze = _bronze(spark, [(1.0, 2.0, 0.5, 1.5, 1.0, "A")]).withColumn("note", F.lit("x"))
    assert silver_types(bronze).columns[-1] == "note"


def test_date_does_not_follow_session_zone(spark):
    bronze = _bronze(spark, [(1.0, 2.0, 0.5, 1.5, 1.0, "A")])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        east = build_silver(bronze).collect()[0].date
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = build_silver(bronze).collect()[0].date
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert east == west == dt.date(2024, 1, 2)


def test_quarantine_reasons(spark):
    at = dt.datetime(2024, 2, 1, tzinfo=UTC)
    day = dt.datetime(2024, 1, 2, 6, tzinfo=UTC)
    rows = [
        (day, 1.0, 2.0, 0.5, 1.5, 10.0, "OK", 1, at),
        (day, 1.0, 2.0, 0.5, None, 10.0, "MISS", 1, at),
        (day, -1.0, 2.0, 0.5, 1.5, 10.0, "NEG", 1, at),
        (day, 1.0, 0.4, 0.5, 1.5, -1.0, "HL", 1, at),
        (day, 1.0, 2.0, 0.5, 1.5, 10.0, "DUP", 1, at),
        (day, 1.0, 2.0, 0.5, 1.5, 10.0, "DUP", 1, at),
        (day, 1.0, 2.0, 0.5, 1.5, 10.0, "DUP", 2, at),   # same key, other fetch: not a copy
        (day, NAN, NAN, NAN, NAN, NAN, "NANS", 1, at),
    ]
    df = spark.createDataFrame(rows, schemas.LANDING)
    got = sorted((r.Ticker, r.fetch_id, r.reasons) for r in quarantine(df).collect())
    assert got == [("DUP", 1, "duplicate"), ("DUP", 1, "duplicate"),
                   ("HL", 1, "high_low,negative_volume"), ("MISS", 1, "missing_close"),
                   ("NANS", 1, "missing_close"), ("NEG", 1, "nonpositive_price,high_low")]
    counts = {r.rule: r.n_rows for r in rule_counts(quarantine(df)).collect()}
    assert counts == {"missing_close": 2, "nonpositive_price": 1, "high_low": 2,
                      "negative_volume": 1, "duplicate": 2}


def test_write_quarantine_counts_what_was_written(spark, workdir):
    at = dt.datetime(2024, 2, 1, tzinfo=UTC)
    day = dt.datetime(2024, 1, 2, 6, tzinfo=UTC)
    rows = [(day, 1.0, 2.0, 0.5, None, 10.0, "A", 1, at), (day, 1.0, 2.0, 0.5, 1.5, 10.0, "B", 1, at)]
    from barlake.operators.validation import write_quarantine
    counts = {r.rule: r.n_rows for r in rule_counts(write_quarantine(
        spark.createDataFrame(rows, schemas.LANDING), workdir + "/q")).collect()}
    assert counts["missing_close"] == 1 and sum(counts.values()) == 1


def test_same_results_with_ansi_on_and_off(spark, data_root):
    import math
    import os

    from barlake import jobs

    folder = os.path.join(data_root, "odd")

    def norm(df):
        return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                       for r in df.collect()), key=repr)

    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = norm(jobs.gold_table(spark, folder)), norm(jobs.silver_types(spark, folder))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = norm(jobs.gold_table(spark, folder)), norm(jobs.silver_types(spark, folder))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert on == off
