"""Range slices, KPI snapshots, rankings, leaderboards, labels and request answers."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import ranking, reports
from barlake.operators.indicators import build_gold
from barlake.operators.positions import number_rows
from tests.builders import silver_rows


def _gold(spark):
    a = silver_rows(spark, [100, 110, 99, 118.8, 120, 125], "AAA")
    b = silver_rows(spark, [50, 55, 60, 58, 57], "BBB")          # ends a day early: stale
    c = silver_rows(spark, [10, 9, 8, 9, 10, 11], "CCC")
    return build_gold(a.unionByName(b).unionByName(c))


def test_range_bounds_inclusive_and_missing_bound(spark):
    g = _gold(spark)
    both = reports.date_range_slice(g, "AAA", "2024-01-03", "2024-01-05").collect()
    assert [r.date.day for r in sorted(both, key=lambda r: r.date)] == [3, 4, 5]
    assert reports.date_range_slice(g, "AAA", None, "2024-01-03").count() == 5
    assert reports.date_range_slice(g, "AAA", "2024-01-05", "2024-01-03").count() == 0
    with pytest.raises(ValueError):
        reports.date_range_slice(g, "AAA", "2024-13-01", "2024-01-03")


def test_kpis_from_last_bar_in_range_not_rebased(spark):
    g = _gold(spark)
    full = {r.date: r for r in g.where("ticker = 'AAA'").collect()}
    snap = reports.kpi_snapshot(g, "2024-01-01", "2024-01-04", "AAA").collect()
    assert len(snap) == 1 and snap[0].date == dt.date(2024, 1, 4)
    assert snap[0].cum_ret == full[dt.date(2024, 1, 4)].cum_ret
    assert reports.kpi_snapshot(g, "2023-01-01", "2023-02-01").count() == 0


def test_fresh_stale_and_leaderboard_overlap(spark):
    g = _gold(spark)
    assert sorted(r.ticker for r in ranking.fresh_tickers(g).collect()) == ["AAA", "CCC"]
    stale = ranking.stale_tickers(g).collect()
    assert [(r.ticker, r.days_behind) for r in stale] == [("BBB", 1)]
    assert ranking.latest_rows(g).count() == 3
    board = sorted((r.side, r.position, r.ticker) for r in ranking.leaderboard(g).collect())
    assert board == [("bottom", 1, "AAA"), ("bottom", 2, "CCC"), ("top", 1, "AAA"), ("top", 2, "CCC")]


def test_ties_order_by_ticker_and_nulls_last(spark):
    rows = [("B", 0.1), ("A", 0.1), ("C", None), ("D", 0.5)]
    df = spark.createDataFrame(rows, "ticker string, cum_ret double")
    ranked = [(r.position, r.ticker) for r in ranking.rank_performance(df).orderBy("position").collect()]
    assert ranked == [(1, "D"), (2, "A"), (3, "B"), (4, "C")]


def test_number_rows_matches_python_sort_across_partitions(spark):
    import random
    rnd = random.Random(7)
    rows = [(f"T{i:04d}", rnd.choice([None, rnd.uniform(-1, 1), 0.25])) for i in range(500)]
    df = spark.createDataFrame(rows, "ticker string, cum_ret double").repartition(7)
    got = [r.ticker for r in number_rows(df, ranking.best_first()).orderBy("position").collect()]
    want = [t for t, _ in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert got == want


def test_daily_leaderboard_matches_leaderboard_on_last_date(spark):
    g = _gold(spark)
    last = g.agg(F.max("date")).first()[0]
    daily = {(r.side, r.position, r.ticker) for r in
             ranking.daily_leaderboard(g).where(F.col("date") == last).collect()}
    board = {(r.side, r.position, r.ticker) for r in ranking.leaderboard(g).collect()}
    assert daily == board


def _label(x):
    # Half-up rounding of the shortest decimal form, as the cards display values.
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("value", [0.125, 1.005, 2.675, -1.5, 0.0, 1234567.891, 0.994999, -0.004])
def test_labels_round_half_up_on_shortest_form(spark, value):
    df = spark.createDataFrame([(value, value, value)], "close double, cum_ret double, vol20 double")
    row = reports.with_labels(df).first()
    assert row.close_label == "$" + _label(value)
    assert row.cum_ret_label == _label(value * 100.0) + "%"
    assert row.trend == ("gain" if value >= 0 else "loss")


def test_labels_null_and_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), None)], "close double, cum_ret double, vol20 double")
    row = reports.with_labels(df).first()
    assert (row.close_label, row.cum_ret_label, row.vol20_label, row.trend) == (None, None, None, "loss")


def test_request_answers(spark):
    g = _gold(spark)
    # Requests made up for the test: valid, suffixed, swapped, impossible, unknown and open ranges.
    reqs = [(1, "AAA", "2024-01-02", "2024-01-04"), (2, "AAA", "2024-01-02T00:00:00", None),
            (3, "AAA", "2024-01-05", "2024-01-03"), (4, "AAA", "2024-13-01", None),
            (5, "ZZZ", None, None), (6, None, None, None), (7, " AAA", None, None),
            (8, "AAA", "02/01/2024", None), (9, "BBB", "2024-01-06", "2024-01-08"),
            (10, "AAA", "2024-02-01", None), (11, "AAA", None, "2024-01-03")]
    df = spark.createDataFrame(
        [(i, "s", dt.datetime(2024, 3, 1), t, a, b) for i, t, a, b in reqs], schemas.REQUESTS)
    got = {r.request_id: (r.status, r.date and r.date.day) for r in reports.request_kpis(df, g).collect()}
    assert got == {1: ("ok", 4), 2: ("ok", 6), 3: ("no_data", None), 4: ("bad_range", None),
                   5: ("no_data", None), 6: ("no_data", None), 7: ("no_data", None),
                   8: ("bad_range", None), 9: ("no_data", None),
                   10: ("ok", 6), 11: ("ok", 6)}   # one NULL bound: all dates
    series = reports.request_series(df, g).collect()
    whole = [2, 3, 4, 5, 6]
    assert sorted((r.request_id, r.date.day) for r in series) == sorted(
        [(1, 2), (1, 3), (1, 4)] + [(i, d) for i in (2, 10, 11) for d in whole])
