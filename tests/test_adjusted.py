"""Splits, the moving-average rule and gaps on small histories with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from barlake.operators.coverage import history_gaps
from barlake.operators.reports import ticker_report
from barlake.operators.indicators import build_gold
from tests.builders import silver_rows


def test_gaps_tell_empty_days_from_missing_ones(spark):
    full = silver_rows(spark, [1.0] * 8, "A").unionByName(silver_rows(spark, [1.0] * 8, "B"))
    holes = silver_rows(spark, [1.0, 1.0, 1.0, float("nan"), 1.0, 1.0, 1.0, 1.0], "C")
    day = dt.date(2024, 1, 1)
    holes = holes.where(~holes.date.isin(day + dt.timedelta(2), day + dt.timedelta(5)))
    got = sorted(tuple(r) for r in history_gaps(full.unionByName(holes)).collect())
    assert got == [("C", day + dt.timedelta(2), day + dt.timedelta(3), 2, 1),
                   ("C", day + dt.timedelta(5), day + dt.timedelta(5), 1, 0)]


def test_report_of_one_ticker(spark):
    gold = build_gold(silver_rows(spark, [10.0, 11.0, 12.1], "A").unionByName(silver_rows(spark, [1.0, 2.0], "B")))
    rows = ticker_report(gold, "A", "2024-01-02", "2024-01-03").orderBy("date").collect()
    assert [(r.date.day, r.close) for r in rows] == [(2, 11.0), (3, 12.1)]
    assert {(r.kpi_date.day, r.close_label) for r in rows} == {(3, "$12.10")}
    assert {r.cum_ret_label for r in rows} == {"21.00%"}
