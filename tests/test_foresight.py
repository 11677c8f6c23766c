"""Backtests, forecasts and feed comparison against plain Python versions on invented prices."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from barlake.operators.foresight import backtest_leaderboard, forecast_volatility
from barlake.operators.reconciliation import reconcile_feeds

START = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def histories():
    """ticker -> [(date, cum_ret, ret)]; some start late or end early, one has NULL and total losses."""
    draw, found = random.Random(7), {}
    for number in range(14):
        first, last, level = draw.choice([0, 0, 40]), draw.choice([200, 200, 130, 95]), 1.0
        rows = []
        for day in range(first, last):
            ret = draw.gauss(0, 0.01 * (1 + number / 5 + (day // 50) % 2))
            ret = None if day == first else -1.0 if number == 3 and day == 70 else ret
            level *= 1 + max(ret or 0, -0.9)
            rows.append((START + dt.timedelta(days=day), level - 1, ret))
        found[f"T{number:02}"] = rows
    return found


def _frame(spark, histories):
    return spark.createDataFrame([(ticker, *row) for ticker, rows in histories.items() for row in rows],
                                 "ticker string, date date, cum_ret double, ret double")


def test_leaderboard_backtest_equals_a_plain_replay(spark, histories):
    months = defaultdict(dict)
    for ticker, rows in histories.items():
        for date, level, _ in rows:
            months[date.replace(day=1)].setdefault(date, []).append((-level, ticker))
    wanted, totals, names = [], defaultdict(lambda: 1.0), sorted(months)
    for ranked, held in zip(names, names[1:]):
        order = [ticker for _, ticker in sorted(months[ranked][max(months[ranked])])]
        for side, tickers in (("top", order[:5]), ("bottom", order[-5:]), ("all", order)):
            rets = [np.prod([1 + ret for date, _, ret in histories[ticker] if date.replace(day=1) == held and ret is not None and ret > -1]) - 1
                    for ticker in tickers]
            totals[side] *= 1 + np.mean(rets)
            wanted.append((held, side, len(tickers), np.mean(rets), totals[side] - 1))
    frame = _frame(spark, histories)
    found = sorted(tuple(row) for row in backtest_leaderboard(frame, frame).select("month", "side", "n_tickers", "ret", "total_ret").collect())
    assert [row[:3] for row in found] == [row[:3] for row in sorted(wanted)]
    assert np.allclose([row[3:] for row in found], [row[3:] for row in sorted(wanted)])


def test_forecast_equals_least_squares(spark, histories):
    start, fitted, rows = dt.date(2025, 5, 20), [], {}
    for ticker, days in histories.items():
        def volatility(place, n):
            rets = [day[2] for day in days[max(place - n + 1, 0):place + 1] if day[2] is not None]
            return np.std(rets, ddof=1) * 252 ** 0.5 if len(rets) == n else None
        series = [(day[0], volatility(i, 20), volatility(i, 50)) for i, day in enumerate(days)]
        rows[ticker] = [(*row, *(series[i + 20][1::-1] if i + 20 < len(series) else (None, None))) for i, row in enumerate(series)]
        fitted += [row for row in rows[ticker] if None not in row and row[4] < start]
    x = np.array([[1, row[1], row[2]] for row in fitted])
    line = np.linalg.lstsq(x, np.array([row[3] for row in fitted]), rcond=None)[0]
    found = {row.ticker: row for row in forecast_volatility(_frame(spark, histories), str(start)).collect()}
    assert found.keys() == {ticker for ticker, days in rows.items() if days[-1][1] and days[-1][2]}
    for ticker, row in found.items():
        tested = [day for day in rows[ticker] if day[0] >= start and None not in day]
        assert (row.date, row.n_test) == (rows[ticker][-1][0], len(tested))
        assert row.forecast == pytest.approx(line @ [1, *rows[ticker][-1][1:3]])
        if tested:
            assert row.model_error == pytest.approx(np.mean([abs(day[3] - line @ [1, day[1], day[2]]) for day in tested]))
            assert row.naive_error == pytest.approx(np.mean([abs(day[3] - day[1]) for day in tested]))
        else:
            assert row.model_error is None and row.naive_error is None
    unfit = forecast_volatility(_frame(spark, histories), "2025-01-02").first()
    assert unfit.forecast is None and unfit.model_error is None


def test_feeds_are_compared_over_their_common_days(spark):
    nan, day = float("nan"), lambda n: START + dt.timedelta(days=n)
    schema = "Ticker string, Day date, Open double, High double, Low double, Close double, Volume double"
    bar = lambda ticker, n, *values: (ticker, day(n), *(values or (1.0, 2.0, 0.5, 1.5, 100.0)))
    landed = [bar("A", n) for n in (0, 1, 2, 4, 5, 6)] + [bar("B", 0), bar("C", 1, None, nan, 1.0, 1.0, 5.0)]
    saved = [bar("A", n) for n in (1, 3, 4)] + [bar("A", 5, 1.0, 2.1, 0.5, None, 100.0 + 1e-9)] + [
        bar("A", 2, 1.0 + 1e-12, 2.0, 0.5, 1.5, 100.0), bar("D", 0), bar("C", 1, nan, None, 1.0, 1.0, 5.0)]
    found = reconcile_feeds(spark.createDataFrame(landed, schema), spark.createDataFrame(saved, schema)).collect()
    assert sorted(tuple(row) for row in found) == [("A", day(3), "saved_only", None, None, 1.5), ("A", day(5), "values", "High,Close", 1.5, None)]
