"""Signals, similar tickers and stored summaries against plain Python versions on invented prices."""

from __future__ import annotations

import datetime as dt
import random
import re
import statistics
from collections import defaultdict

import numpy as np
import pytest

from barlake import schemas
from barlake.operators import sketches
from barlake.operators.signals import day_patterns, exponential_indicators, price_outliers
from barlake.operators.similarity import similar_tickers
from barlake.operators.traffic import request_subtotals

ADJUSTED = "ticker string, date date, close double, ret double"
START = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def prices(spark):
    """(ticker, date, close, ret): long and short histories, flat stretches, jumps, zero closes and gaps."""
    draw, rows = random.Random(4), []
    for ticker, n in {"LONG": 1500, "MID": 300, "TINY": 14, "ONE": 1, "FLAT": 60, "ZERO": 80}.items():
        close, before = 50.0, None
        for day in range(n):
            step = 0.0 if ticker == "FLAT" or draw.random() < 0.1 else draw.gauss(0, 0.02) * (20 if draw.random() < 0.01 else 1)
            close = round(max(close * (1 + step), 0.01), 2)
            shown = 0.0 if ticker == "ZERO" and day in (30, 31, 70) else close
            rows.append((ticker, START + dt.timedelta(days=day + day // 5 * 2), shown, shown / before - 1 if before else None))
            before = shown
    return rows, spark.createDataFrame(rows, ADJUSTED)


def _histories(rows):
    found = defaultdict(list)
    for ticker, *row in rows:
        found[ticker].append(row)
    return found


def test_exponential_indicators_equal_a_plain_loop(prices):
    wanted = {}
    for ticker, days in _histories(prices[0]).items():
        averages, gains, losses, moves = {}, None, None, []
        for place, (date, close, _) in enumerate(days):
            for n in (20, 50):
                averages[n] = close if place == 0 else averages[n] + 2 / (n + 1) * (close - averages[n])
            change = close - days[place - 1][1] if place else 0.0
            moves.append((max(change, 0.0), max(-change, 0.0)))
            if place == 14:
                gains, losses = (sum(move[side] for move in moves[1:]) / 14 for side in (0, 1))
            elif place > 14:
                gains, losses = (13 * gains + moves[-1][0]) / 14, (13 * losses + moves[-1][1]) / 14
            index = 100 * gains / (gains + losses) if gains is not None and gains + losses >= 1e-9 else None
            wanted[ticker, date] = (close, averages[20], averages[50], index)
    found = exponential_indicators(prices[1]).collect()
    assert len(found) == len(wanted)
    for row in found:
        *averages, index = wanted[row.ticker, row.date]
        assert (row.close, row.ema20, row.ema50) == pytest.approx(tuple(averages), rel=1e-9, abs=1e-9)
        assert row.rsi14 == (index if index is None else pytest.approx(index, abs=1e-8))


def test_outliers_equal_a_plain_version(prices):
    wanted = {}
    for ticker, days in _histories(prices[0]).items():
        for place in range(20, len(days)):
            before, ret = [day[2] for day in days[place - 20:place]], days[place][2]
            if ret is not None and None not in before:
                middle = statistics.median(before)
                distance = statistics.median(abs(value - middle) for value in before)
                score = abs(ret - middle) / max(distance, 0.001)
                if score > 4:
                    wanted[ticker, days[place][0]] = (ret, middle, distance, score)
    found = {(row.ticker, row.date): (row.ret, row.median_ret, row.mad_ret, row.score) for row in price_outliers(prices[1], 4.0).collect()}
    assert found.keys() == wanted.keys() and len(found) > 10
    assert all(found[key] == pytest.approx(wanted[key], abs=1e-6) for key in wanted)


@pytest.mark.parametrize("pattern", ["D{4,}U{2,}", "U+D?|N", "F*", "(?<=N)[UD]+", "D(U|F)D"])
def test_day_patterns_equal_a_plain_search(prices, pattern):
    wanted = []
    for ticker, days in _histories(prices[0]).items():
        letters = "".join("N" if ret is None else "U" if ret > 1e-9 else "D" if ret < -1e-9 else "F" for *_, ret in days)
        for match in re.finditer(pattern, letters):
            inside = days[match.start():match.end()]
            if inside:
                wanted.append((ticker, inside[0][0], inside[-1][0], len(inside), np.prod([1 + (ret or 0) for *_, ret in inside]) - 1))
    found = sorted(tuple(row) for row in day_patterns(prices[1], pattern).collect())
    assert [row[:4] for row in found] == [row[:4] for row in sorted(wanted)] and len(found) > 0
    assert [row[4] for row in found] == pytest.approx([row[4] for row in sorted(wanted)], abs=1e-12)


@pytest.mark.parametrize("block", [256, 7])
def test_similar_tickers_equal_all_pairs(spark, monkeypatch, block):
    from barlake.operators import similarity
    monkeypatch.setattr(similarity, "BLOCK_TICKERS", block)
    draw = np.random.default_rng(3)
    market, rows, series = draw.normal(size=200), [], {}
    for number in range(40):
        first, last = draw.integers(0, 60), draw.integers(90, 200)
        rets = 0.01 * (market * draw.random() + draw.normal(size=200))
        if number == 5:
            rets[:] = 0.003  # constant: comparable with none
        if number in (8, 9):
            rets = series["T07"][1]  # copies: ties
        series[f"T{number:02}"] = (set(range(first, last)) if number not in (7, 8, 9) else set(range(200)), rets)
    for ticker, (days, rets) in series.items():
        rows += [(ticker, START + dt.timedelta(days=int(day)), 1.0, float(rets[day])) for day in days]
    rows += [("T00", START + dt.timedelta(days=500), 1.0, -1.0), ("NEW", START, 1.0, None)]
    wanted = []
    for one, (days, rets) in series.items():
        pairs = []
        for other, (more, others) in series.items():
            shared = sorted(days & more)
            if one != other and len(shared) >= 50 and min(np.std(rets[shared]), np.std(others[shared])) > 1e-12:
                pairs.append((-round(np.corrcoef(rets[shared], others[shared])[0, 1], 10), other, len(shared)))
        wanted += [(one, other, place, n, -value) for place, (value, other, n) in enumerate(sorted(pairs)[:10], 1)]
    found = similar_tickers(spark.createDataFrame(rows, ADJUSTED)).collect()
    assert sorted((*row[:4], round(row.correlation, 10)) for row in found) == sorted(wanted)


def test_return_quantiles_from_stored_months(spark, workdir, prices):
    path = f"{workdir}/months"
    sketches.write_return_sketches(prices[1], path)
    values = defaultdict(list)
    for ticker, date, _, ret in prices[0]:
        if ret is not None:
            values[ticker, None].append(ret)
            values[ticker, date.year].append(ret)
    found = sketches.return_quantiles(sketches.read_return_sketches(spark, path)).collect()
    assert {(row.ticker, row.year) for row in found} == values.keys()
    for row in found:
        group = np.array(values[row.ticker, row.year])
        assert (row.n_returns, row.min_ret, row.max_ret) == (len(group), group.min(), group.max())
        assert list(row[3:]) == sorted(row[3:])
        for name, rank in sketches.QUANTILES.items():
            assert (group < row[name]).mean() <= rank + 0.01 and (group <= row[name]).mean() >= rank - 0.01
    part = sketches.read_return_sketches(spark, path, dt.date(2020, 2, 1), dt.date(2020, 3, 31))
    assert sum(row.n_returns for row in sketches.return_quantiles(part).collect() if row.year is None) == sum(
        ret is not None and date.year == 2020 and date.month in (2, 3) for _, date, _, ret in prices[0])


def _asked(spark, rows):
    at = dt.datetime(2025, 11, 2, 12)
    return spark.createDataFrame([(number, session, at + dt.timedelta(days=day), ticker, None, None)
                                  for number, (session, day, ticker) in enumerate(rows)], schemas.REQUESTS)


def test_returning_sessions_equal_exact_sets(spark, workdir):
    draw = random.Random(9)
    rows = [(f"s{draw.randint(0, 300)}", draw.choice([0, 1, 2, 8, 9, 25]), draw.choice(["A", "a", "B", None])) for _ in range(3000)]
    sketches.write_session_sketches(_asked(spark, rows), f"{workdir}/weeks")
    weeks, seen = spark.read.parquet(f"{workdir}/weeks"), defaultdict(set)
    for session, day, ticker in rows:
        date = dt.date(2025, 11, 2) + dt.timedelta(days=day)
        if ticker:
            seen[ticker, date - dt.timedelta(days=date.weekday())].add(session)
    wanted = {(ticker, week): (len(found), len(found & seen.get((ticker, week - dt.timedelta(days=7)), set())))
              for (ticker, week), found in list(seen.items())}
    assert {(row.ticker, row.week): (row.n_sessions, row.n_returning) for row in sketches.returning_sessions(weeks).collect()} == wanted
    both = {row.ticker: row.n_sessions for row in sketches.sessions_between(weeks, dt.date(2025, 11, 3), dt.date(2025, 11, 10)).collect()}
    assert both["A"] == len(seen["A", dt.date(2025, 11, 3)] | seen["A", dt.date(2025, 11, 10)])


def test_subtotals_tell_a_null_from_a_total(spark):
    requests = _asked(spark, [("s1", 0, "A"), ("s1", 0, "A"), ("s2", 1, "A"), ("s1", 1, None), ("s3", 1, "X")])
    listings = spark.createDataFrame([("A", "N"), ("B", "N")], "ticker string, exchange string")
    found = {tuple(row[:4]): tuple(row[4:]) for row in request_subtotals(requests, listings).collect()}
    first, second = dt.date(2025, 11, 2), dt.date(2025, 11, 3)
    assert found[("total", None, None, None)] == (5, 3) and found[("exchange", None, None, None)] == (2, 2)
    assert found[("ticker", None, None, None)] == (1, 1) and found[("ticker", "N", "A", None)] == (3, 2)
    assert found[("ticker_day", "N", "A", first)] == (2, 1) and found[("day", None, None, second)] == (3, 3)
    assert found[("exchange_day", None, None, second)] == (2, 2) and len(found) == 1 + 2 + 2 + 3 + 3 + 4
