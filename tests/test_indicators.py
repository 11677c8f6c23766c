"""Indicator definitions on single-ticker cases with known answers."""

from __future__ import annotations

import math

import pytest

from barlake.operators.indicators import build_gold, max_drawdown, with_indicators
from tests.builders import silver_rows

# Closes and the expected Gold rows (first bar dropped), to six places.
CASES = {
    "basic": ([100, 110, 99, 118.8],
              {"ret": [0.1, -0.1, 0.2], "cum_ret": [0.1, -0.01, 0.188],
               "sma20": [105, 103, 106.95], "drawdown": [0, -0.11, 0],
               "sharpe20": [None, 0, 0.436436]}),
    "falls_first": ([100, 90, 81, 89.1],
                    {"ret": [-0.1, -0.1, 0.1], "cum_ret": [-0.1, -0.19, -0.109],
                     "sma20": [95, 90.333333, 90.025], "drawdown": [0, -0.09, -0.009],
                     "sharpe20": [None, None, -0.288675]}),
    "drawdown_below_minus_one": ([100, 400, 100],
                                 {"ret": [3, -0.75], "cum_ret": [3, 0], "sma20": [250, 200],
                                  "drawdown": [0, -3], "sharpe20": [None, 0.424264]}),
    "flat": ([50, 50, 50],
             {"ret": [0, 0], "cum_ret": [0, 0], "sma20": [50, 50], "drawdown": [0, 0],
              "sharpe20": [None, None]}),
    "zero_close": ([100, 110, 0, 50, 55],
                   {"ret": [0.1, -1, 0.1], "cum_ret": [0.1, 0.1, 0.21], "sma20": [105, 70, 63],
                    "drawdown": [0, 0, 0], "sharpe20": [None, -0.578542, -0.419891]}),
}


def _close(a, b):
    if b is None:
        return a is None
    return a is not None and math.isclose(a, b, abs_tol=1e-6)


@pytest.mark.parametrize("name", list(CASES))
def test_known_cases(spark, name):
    closes, expected = CASES[name]
    rows = build_gold(silver_rows(spark, closes)).orderBy("date").collect()
    assert len(rows) == len(expected["ret"])
    for col, values in expected.items():
        got = [r[col] for r in rows]
        assert all(_close(a, b) for a, b in zip(got, values)), (col, got, values)
    assert all(r.sma50 == r.sma20 and r.vol20 is None and r.vol50 is None for r in rows)


def test_single_bar_gives_no_gold(spark):
    assert build_gold(silver_rows(spark, [10.0])).count() == 0


def test_volatility_warmup(spark):
    closes = [100 + (i % 7) + i * 0.1 for i in range(60)]
    rows = with_indicators(silver_rows(spark, closes)).orderBy("date").collect()
    assert [i for i, r in enumerate(rows) if r.vol20 is not None][0] == 20
    assert [i for i, r in enumerate(rows) if r.vol50 is not None][0] == 50
    gold = build_gold(silver_rows(spark, closes)).collect()
    assert sum(r.sharpe20 is None for r in gold) == 1
    assert sum(r.vol20 is None for r in gold) == 19
    assert sum(r.vol50 is None for r in gold) == 49


def test_tickers_do_not_leak_and_input_order_does_not_matter(spark):
    a = silver_rows(spark, [100, 110, 99, 118.8], "AAA")
    b = silver_rows(spark, [100, 90, 81, 89.1], "BBB")
    together = build_gold(a.unionByName(b).repartition(3).orderBy("close"))
    alone = build_gold(a).unionByName(build_gold(b))
    key = ["ticker", "date"]
    assert sorted(together.collect(), key=lambda r: (r.ticker, r.date)) == \
        sorted(alone.collect(), key=lambda r: (r.ticker, r.date))
    assert together.select(*key).distinct().count() == 6


def test_appending_bars_keeps_earlier_rows(spark):
    closes = [100, 104, 101, 99, 120, 118, 130]
    short = {r.date: r for r in build_gold(silver_rows(spark, closes[:5])).collect()}
    longer = {r.date: r for r in build_gold(silver_rows(spark, closes)).collect()}
    assert all(longer[d] == row for d, row in short.items())


def test_max_drawdown_earliest_trough(spark):
    rows = max_drawdown(build_gold(silver_rows(spark, [100, 400, 100, 400, 100]))).collect()
    assert len(rows) == 1 and math.isclose(rows[0].max_drawdown, -3.0)
    assert rows[0].trough_date.isoformat() == "2024-01-03"
    assert math.isclose(rows[0].peak_cum_ret, 3.0)


def _episodes_by_hand(rows):
    """Brute force: walk one ticker's (date, cum_max, drawdown) rows in date order."""
    out, current = [], None
    for date, cum_max, dd in rows:
        if dd is not None and dd >= 0:
            if current and current["depth"] < 0:
                current["recovery"] = date
                out.append(current)
            current = {"peak": date, "level": cum_max, "depth": 0.0, "trough": None, "below": 0,
                       "recovery": None}
        elif current is not None and dd is not None and dd < 0:
            current["below"] += 1
            if dd < current["depth"]:
                current["depth"], current["trough"] = dd, date
    if current and current["depth"] < 0:
        out.append(current)
    return out


def test_drawdown_episodes_match_brute_force(spark):
    import random
    from barlake.operators.indicators import drawdown_episodes
    rnd = random.Random(11)
    closes = [100.0]
    for _ in range(300):
        closes.append(round(closes[-1] * (1 + rnd.uniform(-0.04, 0.04)), 2))
    closes[150] = 0.0       # a zero close: the next bar has no return
    gold = build_gold(silver_rows(spark, closes))
    rows = [(r.date, r.cum_max, r.drawdown) for r in gold.orderBy("date").collect()]
    want = _episodes_by_hand(rows)
    got = drawdown_episodes(gold).orderBy("peak_date").collect()
    assert len(got) == len(want) > 3
    for g, w in zip(got, want):
        assert (g.peak_date, g.trough_date, g.recovery_date, g.bars_below_peak) == \
            (w["peak"], w["trough"], w["recovery"], w["below"])
        assert math.isclose(g.depth, w["depth"]) and math.isclose(g.peak_cum_ret, w["level"])
