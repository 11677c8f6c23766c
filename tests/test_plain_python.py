"""Jobs compared with plain Python loops over the same tables, written without their SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from barlake import jobs
from barlake.__main__ import available_jobs

VALUES = ["Open", "High", "Low", "Close", "Volume"]
GOLD_NUMBERS = ["open", "high", "low", "close", "volume", "prev_close", "ret", "cum_ret", "sma20", "sma50", "cum_max",
                "drawdown", "sharpe20", "vol20", "vol50"]


def _utc(value):
    """Instants as naive UTC, whatever the table or session says."""
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return "nan" if isinstance(value, float) and math.isnan(value) else value


class Market:
    """The tables of a folder, and the layers worked out bar by bar."""

    def __init__(self, folder: str):
        self.folder = folder
        self.landed = [{k: _utc(v) for k, v in r.items()} for r in self._table("bar_landing")]
        self.listings = self._table("listings")
        self.universe = {r["ticker"] for r in self.listings if r["in_universe"]}
        self.bars = self.current(self.landed)
        self.silver, self.indicators = self.layers(self.bars)
        self.gold = self.kept(self.indicators)

    def _table(self, name):
        return pq.read_table(os.path.join(self.folder, f"{name}.parquet")).to_pylist()

    @staticmethod
    def current(landed):
        bars = {}
        for row in sorted(landed, key=lambda r: (r["fetched_at"], r["fetch_id"])):
            bars[row["Ticker"], row["Date"]] = row
        return bars

    @staticmethod
    def layers(bars):
        """Silver rows by ticker in date order, and the same rows with indicators."""
        silver = defaultdict(list)
        for (ticker, instant), bar in sorted(bars.items()):
            if bar["Close"] in (None, "nan"):
                continue
            volume = None if bar["Volume"] in (None, "nan") or abs(bar["Volume"]) >= 2**63 else int(bar["Volume"])
            silver[ticker].append({"date": instant.date(), "ticker": ticker, "volume": volume}
                                  | {c.lower(): bar[c] for c in VALUES[:4]})
        full = {}
        for ticker, rows in silver.items():
            full[ticker], returns, logs, peak = [], [], [], None
            for i, row in enumerate(rows):
                before = rows[i - 1]["close"] if i else None
                ret = row["close"] / before - 1 if before else None
                returns.append(ret)
                if ret is not None and ret > -1:
                    logs.append(math.log1p(ret))
                total = math.expm1(math.fsum(logs)) if logs else None
                peak = total if peak is None else max(peak, total)
                new = {"prev_close": before, "ret": ret, "cum_ret": total, "cum_max": peak,
                       "drawdown": None if total is None else total - peak}
                for n in (20, 50):
                    closes = [r["close"] for r in rows[max(0, i - n + 1):i + 1]]
                    known = [r for r in returns[max(0, i - n + 1):] if r is not None]
                    deviation = statistics.stdev(known) if len(known) > 1 else None
                    new |= {f"sma{n}": math.fsum(closes) / len(closes), f"n{n}": len(known), f"std{n}": deviation,
                            f"vol{n}": math.sqrt(252) * deviation if len(known) == n else None}
                    if n == 20:
                        new["sharpe20"] = statistics.mean(known) / deviation if deviation else None
                full[ticker].append(row | new)
        return silver, full

    @staticmethod
    def kept(indicators):
        gold = {t: [r for r in rows if r["ret"] is not None] for t, rows in indicators.items()}
        return {t: rows for t, rows in gold.items() if rows}

    def board(self, gold):
        """Best and worst five of the tickers with a row on the latest date."""
        latest = max((rows[-1]["date"] for rows in gold.values()), default=None)
        ranked = sorted((-rows[-1]["cum_ret"], t) for t, rows in gold.items()
                        if rows[-1]["date"] == latest and rows[-1]["cum_ret"] is not None)
        sides = {"top": ranked[:5], "bottom": ranked[-5:]}
        return [(side, i, t, -c) for side, rows in sides.items() for i, (c, t) in enumerate(rows, 1)]

    # What each job should return, as tuples in the order of its columns.

    def bar_restatements(self):
        for (ticker, day), rows in self.by("Ticker", "Date"):
            versions = {tuple(r[c] for c in VALUES) for r in rows}
            if len(versions) > 1:
                rows.sort(key=lambda r: (r["fetched_at"], r["fetch_id"]))
                yield (ticker, day, len({r["fetch_id"] for r in rows}), len(versions), rows[0]["fetched_at"],
                       rows[-1]["fetched_at"], rows[0]["Close"], rows[-1]["Close"])

    def landing_duplicates(self):
        return [(*key, len(rows)) for key, rows in self.by("fetch_id", "Ticker", "Date") if len(rows) > 1]

    def landing_profile(self):
        for (ticker,), rows in self.by("Ticker"):
            closes, days = [r["Close"] for r in rows], [r["Date"] for r in rows]
            yield (ticker, len(rows), len({r["fetch_id"] for r in rows}), len(set(days)), closes.count(None),
                   closes.count("nan"), min(days), max(days), max(r["fetched_at"] for r in rows))

    def fetch_freshness(self):
        for (fetch, ticker), rows in self.by("fetch_id", "Ticker"):
            days, at = {r["Date"].date() for r in rows}, rows[0]["fetched_at"]
            yield fetch, ticker, at, max(days), len(days), (at.date() - max(days)).days

    def universe_gaps(self):
        landed = {r["Ticker"] for r in self.landed}
        return [(r["ticker"], r["company"], r["listed_on"], r["delisted_on"]) for r in self.listings
                if r["in_universe"] and r["ticker"] not in landed]

    def ticker_universe(self):
        return [(day, *[r[c] for c in VALUES], t, r["fetch_id"], r["fetched_at"])
                for (t, day), r in self.bars.items() if t in self.universe]

    def rolling_stats(self):
        return [tuple(r[c] for c in ("ticker", "date", "n20", "n50", "std20", "std50"))
                for rows in self.indicators.values() for r in rows]

    def layer_reconciliation(self):
        for ticker, rows in self.silver.items():
            gold = self.gold.get(ticker, [])
            yield (ticker, len(rows), len(gold), len(rows) - len(gold), sum(r["close"] == 0 for r in rows[:-1]),
                   rows[0]["date"], gold[0]["date"] if gold else None)

    def layer_counts(self):
        yield "landing", len(self.landed), len({r["Ticker"] for r in self.landed})
        yield "bronze", len(self.bars), len({t for t, _ in self.bars})
        for name, layer in (("silver", self.silver), ("gold", self.gold)):
            yield name, sum(map(len, layer.values())), len(layer)

    def layer_profile(self):
        for ticker, rows in self.gold.items():
            for c in GOLD_NUMBERS:
                found = [r[c] for r in rows]
                numbers = [float(v) for v in found if v not in (None, "nan")]
                yield (ticker, c, "bigint" if c == "volume" else "double", len(rows), found.count(None), found.count("nan"),
                       min(numbers, default=None), max(numbers, default=None))

    def first_bars(self, last=False):
        columns = ["date", "open", "high", "low", "close", "volume", "ticker"]
        for rows in self.silver.values():
            for i, row in enumerate((rows[::-1] if last else rows)[:10], 1):
                yield *[row[c] for c in columns], i

    def last_bars(self):
        return self.first_bars(last=True)

    def ticker_risk_summary(self):
        for ticker, rows in self.gold.items():
            returns, last = [r["ret"] for r in rows], rows[-1]
            falls = [r["drawdown"] for r in rows if r["drawdown"] is not None]
            yield (ticker, len(rows), rows[0]["date"], last["date"], last["close"], last["cum_ret"], min(falls, default=None),
                   statistics.fmean(returns), max(returns), min(returns), last["vol20"], last["vol50"])

    def universe_leaderboard(self):
        return self.board({t: rows for t, rows in self.gold.items() if t in self.universe})

    def leaderboard_as_of(self):
        known = [r for r in self.landed if r["fetched_at"] <= dt.datetime(2025, 12, 1)]
        return self.board(self.kept(self.layers(self.current(known))[1]))

    def by(self, *key):
        groups = defaultdict(list)
        for row in self.landed:
            groups[tuple(row[c] for c in key)].append(row)
        return groups.items()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def market(request, data_root):
    return Market(os.path.join(data_root, request.param))


def _ordered(rows):
    """Rows in an order that does not depend on rounding."""
    return sorted(rows, key=lambda r: [str(v) if not isinstance(v, float) else f"{v:.5g}" for v in r])


JOBS = [name for name in vars(Market) if name in available_jobs()]


@pytest.mark.parametrize("name", JOBS)
def test_job_equals_plain_python(spark, market, name):
    got = _ordered(tuple(map(_utc, r)) for r in getattr(jobs, name)(spark, market.folder).collect())
    want = _ordered(getattr(market, name)())
    assert len(got) == len(want)
    for ours, plain in zip(got, want):
        for a, b in zip(ours, plain, strict=True):
            same = a == pytest.approx(b, rel=1e-7, abs=1e-9) if isinstance(b, float) and a is not None else a == b
            assert same, (ours, plain)
