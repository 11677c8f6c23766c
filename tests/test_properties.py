"""Property tests on generated inputs: merge against brute force, Gold invariants."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barlake.operators.indicators import build_gold
from barlake.operators.merge import merge_versions
from tests.builders import landing_rows, silver_rows

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 1, tzinfo=UTC)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

closes = st.one_of(st.none(), st.just(float("nan")), st.floats(1, 500, allow_nan=False))
# (ticker, day offset, close, fetch id); tickers differ only in case to test exact text.
landed = st.lists(st.tuples(st.sampled_from(["AAA", "BBB", "aaa"]), st.integers(0, 6), closes,
                            st.integers(1, 5)), min_size=1, max_size=40)


def _fetched_at(fetch_id):
    """Fetch 5 shares its time with fetch 4, so ties fall to the larger id."""
    return BASE + dt.timedelta(hours=10 * min(fetch_id, 4))


def _close_key(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


@SETTINGS
@given(rows=landed)
def test_merge_matches_brute_force(spark, rows):
    versions = {}
    for ticker, offset, close, fid in rows:
        day = dt.date(2024, 1, 1) + dt.timedelta(days=offset)
        versions.setdefault((fid, ticker, day), close)   # copies within a fetch are identical
    built = [(t, d, c, fid, _fetched_at(fid)) for (fid, t, d), c in versions.items()]
    want = {}
    for ticker, day, close, fid, at in built:
        best = want.get((ticker, day))
        if best is None or (at, fid) > (best[2], best[0]):
            want[(ticker, day)] = (fid, _close_key(close), at)
    got = {(r.Ticker, r.Date.date()): (r.fetch_id, _close_key(r.Close))
           for r in merge_versions(landing_rows(spark, built)).collect()}
    assert got == {k: v[:2] for k, v in want.items()}


prices = st.lists(st.floats(1, 1000, allow_nan=False), min_size=2, max_size=80)


@SETTINGS
@given(closes=prices)
def test_gold_invariants(spark, closes):
    gold = build_gold(silver_rows(spark, closes)).orderBy("date").collect()
    assert len(gold) == len(closes) - 1
    first = closes[0]
    for i, r in enumerate(gold, start=1):
        assert math.isclose(r.cum_ret, closes[i] / first - 1, rel_tol=1e-9, abs_tol=1e-9)
        assert r.cum_max >= r.cum_ret and r.drawdown <= 0
        assert (r.vol20 is None) == (i < 20) and (r.vol50 is None) == (i < 50)
    assert sum(r.sharpe20 is None for r in gold) >= 1

