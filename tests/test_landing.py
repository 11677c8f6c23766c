"""Landing diagnostics checked against exact counts."""

from __future__ import annotations

import os

import pytest

from barlake import jobs
from barlake.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_ticker_estimate_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = tables.landing(spark, folder).select("Ticker").distinct().where("Ticker IS NOT NULL").count()
    estimate = jobs.approx_distinct_tickers(spark, folder).first().n_tickers_est
    assert abs(estimate - exact) <= 0.05 * exact
