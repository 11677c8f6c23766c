"""The command-line runner lists every job and writes results."""

from __future__ import annotations

import os

from barlake.__main__ import available_jobs, main


def test_cli_lists_jobs_and_writes(spark, data_root, workdir):
    assert {"gold_table", "leaderboard", "request_kpis", "stream_bar_merge"} <= set(available_jobs())
    out = os.path.join(workdir, "fresh")
    assert main(["fresh_tickers", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["ticker", "date"]
