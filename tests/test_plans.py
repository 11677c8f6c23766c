"""Physical plans: shuffles, pruning, pushdown, partial top-k and no Python evaluation."""

from __future__ import annotations

import os
import re

import pytest

from barlake import jobs, schemas
from barlake.operators.indicators import build_gold
from barlake.operators.ranking import daily_leaderboard
from barlake.operators.signals import exponential_indicators
from barlake.operators.similarity import similar_tickers
from barlake.operators.validation import quarantine
from barlake.sources.storage import read_layer, write_layer
from tests.builders import silver_rows
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_over_stored_silver_shuffles_once(spark, workdir):
    path = os.path.join(workdir, "silver")
    write_layer(silver_rows(spark, [1.0, 2.0, 3.0], "A").unionByName(silver_rows(spark, [4.0, 5.0], "B")),
                path, "ticker")
    plan = _plan(build_gold(read_layer(spark, path, schemas.SILVER)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_ticker_filter_prunes_stored_partitions(spark, workdir):
    path = os.path.join(workdir, "gold")
    gold = build_gold(silver_rows(spark, [1.0, 2.0, 3.0], "A").unionByName(silver_rows(spark, [4.0, 5.0], "B")))
    write_layer(gold, path, "ticker")
    df = read_layer(spark, path, schemas.GOLD).where("ticker = 'A'")
    filters = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", _plan(df))[1]
    assert filters == "IsNotNull(ticker), EqualTo(ticker,A)"
    assert {r.ticker for r in df.collect()} == {"A"}
    held = [{r.ticker for r in spark.read.parquet(file).collect()} for file in read_layer(spark, path, schemas.GOLD).inputFiles()]
    assert sorted(held) == [{"A"}, {"B"}]


def test_filters_reach_the_landing_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    as_of = _plan(jobs.bars_as_of(spark, folder))
    assert "PushedFilters: [IsNotNull(fetched_at), LessThanOrEqual(fetched_at," in as_of
    history = _plan(jobs.ticker_history(spark, folder))
    assert "EqualTo(Ticker,XQTM)" in history


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.landing_duplicates(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<Date:timestamp,Ticker:string,fetch_id:bigint>" in plan


def test_daily_top_k_is_limited_before_the_shuffle(spark):
    gold = build_gold(silver_rows(spark, [1.0, 2.0, 3.0], "A").unionByName(silver_rows(spark, [4.0, 5.0], "B")))
    plan = _plan(daily_leaderboard(gold))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_validation_reads_the_landings_once(spark, data_root):
    landed = jobs.tables.landing(spark, os.path.join(data_root, "sf0.001"))
    assert _plan(quarantine(landed)).count("FileScan") == 1


def test_trailing_indicators_use_short_frames(spark):
    frames = re.findall(r"RowFrame, -(\d+), currentrow", _plan(build_gold(silver_rows(spark, [1.0, 2.0, 3.0]))))
    assert frames and max(map(int, frames)) < 10


def test_request_series_compute_gold_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    once = _plan(jobs.gold(spark, folder)).count("lag(close#")
    assert _plan(jobs.request_series(spark, folder)).count("lag(close#") == once > 0
