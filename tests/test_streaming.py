"""Streams and incremental refresh settle to the batch results whatever the arrival order,
and resume after a stop without losing or repeating input."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from barlake.operators.clean import build_silver
from barlake.operators.indicators import build_gold
from barlake.operators.merge import merge_versions
from barlake.plans.incremental import incremental_gold_refresh
from barlake.streaming.upserts import merge_batch, read_tickers, replace_tickers, store_bars
from barlake.streaming.bars import (BarStore, apply_landed_batch, current_bars_table, gold_table, latest_kpis_table,
                                    start_landing_stream)
from tests.builders import landing_rows, stored_rows

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 1, tzinfo=UTC)


def _fetches():
    """Three tickers, overlapping fetches, a revised partial bar, a repeated row and a tie."""
    rnd = random.Random(3)
    rows = []
    start = dt.date(2024, 1, 1)
    for fid in range(12):
        at = dt.datetime(2024, 3, 1, tzinfo=UTC) + dt.timedelta(days=fid // 2)
        ticker = ["AAA", "BBB", "CCC"][fid % 3]
        for d in range(fid, fid + 25):
            rows.append((ticker, start + dt.timedelta(days=d), round(rnd.uniform(50, 60), 2), fid, at))
    rows.append(rows[5])                                   # a row landed twice
    rows.append(("AAA", start, None, 99, dt.datetime(2024, 2, 1, tzinfo=UTC)))  # older: loses
    return rows


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_in_pieces_with_restart_equals_batch(spark, workdir):
    rows = _fetches()
    random.Random(1).shuffle(rows)
    src = os.path.join(workdir, "landing")
    pieces = [rows[i::4] for i in range(4)]
    for i, piece in enumerate(pieces[:2]):
        landing_rows(spark, piece).write.parquet(os.path.join(src, f"part{i}"))
    store, ckpt = BarStore(os.path.join(workdir, "store")), os.path.join(workdir, "ckpt")
    start_landing_stream(spark, src + "/*", store, ckpt, files_per_batch=1).awaitTermination()
    for i, piece in enumerate(pieces[2:], start=2):       # more files land after a stop
        landing_rows(spark, piece).write.parquet(os.path.join(src, f"part{i}"))
    start_landing_stream(spark, src + "/*", store, ckpt, files_per_batch=1).awaitTermination()

    everything = landing_rows(spark, rows)
    bars_cols = ["Ticker", "Date", "Close", "fetch_id"]
    assert _rows(current_bars_table(spark, store), bars_cols) == _rows(merge_versions(everything), bars_cols)
    gold_cols = ["ticker", "date", "close", "cum_ret", "sma20"]
    expected_gold = build_gold(build_silver(merge_versions(everything)))
    assert _rows(gold_table(spark, store), gold_cols) == _rows(expected_gold, gold_cols)
    kpis = {r.ticker: r.date for r in latest_kpis_table(spark, store).collect()}
    assert kpis == {r.ticker: r.date for r in expected_gold.groupBy("ticker").agg({"date": "max"})
                    .withColumnRenamed("max(date)", "date").collect()}


def test_incremental_refresh_resumes(spark, workdir):
    landed = landing_rows(spark, _fetches())
    store = BarStore(os.path.join(workdir, "inc"))
    first = incremental_gold_refresh(spark, landed, store, period="day")
    again = incremental_gold_refresh(spark, landed, store, period="day")   # nothing left to apply
    expected = build_gold(build_silver(merge_versions(landed)))
    cols = ["ticker", "date", "cum_ret"]
    assert _rows(first, cols) == _rows(expected, cols) == _rows(again, cols)


def test_a_batch_writes_merged_bars_once(spark, workdir):
    landed, store = landing_rows(spark, _fetches()), BarStore(os.path.join(workdir, "once"))
    apply_landed_batch(landed, store)
    assert stored_rows(store.root, "Open") == merge_versions(landed).count()


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def _files_of(spark, store, ticker):
    """All files that hold Gold rows of a ticker, with the time of their last change."""
    rows = spark.read.parquet(f"{store.gold}/rows").where(F.col("ticker") == ticker).select(F.input_file_name().alias("file")).distinct()
    return {r.file: os.stat(r.file.removeprefix("file://")).st_mtime_ns for r in rows.collect()}


def test_batches_leave_untouched_tickers_alone(spark, workdir):
    from barlake.streaming.bars import apply_landed_batch
    rows = _fetches()
    store = BarStore(os.path.join(workdir, "store"))
    apply_landed_batch(landing_rows(spark, rows), store)
    before = _files_of(spark, store, "BBB")
    assert before
    late = [("AAA", dt.date(2024, 1, 3), 77.0, 500, dt.datetime(2024, 4, 1, tzinfo=UTC))]
    apply_landed_batch(landing_rows(spark, late), store)
    assert _files_of(spark, store, "BBB") == before
    revised = {r.date: r.close for r in gold_table(spark, store).where("ticker = 'AAA'").collect()}
    assert revised[dt.date(2024, 1, 3)] == 77.0
    everything = landing_rows(spark, rows + late)
    expected = build_gold(build_silver(merge_versions(everything)))
    cols = ["ticker", "date", "cum_ret", "vol20"]
    assert _rows(gold_table(spark, store), cols) == _rows(expected, cols)


def test_ticker_left_without_gold_rows_disappears(spark, workdir):
    from barlake.streaming.bars import apply_landed_batch
    day0, day1 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    first = [("CCC", day0, 10.0, 1, BASE), ("CCC", day1, 11.0, 1, BASE),
             ("DDD", day0, 5.0, 1, BASE), ("DDD", day1, 6.0, 1, BASE)]
    store = BarStore(os.path.join(workdir, "store"))
    apply_landed_batch(landing_rows(spark, first), store)
    assert {r.ticker for r in gold_table(spark, store).collect()} == {"CCC", "DDD"}
    # A later fetch restates CCC's second bar without a close: Silver keeps one bar, Gold none.
    later = [("CCC", day1, float("nan"), 2, BASE + dt.timedelta(days=1))]
    apply_landed_batch(landing_rows(spark, later), store)
    assert {r.ticker for r in gold_table(spark, store).collect()} == {"DDD"}
    assert {r.ticker for r in latest_kpis_table(spark, store).collect()} == {"DDD"}
    expected = build_gold(build_silver(merge_versions(landing_rows(spark, first + later))))
    assert {r.ticker for r in expected.collect()} == {"DDD"}


def test_late_fetch_of_a_processed_month_is_applied(spark, workdir):
    """Invented bars: a second fetch lands in a month that was refreshed before."""
    rows = [("AAA", dt.date(2024, 1, d), 10.0 + d, 1, BASE) for d in (2, 3, 4)]
    store = BarStore(os.path.join(workdir, "late"))
    incremental_gold_refresh(spark, landing_rows(spark, rows), store)
    rows.append(("AAA", dt.date(2024, 1, 5), 20.0, 2, BASE + dt.timedelta(days=4)))
    landed = landing_rows(spark, rows)
    cols = ["ticker", "date", "cum_ret"]
    assert _rows(incremental_gold_refresh(spark, landed, store), cols) == _rows(
        build_gold(build_silver(merge_versions(landed))), cols)


@pytest.mark.parametrize("stop_at", ["refresh_gold", "refresh_latest_kpis", "store_bars"])
def test_replay_after_a_stop_completes_every_table(spark, workdir, monkeypatch, stop_at):
    from barlake.streaming import bars

    landed, store = landing_rows(spark, _fetches()), BarStore(os.path.join(workdir, "stopped"))
    work = getattr(bars, stop_at)

    def write_and_stop(*args):
        work(*args)
        raise InterruptedError(stop_at)

    with monkeypatch.context() as patched:
        patched.setattr(bars, stop_at, write_and_stop)
        with pytest.raises(InterruptedError):
            bars.apply_landed_batch(landed, store)
    bars.apply_landed_batch(landed, store)
    expected = build_gold(build_silver(merge_versions(landed)))
    assert _rows(gold_table(spark, store), ["ticker", "date", "cum_ret"]) == _rows(expected, ["ticker", "date", "cum_ret"])
    assert latest_kpis_table(spark, store).count() == expected.select("ticker").distinct().count()


def test_identical_refetch_leaves_gold_files(spark, workdir):
    from barlake.streaming.bars import apply_landed_batch

    rows, store = _fetches()[:25], BarStore(os.path.join(workdir, "again"))
    apply_landed_batch(landing_rows(spark, rows), store)
    before = _files(store.gold)
    apply_landed_batch(landing_rows(spark, [(*r[:3], 500, r[4] + dt.timedelta(days=40)) for r in rows]), store)
    assert _files(store.gold) == before
    assert {r.fetch_id for r in current_bars_table(spark, store).collect()} == {500}


def _stop_half_way(path):
    """A replacement that writes the new rows of ``path`` and stops before they become current."""
    from barlake.streaming.upserts import replace_tickers as replace

    def stop(df, target, *args, **kwargs):
        if target != path:
            return replace(df, target, *args, **kwargs)
        df.write.parquet(f"{target}/rows/written=stopped")
        raise InterruptedError(target)

    return stop


@pytest.mark.parametrize("table", ["bars", "gold", "kpis"])
def test_a_stop_between_removing_and_writing_loses_no_bars(spark, workdir, monkeypatch, table):
    from barlake.streaming import bars, upserts

    rows, store = _fetches(), BarStore(os.path.join(workdir, "removed"))
    bars.apply_landed_batch(landing_rows(spark, rows[:150]), store)
    with monkeypatch.context() as patched:
        patched.setattr(upserts, "replace_tickers", _stop_half_way(getattr(store, table)))
        with pytest.raises(InterruptedError):
            bars.apply_landed_batch(landing_rows(spark, rows[150:]), store)
    bars.apply_landed_batch(landing_rows(spark, rows[150:]), store)
    merged = merge_versions(landing_rows(spark, rows))
    expected, cols = build_gold(build_silver(merged)), ["ticker", "date", "cum_ret"]
    assert _rows(current_bars_table(spark, store), ["Ticker", "Date", "Close"]) == _rows(merged, ["Ticker", "Date", "Close"])
    assert _rows(gold_table(spark, store), cols) == _rows(expected, cols)
    assert latest_kpis_table(spark, store).count() == expected.select("ticker").distinct().count()


def test_small_partitions_are_written_by_several_tasks(spark, workdir):
    rows = spark.range(60).groupBy(F.col("id").cast("string").alias("ticker")).agg(F.max("id").alias("close"))
    replace_tickers(rows, f"{workdir}/kpis", rows.select("ticker"))
    assert read_tickers(spark, f"{workdir}/kpis", rows.schema).count() == 60
    files = spark.read.parquet(f"{workdir}/kpis/rows").inputFiles()
    assert len(files) == 8  # one for each shuffle partition, however many tickers there are
    assert len({os.path.basename(file).split("-")[1] for file in files}) > 1


def test_merging_reads_a_batch_twice_at_most(spark, workdir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    landed = spark.range(6).selectExpr("timestamp_seconds(id * 86400) Date", "1D Open", "1D High", "1D Low", "1D Close", "1D Volume",
                                       "'A' Ticker", "1L fetch_id", "timestamp_seconds(1) fetched_at")
    store_bars(landed, f"{workdir}/bars")
    later = landed.withColumn("fetch_id", F.lit(2).cast("long"))
    merged, changed = merge_batch(later.mapInArrow(counted, later.schema), f"{workdir}/bars")
    assert read.value <= 12
    assert {row.fetch_id for row in merged.collect()} == {2} and [tuple(row) for row in changed.collect()] == [("A", False)]
