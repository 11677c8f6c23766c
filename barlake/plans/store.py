"""Bronze, Silver and Gold in a folder the user keeps; every run applies what has landed since.

A run merges the fetches that were not applied yet with the stored bars and first writes the
new bars of the tickers concerned to a folder of its own inside Bronze, which no reader sees yet.
Only then does it replace these tickers in the layers.  A run that stops half-way leaves its bars
behind, and the next run applies them again before anything else, so no row is lost or repeated
even if the stop came while a table was being replaced.

Use one run at a time on a store.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import schemas
from barlake.operators import profiling, ranking, reports
from barlake.operators.clean import build_silver
from barlake.operators.indicators import build_gold
from barlake.session import ensure_checkpoint_dir
from barlake.sources.storage import partitioned_writer
from barlake.streaming.upserts import (MERGED, by_ticker, changed_tickers, merge_batch, read_or_empty, read_tickers,
                                       replace_tickers, stage_rows, staged_rows)

_LAYERS = {"bronze": schemas.CURRENT_BARS, "silver": schemas.SILVER, "gold": schemas.GOLD}
_RUNS = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("folder", T.StringType()),
                      T.StructField("n_applied", T.LongType()), T.StructField("n_changed", T.LongType()),
                      T.StructField("finished", T.BooleanType())])
_FETCHES = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("folder", T.StringType())])
#: Columns of the published chart series, and of the index of reports.
SERIES_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "sma20", "sma50", "ret", "cum_ret", "vol20", "vol50"]
INDEX_COLUMNS = ["ticker", "n_rows", "first_date", "last_date", "position", *reports.LABEL_COLUMNS]


@dataclass(frozen=True)
class LayerStore:
    """The folder of the layers."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def layer(self, spark: SparkSession, name: str) -> DataFrame:
        """Stored ``bronze``, ``silver`` or ``gold``; no rows if the layer does not exist yet."""
        return read_tickers(spark, self.path(name), _LAYERS[name])


def _replace_changed(spark: SparkSession, store: LayerStore, folder: str) -> None:
    """Replace the tickers of a run's changes in the layers; Silver and Gold only where
    prices or volumes changed.  Doing it twice gives the same layers."""
    bronze, silver, gold = (store.path(name) for name in _LAYERS)
    changes = staged_rows(spark, bronze, folder, MERGED)
    changed = changed_tickers(changes)
    revised = changed.where("revised").select("Ticker")
    bars = build_silver(changes.where("revised"))
    bars = replace_tickers(bars, silver, revised, written=stage_rows(bars, silver))
    indicators = build_gold(by_ticker(bars))
    replace_tickers(indicators, gold, revised, written=stage_rows(indicators, gold))
    replace_tickers(changes.drop("revised"), bronze, changed, written=folder)


def refresh_store(spark: SparkSession, landing: DataFrame, store: LayerStore) -> DataFrame:
    """Apply the landed fetches that the store does not hold yet, late ones included.

    Returns one row: the run's number, landed rows applied, tickers whose bars changed, and
    the rows of each layer afterwards.
    """
    ensure_checkpoint_dir(spark)
    log = store.path("runs")

    def record(*run) -> None:
        spark.createDataFrame([run], _RUNS).coalesce(1).write.mode("append").parquet(log)

    runs = read_or_empty(spark, log, _RUNS).collect()  # two short rows for each run
    finished = {r.run for r in runs if r.finished}
    for stopped in (r for r in runs if r.run not in finished):
        if stopped.folder:
            _replace_changed(spark, store, stopped.folder)
        record(stopped.run, stopped.folder, stopped.n_applied, stopped.n_changed, True)

    known = read_or_empty(spark, log, _RUNS).select("folder").distinct()
    applied = read_or_empty(spark, store.path("fetches"), _FETCHES).join(known, "folder", "left_semi")
    batch = landing.join(applied, "fetch_id", "left_anti")
    fetches = batch.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    run, n_applied, n_changed, folder = 1 + len({r.run for r in runs}), fetches.agg(F.sum("n")).first()[0] or 0, 0, None
    if n_applied:
        folder = uuid.uuid4().hex
        _, changed = merge_batch(batch, store.path("bronze"), folder)
        n_changed = changed.where("revised").count()
        fetches.select("fetch_id", F.lit(folder).alias("folder")).write.mode("append").parquet(store.path("fetches"))
        record(run, folder, n_applied, n_changed, False)
        _replace_changed(spark, store, folder)
    record(run, folder, n_applied, n_changed, True)
    counts = [store.layer(spark, name).agg(F.count(F.lit(1)).alias(f"{name}_rows")) for name in _LAYERS]
    return (spark.range(1).select(F.lit(run).alias("run"), F.lit(n_applied).cast("long").alias("n_applied"),
                                  F.lit(n_changed).cast("long").alias("n_changed"))
            .join(F.broadcast(counts[0])).join(F.broadcast(counts[1])).join(F.broadcast(counts[2])))  # one row each


def publish_reports(spark: SparkSession, store: LayerStore) -> DataFrame:
    """Write the dashboard's tables from stored Gold and return the index of reports.

    Under ``reports``: ``series`` (sorted by ticker, so a viewer reads one ticker only),
    ``leaderboard`` and ``index``.  Gold is read twice: for the series, and for each ticker's
    latest values, from which the rest follows.
    """
    gold = store.layer(spark, "gold")
    latest = gold.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("date"),
        *[F.max_by(name, "date").alias(name) for name in ("close", "cum_ret", "vol20")]).checkpoint()
    if not latest.isEmpty():  # otherwise the series published before stay
        (partitioned_writer(gold.select(*SERIES_COLUMNS), "ticker", sort_by="date").mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(store.path("reports/series")))
    ranking.leaderboard(latest).write.mode("overwrite").parquet(store.path("reports/leaderboard"))
    index = (reports.with_labels(latest).withColumnRenamed("date", "last_date")
             .join(ranking.performance_ranking(latest).select("ticker", "position"), "ticker", "left"))
    index.select(*INDEX_COLUMNS).write.mode("overwrite").parquet(store.path("reports/index"))
    return spark.read.parquet(store.path("reports/index"))


def inspect_store(spark: SparkSession, store: LayerStore, ticker: str, n: int = 10) -> DataFrame:
    """Profile every column of the three stored layers.

    Also writes, to a new folder under ``inspections``, what one looks at next: for each layer
    its first ``n`` rows, its tickers and the last ``n`` bars of ``ticker``, and the ticker's
    first ``n`` Bronze bars.
    """
    folder = store.path(f"inspections/{uuid.uuid4().hex}")
    profiles = []
    for name in _LAYERS:
        rows = store.layer(spark, name).drop("fetch_id", "fetched_at")
        views = {"preview": rows.orderBy("ticker", "date").limit(n), "tickers": rows.select("ticker").distinct(),
                 "last_bars": rows.where(F.col("ticker") == ticker).orderBy(F.desc("date")).limit(n)}
        if name == "bronze":
            views["first_bars"] = rows.where(F.col("ticker") == ticker).orderBy("date").limit(n)
        for view, found in views.items():
            found.write.parquet(f"{folder}/{name}_{view}")
        profiles.append(profiling.layer_columns(rows, name))
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


# Reference SQL (DuckDB) for stores that hold all landed fetches; see the test suite.

#: Index of the published reports.
REPORT_INDEX_SQL = f"""
WITH g AS ({profiling.GOLD_SQL})
SELECT g.ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date, any_value(position) AS position
FROM g LEFT JOIN ({ranking.PERFORMANCE_RANKING_SQL}) USING (ticker) GROUP BY g.ticker
"""
