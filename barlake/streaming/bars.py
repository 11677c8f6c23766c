"""Layers maintained from landed fetches read as a stream.

Each micro-batch is upserted into the current-bars table (latest fetch wins per
ticker and day, so late and out-of-order rows settle to the same table as a
batch merge); tickers whose bars changed get their Gold rows and latest KPIs
recomputed.  Progress lives in the stream's checkpoint folder: after a stop the
query resumes from the last committed batch.  All changes go through a journal, so a
batch that stopped while a table was being replaced is completed by the next run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barlake import schemas
from barlake.operators.clean import build_silver
from barlake.streaming.journal import Journal
from barlake.streaming.upserts import (MERGED, changed_tickers, merge_batch, read_tickers, refresh_gold, refresh_latest_kpis,
                                       staged_rows, store_bars)

#: Stored latest KPIs.
KPI_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("close", T.DoubleType()),
                           T.StructField("cum_ret", T.DoubleType()),
                           T.StructField("vol20", T.DoubleType()),
                           T.StructField("ticker", T.StringType())])


@dataclass(frozen=True)
class BarStore:
    """Folders of the maintained tables."""

    root: str

    @property
    def bars(self) -> str:
        return f"{self.root.rstrip('/')}/current_bars"

    @property
    def gold(self) -> str:
        return f"{self.root.rstrip('/')}/gold"

    @property
    def kpis(self) -> str:
        return f"{self.root.rstrip('/')}/latest_kpis"


def apply_landed_batch(batch: DataFrame, store: BarStore, gold: bool = True,
                       kpis: bool = True) -> None:
    """Upsert one batch of landed rows; refresh Gold (and latest KPIs) of tickers whose
    prices or volumes changed, then store the bars."""
    spark = batch.sparkSession

    def replace(tables: dict[str, DataFrame]) -> None:
        written = tables["merged"].first().written
        merged = staged_rows(spark, store.bars, written, MERGED)
        changed = changed_tickers(merged)
        revised = changed.where("revised").select("Ticker")
        if gold and not revised.isEmpty():
            new_gold = refresh_gold(build_silver(merged.where("revised")), store.gold, revised)
            if kpis:
                refresh_latest_kpis(new_gold, revised, store.kpis)
        store_bars(merged.select(*schemas.CURRENT_BARS_COLUMNS), store.bars, written)

    journal = Journal(spark, store.root, replace)
    journal.recover()
    written = uuid.uuid4().hex
    _, changed = merge_batch(batch, store.bars, written)
    if not changed.isEmpty():
        journal.apply({"merged": spark.createDataFrame([(written,)], "written string").coalesce(1)})


def start_landing_stream(spark: SparkSession, source: str, store: BarStore, checkpoint: str,
                         gold: bool = True, files_per_batch: int | None = None,
                         available_now: bool = True):
    """Start a stream over landed Parquet files under ``source`` that maintains ``store``.

    With ``available_now`` the query processes everything present and stops; otherwise
    it keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(schemas.LANDING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(source).writeStream
              .foreachBatch(lambda df, _batch_id: apply_landed_batch(df, store, gold))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_bars_table(spark: SparkSession, store: BarStore) -> DataFrame:
    return read_tickers(spark, store.bars, schemas.CURRENT_BARS)


def gold_table(spark: SparkSession, store: BarStore) -> DataFrame:
    return read_tickers(spark, store.gold, schemas.GOLD)


def latest_kpis_table(spark: SparkSession, store: BarStore) -> DataFrame:
    return read_tickers(spark, store.kpis, KPI_SCHEMA).select("ticker", "date", "close", "cum_ret", "vol20")
