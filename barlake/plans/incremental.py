"""Incremental Gold refresh over successive batches of whole fetches.

Landed fetches that have not been applied yet are grouped by the calendar period of
``fetched_at`` (a fetch has a single ``fetched_at``, so batches hold whole fetches) and
applied in time order with the same idempotent upserts the streams use.  The ids of applied
fetches are recorded in a commit log inside the store.  So a rerun resumes after a stop, and
a fetch that lands late, in a period already processed, is still applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.session import ensure_checkpoint_dir
from barlake.streaming.bars import BarStore, apply_landed_batch, gold_table
from barlake.streaming.upserts import read_or_empty

_APPLIED = T.StructType([T.StructField("fetch_id", T.LongType())])


def _commit_log(store: BarStore) -> str:
    return f"{store.root.rstrip('/')}/_fetches_applied"


def batch_starts(landing: DataFrame, period: str = "month") -> list[int]:
    """Starts of the periods that hold fetches, in microseconds since the epoch, oldest
    first: one batch each (a short list of keys)."""
    starts = (landing.select(F.unix_micros(F.date_trunc(period, "fetched_at")).alias("b")).distinct()
              .where(F.col("b").isNotNull()).orderBy("b"))
    return [r.b for r in starts.collect()]


def incremental_gold_refresh(spark: SparkSession, landing: DataFrame, store: BarStore,
                             period: str = "month") -> DataFrame:
    """Apply landed fetches period by period to the stored layers; return stored Gold.

    After every batch, stored Gold equals Gold computed from all fetches applied so far.
    Each batch is a range of ``fetched_at``, which the scan of the landings can use.
    """
    ensure_checkpoint_dir(spark)
    log = _commit_log(store)
    pending = landing.join(read_or_empty(spark, log, _APPLIED), "fetch_id", "left_anti")
    for start in batch_starts(pending, period):
        begin = F.timestamp_micros(F.lit(start))
        in_period = (F.col("fetched_at") >= begin) & (F.col("fetched_at") < begin + F.expr(f"INTERVAL 1 {period}"))
        applied = read_or_empty(spark, log, _APPLIED)
        batch = landing.where(in_period).join(applied, "fetch_id", "left_anti")
        fetches = batch.select("fetch_id").distinct().checkpoint()
        apply_landed_batch(batch, store, kpis=False)
        fetches.write.mode("append").parquet(log)
    return gold_table(spark, store)
