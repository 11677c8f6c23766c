"""Dashboard use followed live: visits, and how fresh the data behind each request was.

Both streams keep their progress and state in a checkpoint folder, forget what no later row can
still change, and append finished rows to a table.  A row counts as finished once the watermark
has passed it, so the last rows of a feed wait for later ones.  When a feed ends,
:func:`end_feed` moves its clock on, and the next run of the stream finishes all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barlake import schemas
from barlake.streaming.upserts import read_or_empty

#: How late a row may arrive, measured against the latest row before it.
LATENESS = timedelta(hours=1)
#: The pause that ends a visit, and how far back fetches count for a request.
PAUSE, FETCH_WINDOW = timedelta(minutes=30), timedelta(hours=24)
#: Requests are answered together for each span of this length, once it is over.
SPAN = timedelta(hours=6)

_CLOCK = T.StructType([T.StructField("at", T.TimestampType())])
VISITS = T.StructType([T.StructField("session_id", T.StringType()), T.StructField("visit_start", T.TimestampType()),
                       T.StructField("visit_end", T.TimestampType()), T.StructField("n_requests", T.LongType()),
                       T.StructField("n_tickers", T.LongType())])
ANSWERS = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampType()),
                        T.StructField("ticker", T.StringType()), T.StructField("n_fetches", T.LongType()),
                        T.StructField("last_fetched_at", T.TimestampType())])


@dataclass(frozen=True)
class FeedStore:
    """Folder of one stream: its results, progress and clock."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _interval(span: timedelta) -> str:
    return f"{int(span.total_seconds() * 1_000_000)} microseconds"


def _ticks(spark: SparkSession, store: FeedStore) -> DataFrame:
    """The feed's clock as a stream; its folder is made on first use.

    Ticks are rows without a request.  They must not be filtered out before the results, as Spark
    would then drop them before the watermark sees them.
    """
    spark.createDataFrame([], _CLOCK).coalesce(1).write.mode("ignore").parquet(store.path("clock"))
    return spark.readStream.schema(_CLOCK).parquet(store.path("clock"))


def end_feed(spark: SparkSession, store: FeedStore, last: datetime) -> None:
    """State that no row up to ``last`` will come any more.  Rows from before would be too late afterwards."""
    after = last + LATENESS + FETCH_WINDOW + PAUSE
    spark.createDataFrame([(after,)], _CLOCK).coalesce(1).write.mode("append").parquet(store.path("clock"))


def _read(spark: SparkSession, schema: T.StructType, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def _started(rows: DataFrame, store: FeedStore, name: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", store.path("checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start(store.path(name))


def start_visit_stream(spark: SparkSession, source: str, store: FeedStore, available_now: bool = True,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Group the requests of each session into visits that end after a pause of more than 30 minutes."""
    requests = _read(spark, schemas.REQUESTS, source, files_per_batch).select(
        "session_id", F.col("requested_at").alias("at"), "ticker", "request_id")
    both = requests.unionByName(_ticks(spark, store), allowMissingColumns=True)
    visit = F.session_window("at", _interval(PAUSE))
    visits = (both.withWatermark("at", _interval(LATENESS)).groupBy(visit, "session_id")
              .agg(F.min("at").alias("visit_start"), F.max("at").alias("visit_end"), F.count("request_id").alias("n_requests"),
                   F.size(F.collect_set("ticker")).cast("long").alias("n_tickers")))
    return _started(visits.where("n_requests > 0").select(*VISITS.fieldNames()), store, "visits", available_now)


def visits_table(spark: SparkSession, store: FeedStore) -> DataFrame:
    """All finished visits: session, first and last request, requests, and distinct tickers asked for."""
    return read_or_empty(spark, store.path("visits"), VISITS)


def start_freshness_stream(spark: SparkSession, requests: str, landing: str, store: FeedStore, available_now: bool = True,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Count for every request the fetches of its ticker in the 24 hours before it.

    A fetch lands as one row per bar; it is counted once.  Requests and fetches of a ticker are
    gathered in overlapping windows: the last ``SPAN`` of a window holds the requests that it
    answers, the time before it the fetches that may still count.  Each window is answered in one
    pass over its sorted times, so a ticker with many requests and fetches needs no pairs of them.
    The columns of keys are given a value in any case, because stored state must have the same
    schema in every batch, whichever source has new rows.
    """
    late, clock = _interval(LATENESS), _ticks(spark, store)
    no_time = F.timestamp_seconds(F.lit(0))
    asked = (_read(spark, schemas.REQUESTS, requests, files_per_batch).where("requested_at IS NOT NULL")
             .select("ticker", F.col("requested_at").alias("at"), "request_id")
             .unionByName(clock, allowMissingColumns=True)
             .select(F.coalesce("ticker", F.lit("")).alias("ticker"), F.col("ticker").isNotNull().alias("named"),
                     F.coalesce("at", no_time).alias("at"), "request_id", F.lit(None).cast("long").alias("fetch_id"),
                     F.lit(False).alias("fetched"))
             .withWatermark("at", late))
    fetches = (_read(spark, schemas.LANDING, landing, files_per_batch).where("Ticker IS NOT NULL")
               .select(F.col("Ticker").alias("ticker"), F.col("fetched_at").alias("at"), "fetch_id", F.lit(True).alias("fetched"))
               .unionByName(clock, allowMissingColumns=True)
               .select(F.coalesce("ticker", F.lit("")).alias("ticker"), F.lit(True).alias("named"),
                       F.coalesce("at", no_time).alias("at"), F.lit(None).cast("long").alias("request_id"), "fetch_id",
                       F.coalesce("fetched", F.lit(False)).alias("fetched"))
               .withWatermark("at", late)
               .dropDuplicatesWithinWatermark(["ticker", "fetch_id", "at", "fetched"]))
    answered_here = F.col("at") >= F.col("window.end") - F.expr(f"INTERVAL {int(SPAN.total_seconds())} SECONDS")
    time = F.unix_micros("at")
    gathered = (asked.unionByName(fetches)
                .withColumn("window", F.window("at", _interval(FETCH_WINDOW + SPAN), _interval(SPAN)))
                .where(F.col("request_id").isNull() | answered_here)
                .groupBy("window", "ticker", "named")
                .agg(F.collect_list(F.when(F.col("request_id").isNotNull(), F.struct("request_id", time.alias("at")))).alias("asked"),
                     F.collect_list(F.when(F.col("fetched"), time)).alias("times"),
                     F.collect_list(F.when(F.col("fetch_id").isNotNull(), F.struct("fetch_id", time.alias("at")))).alias("fetches"))
                .where(F.size("asked") > 0)
                .select(F.when(F.col("named"), F.col("ticker")).alias("ticker"), "asked.request_id", F.col("asked.at").alias("asked_at"),
                        "times", "fetches.fetch_id", F.col("fetches.at").alias("fetched_at")))
    counted = gathered.mapInPandas(_answers, "request_id long, asked_at long, ticker string, n_fetches long, last_at long")
    answers = counted.select("request_id", F.timestamp_micros("asked_at").alias("requested_at"), "ticker", "n_fetches",
                             F.timestamp_micros("last_at").alias("last_fetched_at"))
    return _started(answers, store, "answers", available_now)


def _answers(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per request of each group, with the fetches that count for it; times in microseconds."""
    for group in groups:
        for row in group.itertuples(index=False):
            n, last = count_fetches(*(np.asarray(values, dtype=np.int64)
                                      for values in (row.asked_at, row.times, row.fetch_id, row.fetched_at)))
            yield pd.DataFrame({"request_id": row.request_id, "asked_at": row.asked_at, "ticker": row.ticker, "n_fetches": n,
                                "last_at": pd.array(last, dtype="Int64")})


def count_fetches(asked: np.ndarray, times: np.ndarray, fetch_ids: np.ndarray,
                  fetched: np.ndarray) -> tuple[np.ndarray, pd.arrays.IntegerArray]:
    """For each time asked: distinct fetches in the 24 hours up to it, and the time of the last one.

    A fetch counts from its time for 24 hours, or until the same fetch occurs again; so the number
    at a moment is that of the fetches begun less that of those ended before.
    """
    span = int(FETCH_WINDOW.total_seconds()) * 1_000_000
    order = np.lexsort((fetched, fetch_ids))
    ids, begins = fetch_ids[order], fetched[order]
    ends = begins + span
    again = np.flatnonzero(ids[1:] == ids[:-1])
    ends[again] = np.minimum(ends[again], begins[again + 1] - 1)
    n = np.searchsorted(np.sort(begins), asked, "right") - np.searchsorted(np.sort(ends), asked, "left")
    times = np.sort(np.append(times, np.iinfo(np.int64).min // 2))
    last = times[np.searchsorted(times, asked, "right") - 1]
    return n, pd.arrays.IntegerArray(last, last < asked - span)


def freshness_table(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Every finished request with its number of fetches, the last one and its age in whole seconds."""
    age = F.floor((F.unix_micros("requested_at") - F.unix_micros("last_fetched_at")) / 1_000_000)
    return read_or_empty(spark, store.path("answers"), ANSWERS).withColumn("age_seconds", age)
