"""Small stored summaries that answer for any span of time without reading the rows again.

Return quantiles come from one quantile sketch per ticker and month, visits from one set sketch
per ticker and week.  Sketches of several spans merge into one for all of them, with the same
bound on the error, and stay small however many rows they stand for.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions import calendar_date

#: Size of the quantile sketches: ranks are off by about 0.3%.
QUANTILE_SIZE = 1000
#: Binary logarithm of the hashes that a set sketch keeps: counts are off by about 0.8%, and exact below it.
SET_SIZE = 14
QUANTILES = {"q01": 0.01, "q05": 0.05, "q50": 0.5, "q95": 0.95, "q99": 0.99}


def write_return_sketches(adjusted: DataFrame, path: str) -> None:
    """Store the number, least and greatest of each ticker's returns in a month, and a sketch of them."""
    (adjusted.where(F.col("ret").isNotNull()).groupBy("ticker", F.trunc("date", "month").alias("month"))
     .agg(F.count("ret").alias("n_returns"), F.min("ret").alias("min_ret"), F.max("ret").alias("max_ret"),
          F.kll_sketch_agg_double("ret", F.lit(QUANTILE_SIZE)).alias("sketch")).write.mode("overwrite").parquet(path))


def read_return_sketches(spark: SparkSession, path: str, first: datetime.date | None = None,
                         last: datetime.date | None = None) -> DataFrame:
    """Stored monthly summaries, of all months or those from ``first`` to ``last``."""
    months = spark.read.parquet(path)
    months = months if first is None else months.where(F.col("month") >= F.trunc(F.lit(first), "month"))
    return months if last is None else months.where(F.col("month") <= F.lit(last))


def return_quantiles(months: DataFrame) -> DataFrame:
    """Quantiles of each ticker's returns per calendar year, and over all given months with a NULL year."""
    merged = (months.withColumn("year", F.year("month")).groupingSets([["ticker", "year"], ["ticker"]], "ticker", "year")
              .agg(F.sum("n_returns").alias("n_returns"), F.min("min_ret").alias("min_ret"), F.max("max_ret").alias("max_ret"),
                   F.kll_merge_agg_double("sketch", F.lit(QUANTILE_SIZE)).alias("sketch")))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()]
    return merged.select("ticker", "year", "n_returns", "min_ret", *quantiles, "max_ret")


def write_session_sketches(requests: DataFrame, path: str) -> None:
    """Store a sketch of the sessions that asked for each ticker in each week; weeks begin on Monday (UTC)."""
    week = F.trunc(calendar_date("requested_at"), "week").alias("week")
    (requests.where(F.col("ticker").isNotNull()).groupBy("ticker", week)
     .agg(F.theta_sketch_agg("session_id", SET_SIZE).alias("sketch")).write.mode("overwrite").parquet(path))


def returning_sessions(weeks: DataFrame) -> DataFrame:
    """Per ticker and week, its sessions and those among them that also asked for it the week before."""
    order = Window.partitionBy("ticker").orderBy("week")
    before = F.when(F.lag("week").over(order) == F.date_sub("week", 7), F.lag("sketch").over(order))
    counted = weeks.select("ticker", "week", "sketch", before.alias("before"), F.theta_sketch_estimate("sketch").alias("n_sessions"))
    both = F.when(F.col("before").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("before", "sketch")))
    return counted.select("ticker", "week", "n_sessions", F.least("n_sessions", F.coalesce(both, F.lit(0))).cast("long").alias("n_returning"))


def sessions_between(weeks: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Distinct sessions that asked for each ticker in the weeks that begin from ``first`` to ``last``."""
    return (weeks.where(F.col("week").between(first, last)).groupBy("ticker")
            .agg(F.theta_sketch_estimate(F.theta_union_agg("sketch", SET_SIZE)).alias("n_sessions")))
