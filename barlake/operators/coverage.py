"""Days missing inside the history of a ticker, and the vendor calls that would fill up its end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import is_number
from barlake.operators.clean import SILVER_SQL, SILVER_TYPES_SQL
from barlake.operators.positions import number_rows

#: Bars in the vendor's compact answer, calls it allows a day and seconds between two calls.
COMPACT_BARS, CALLS_A_DAY, SECONDS_A_CALL = 100, 500, 12


def trading_calendar(silver: DataFrame) -> DataFrame:
    """Dates that have bars: whether they are trading days, and the trading days around them.

    A trading day is one on which at least half of the tickers have a bar, among those whose
    history covers it.  The windows run over one row per calendar date, not over bars.
    """
    spans = silver.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    none = F.lit(0).cast("long").alias
    n = F.count(F.lit(1)).alias
    dates = (silver.groupBy("date").agg(n("bars")).select("date", "bars", none("starts"), none("ends"))
             .unionByName(spans.groupBy(F.col("first").alias("date")).agg(n("starts")).select("date", none("bars"), "starts", none("ends")))
             .unionByName(spans.groupBy(F.col("last").alias("date")).agg(n("ends")).select("date", none("bars"), none("starts"), "ends"))
             .groupBy("date").agg(*[F.sum(c).alias(c) for c in ("bars", "starts", "ends")]))
    to_now = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covering = F.sum("starts").over(to_now) - F.sum("ends").over(to_now) + F.col("ends")
    days = dates.withColumn("trading", 2 * F.col("bars") >= covering)
    day = F.when(F.col("trading"), F.col("date"))
    return days.select(
        "date", "trading", F.count(day).over(to_now).alias("day_number"),
        F.max(day).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)).alias("day_before"),
        F.min(day).over(Window.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)).alias("day_after"))


def history_gaps(bars: DataFrame) -> DataFrame:
    """Runs of trading days that a ticker lacks between its first and its last bar.

    ``bars`` are typed bars before those without a close are dropped, so that a gap can tell
    days that landed without a close (``n_without_close``) from days that never landed.
    """
    has_close = is_number("close")
    calendar = trading_calendar(bars.where(has_close).select("ticker", "date"))
    rows = bars.select("ticker", "date", has_close.alias("_close")).join(calendar, "date", "left")
    trading = F.coalesce("trading", F.lit(False))
    history = Window.partitionBy("ticker").orderBy("date")
    to_now = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    closing = F.when(F.col("_close"), F.col("date"))
    rows = (rows.withColumn("_empty", F.count_if(trading & ~F.col("_close")).over(to_now))
            .withColumn("_end", F.col("date").isin(F.min(closing).over(whole), F.max(closing).over(whole))))
    # Days on which the market was closed end no gap, except as the ends of the history.
    ends = rows.where(F.col("_close") & (trading | F.col("_end")))
    missing = F.col("day_number") - trading.cast("long") - F.lag("day_number").over(history)
    return (ends.select("ticker", F.lag("day_after").over(history).alias("first_missing"),
                        F.col("day_before").alias("last_missing"), missing.alias("n_missing"),
                        (F.col("_empty") - F.lag("_empty").over(history)).alias("n_without_close"))
            .where(F.col("n_missing") > 0))


def fetch_plan(listings: DataFrame, silver: DataFrame) -> DataFrame:
    """The next vendor calls for the configured tickers, those most behind first.

    Tickers without bars and listed tickers behind the latest date need a call.  The whole
    history is asked for where the compact answer would not reach back to the last bar.
    """
    last = silver.groupBy("ticker").agg(F.max("date").alias("last_date"))
    recent = silver.select("date").distinct().orderBy(F.desc("date")).limit(COMPACT_BARS + 1)
    reach = recent.agg(F.max("date").alias("_latest"), F.min("date").alias("_oldest"), F.count(F.lit(1)).alias("_dates"))
    rows = (listings.where("in_universe").select("ticker", "delisted_on").join(last, "ticker", "left")
            .join(F.broadcast(reach)))  # one row
    behind = F.col("delisted_on").isNull() & (F.col("last_date") < F.col("_latest"))
    beyond = (F.col("_dates") > COMPACT_BARS) & (F.col("last_date") < F.col("_oldest"))
    calls = rows.where(F.col("last_date").isNull() | behind).select(
        "ticker", "last_date", F.when(F.col("last_date").isNull() | beyond, "full").otherwise("compact").alias("output_size"))
    calls = number_rows(calls, [F.asc_nulls_first("last_date"), F.asc("ticker")])
    before = F.col("position") - 1
    return calls.select("position", "ticker", "last_date", "output_size",
                        (F.floor(before / CALLS_A_DAY) + 1).cast("int").alias("call_day"),
                        (before % CALLS_A_DAY * SECONDS_A_CALL).cast("int").alias("start_second"))


# Reference SQL (DuckDB) for the operators above; see the test suite.

#: Runs of missed trading days.
HISTORY_GAPS_SQL = f"""
WITH typed AS ({SILVER_TYPES_SQL}),
silver AS (SELECT ticker, date FROM typed WHERE close IS NOT NULL AND NOT isnan(close)),
spans AS (SELECT ticker, min(date) AS first, max(date) AS last FROM silver GROUP BY ticker),
bars AS (SELECT date, count(*) AS n FROM silver GROUP BY date),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM bars
         WHERE 2 * n >= (SELECT count(*) FROM spans WHERE bars.date BETWEEN first AND last)),
expected AS (SELECT s.ticker, d.date, d.i FROM spans s JOIN days d ON d.date BETWEEN s.first AND s.last),
missed AS (SELECT * FROM expected ANTI JOIN silver USING (ticker, date)),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run FROM missed)
SELECT r.ticker, min(r.date) AS first_missing, max(r.date) AS last_missing, count(*) AS n_missing,
       count(t.ticker) AS n_without_close
FROM runs r LEFT JOIN (SELECT DISTINCT ticker, date FROM typed) t ON t.ticker = r.ticker AND t.date = r.date
GROUP BY r.ticker, r.run
"""

#: The next vendor calls.
FETCH_PLAN_SQL = f"""
WITH silver AS ({SILVER_SQL}),
dates AS (SELECT DISTINCT date FROM silver),
last AS (SELECT ticker, max(date) AS last_date FROM silver GROUP BY ticker),
calls AS (
  SELECT l.ticker, last_date,
         CASE WHEN last_date IS NULL OR (SELECT count(*) FROM dates WHERE date > last_date) > 100
              THEN 'full' ELSE 'compact' END AS output_size
  FROM listings l LEFT JOIN last USING (ticker)
  WHERE in_universe AND (last_date IS NULL
                         OR delisted_on IS NULL AND last_date < (SELECT max(date) FROM dates))),
numbered AS (SELECT row_number() OVER (ORDER BY last_date NULLS FIRST, ticker) AS position, * FROM calls)
SELECT CAST(position AS INTEGER) AS position, ticker, last_date, output_size,
       CAST((position - 1) // 500 + 1 AS INTEGER) AS call_day, CAST((position - 1) % 500 * 12 AS INTEGER) AS start_second
FROM numbered
"""
