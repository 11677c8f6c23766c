"""Current Bronze bars from landed fetches, and landing diagnostics.

Landed fetches repeat the same (Ticker, Date) many times: overlapping histories,
restated partial bars, fetches landed twice.  The current bar of a key is the
version from the latest fetch (greatest ``fetched_at``, then ``fetch_id``).

All operators here aggregate on (Ticker, Date) or finer keys.  A heavily watched
ticker spreads over its many days, so no single task receives a hot group, and
every aggregate combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import calendar_date, utc_instant
from barlake.schemas import CURRENT_BARS_COLUMNS

_VALUES = ["Open", "High", "Low", "Close", "Volume"]


def merge_versions(bars: DataFrame) -> DataFrame:
    """One row per (Ticker, Date): the version of the latest fetch, kept whole.

    The winning version keeps its NULL and NaN values even where an older fetch had a
    number.  Copies within a fetch are identical, so which copy wins does not matter.
    The result does not depend on row order or partitioning.

    ``max`` over a struct led by (fetched_at, fetch_id) picks the latest version with
    its values in one aggregate, combined map-side, so a ticker re-delivered by many
    fetches is reduced before the shuffle.
    """
    latest = F.max(F.struct("fetched_at", "fetch_id", *_VALUES)).alias("_v")
    return (bars.groupBy("Ticker", "Date").agg(latest)
            .select(*[F.col(f"_v.{c}").alias(c) if c not in ("Ticker", "Date") else c
                      for c in CURRENT_BARS_COLUMNS]))


def bars_as_of(bars: DataFrame, cutoff) -> DataFrame:
    """Current bars as they stood at ``cutoff``: the merge over fetches made by then.

    The filter on ``fetched_at`` is pushed into the Parquet scan.
    """
    return merge_versions(bars.where(F.col("fetched_at") <= utc_instant(cutoff)))


def universe_tickers(listings: DataFrame) -> DataFrame:
    """Tickers configured for fetching and reporting (``in_universe`` true), exact text."""
    return listings.where(F.col("in_universe")).select("ticker").distinct()


def restrict_to_universe(df: DataFrame, listings: DataFrame, ticker_col: str = "Ticker") -> DataFrame:
    """Rows whose ticker is, as exact text, a configured universe ticker.

    A left semi join: no row is duplicated, and adaptive execution broadcasts the
    ticker list when its measured size is small.
    """
    uni = universe_tickers(listings).withColumnRenamed("ticker", "_uni_ticker")
    return df.join(uni, F.col(ticker_col) == F.col("_uni_ticker"), "left_semi")


def universe_gaps(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Configured tickers that never occur in the landed bars."""
    landed = bars.select(F.col("Ticker").alias("_landed")).distinct()
    return (listings.where(F.col("in_universe"))
            .join(landed, F.col("ticker") == F.col("_landed"), "left_anti")
            .select("ticker", "company", "listed_on", "delisted_on"))


def landing_duplicates(bars: DataFrame) -> DataFrame:
    """Rows landed more than once within one fetch, with their number of copies."""
    return (bars.groupBy("fetch_id", "Ticker", "Date").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def restatements(bars: DataFrame) -> DataFrame:
    """Ticker days delivered with different values by different fetches.

    A version is (Open, High, Low, Close, Volume) with NULL equal to NULL and NaN
    equal to NaN; grouping on the struct gives exactly that equality.  Rows of one fetch
    for the same day are copies, so each fetch is reduced to one row first.
    """
    by_fetch = F.struct("fetched_at", "fetch_id", "version.Close")
    fetches = bars.groupBy("Ticker", "Date", "fetch_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.min(F.struct(*_VALUES)).alias("version"))
    return (fetches.groupBy("Ticker", "Date")
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.count_distinct("version").alias("n_versions"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.min(by_fetch)["Close"].alias("close_first"),
                 F.max(by_fetch)["Close"].alias("close_last"))
            .where(F.col("n_versions") >= 2))


def landing_profile(bars: DataFrame) -> DataFrame:
    """Per-ticker health of the landed data."""
    close = F.col("Close")
    return bars.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("fetch_id").alias("n_fetches"),
        F.count_distinct("Date").alias("n_days"),
        F.count(F.when(close.isNull(), 1)).alias("n_null_close"),
        F.count(F.when(F.isnan(close), 1)).alias("n_nan_close"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.max("fetched_at").alias("last_fetched_at"))


def fetch_freshness(bars: DataFrame) -> DataFrame:
    """Per fetch and ticker: when it ran, its latest bar day and the gap in days.

    The bar day is the UTC calendar date of the bar instant (US Central midnight falls on
    the same date).  ``lag_days`` counts calendar days from the latest bar day to the UTC
    date of ``fetched_at``.  Copies of a fetch combine map-side.
    """
    day = calendar_date("Date")
    out = bars.groupBy("fetch_id", "Ticker").agg(
        F.max("fetched_at").alias("fetched_at"), F.max(day).alias("last_bar_day"),
        F.count_distinct(day).alias("n_days"))
    return out.withColumn("lag_days", F.datediff(calendar_date("fetched_at"), F.col("last_bar_day")))


def listing_mismatches(listings: DataFrame, bars: DataFrame, tolerance_days: int = 5) -> DataFrame:
    """Listings whose recorded dates disagree with the landed bars by more than
    ``tolerance_days``.

    ``listed_on`` is compared with the first bar day and ``delisted_on`` (the day after the
    last trading day) with the day after the last bar.  Only tickers with landed bars are
    checked; a NULL date is not a mismatch.  The landed side is reduced to one row per
    ticker before the join.
    """
    day = calendar_date("Date")
    span = bars.groupBy(F.col("Ticker").alias("_bar_ticker")).agg(
        F.min(day).alias("first_bar_day"), F.max(day).alias("last_bar_day"))
    joined = listings.join(span, listings["ticker"] == span["_bar_ticker"]).drop("_bar_ticker")
    listed_gap = F.datediff("listed_on", "first_bar_day")
    delisted_gap = F.datediff("delisted_on", F.date_add("last_bar_day", 1))
    out = joined.select("ticker", "listed_on", "first_bar_day", listed_gap.alias("listed_gap_days"),
                        "delisted_on", "last_bar_day", delisted_gap.alias("delisted_gap_days"))
    too_far = (F.coalesce(F.abs("listed_gap_days") > tolerance_days, F.lit(False))
               | F.coalesce(F.abs("delisted_gap_days") > tolerance_days, F.lit(False)))
    return out.where(too_far)


def approx_ticker_count(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct ticker texts (relative standard deviation ``rsd``)."""
    return bars.agg(F.approx_count_distinct("Ticker", rsd).cast("double").alias("n_tickers_est"))


# Reference SQL (DuckDB, input tables as views under their names) stating what the
# operators above return; the test suite compares the operators with it.

#: Current bars: per (Ticker, Date) the row of the latest fetch.
CURRENT_BARS_SQL = """
SELECT "Date", "Open", "High", "Low", "Close", "Volume", "Ticker", fetch_id, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY "Ticker", "Date"
                                   ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM bar_landing)
WHERE rn = 1
"""

#: Current bars as of 2025-12-01 00:00:00 UTC.
BARS_AS_OF_DEFAULT_SQL = CURRENT_BARS_SQL.replace(
    "FROM bar_landing)",
    "FROM bar_landing WHERE fetched_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00')")

#: Current bars of the universe tickers.
UNIVERSE_BARS_SQL = f"""
SELECT * FROM ({CURRENT_BARS_SQL}) b
WHERE "Ticker" IN (SELECT ticker FROM listings WHERE in_universe)
"""

#: Universe tickers never landed.
UNIVERSE_GAPS_SQL = """
SELECT ticker, company, listed_on, delisted_on FROM listings
WHERE in_universe AND ticker NOT IN (SELECT DISTINCT "Ticker" FROM bar_landing)
"""

#: Copies of a row within one fetch.
LANDING_DUPLICATES_SQL = """
SELECT fetch_id, "Ticker", "Date", count(*) AS copies FROM bar_landing
GROUP BY fetch_id, "Ticker", "Date" HAVING count(*) > 1
"""

#: Ticker days with two or more distinct versions.
RESTATEMENTS_SQL = """
SELECT "Ticker", "Date", count(DISTINCT fetch_id) AS n_fetches,
       count(DISTINCT ("Open", "High", "Low", "Close", "Volume")) AS n_versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_min_null("Close", (fetched_at, fetch_id)) AS close_first,
       arg_max_null("Close", (fetched_at, fetch_id)) AS close_last
FROM bar_landing GROUP BY "Ticker", "Date"
HAVING count(DISTINCT ("Open", "High", "Low", "Close", "Volume")) >= 2
"""

#: Landed-data health per ticker.
LANDING_PROFILE_SQL = """
SELECT "Ticker", count(*) AS n_rows, count(DISTINCT fetch_id) AS n_fetches,
       count(DISTINCT "Date") AS n_days,
       count(*) FILTER (WHERE "Close" IS NULL) AS n_null_close,
       count(*) FILTER (WHERE isnan("Close")) AS n_nan_close,
       min("Date") AS first_date, max("Date") AS last_date, max(fetched_at) AS last_fetched_at
FROM bar_landing GROUP BY "Ticker"
"""

#: Latest bar day and lag per fetch and ticker.
FETCH_FRESHNESS_SQL = """
SELECT fetch_id, "Ticker", max(fetched_at) AS fetched_at,
       max(CAST(timezone('UTC', "Date") AS DATE)) AS last_bar_day,
       count(DISTINCT CAST(timezone('UTC', "Date") AS DATE)) AS n_days,
       CAST(max(CAST(timezone('UTC', fetched_at) AS DATE)) - max(CAST(timezone('UTC', "Date") AS DATE))
            AS INTEGER) AS lag_days
FROM bar_landing GROUP BY fetch_id, "Ticker"
"""

#: Listings whose dates disagree with landed bars by more than five days.
LISTING_MISMATCHES_SQL = """
WITH s AS (SELECT "Ticker", min(CAST(timezone('UTC', "Date") AS DATE)) AS first_bar_day,
                  max(CAST(timezone('UTC', "Date") AS DATE)) AS last_bar_day
           FROM bar_landing GROUP BY "Ticker"),
j AS (SELECT l.ticker, l.listed_on, s.first_bar_day,
             CAST(l.listed_on - s.first_bar_day AS INTEGER) AS listed_gap_days,
             l.delisted_on, s.last_bar_day,
             CAST(l.delisted_on - (s.last_bar_day + 1) AS INTEGER) AS delisted_gap_days
      FROM listings l JOIN s ON l.ticker = s."Ticker")
SELECT * FROM j
WHERE coalesce(abs(listed_gap_days) > 5, false) OR coalesce(abs(delisted_gap_days) > 5, false)
"""
