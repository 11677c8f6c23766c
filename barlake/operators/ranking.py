"""Latest rows, freshness and performance rankings over Gold.

Rankings order by cumulative return descending with NULL last and ties broken
by ticker ascending (string order is by code point).  Top and bottom sides are
top-k problems: ``orderBy(...).limit(k)`` plans a ``TakeOrderedAndProject``
(each task keeps k rows) and a per-date ``row_number() <= k`` plans a partial
``WindowGroupLimit`` before the shuffle, so a date holding every ticker never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.indicators import GOLD_SQL
from barlake.operators.positions import number_rows
from barlake.schemas import GOLD_COLUMNS



def best_first():
    """Ranking order: cumulative return descending, NULL last, then ticker ascending."""
    return [F.desc_nulls_last("cum_ret"), F.asc("ticker")]


def worst_first():
    """The reverse of :func:`best_first`."""
    return [F.asc_nulls_first("cum_ret"), F.desc("ticker")]


def latest_dates(gold: DataFrame) -> DataFrame:
    """Greatest Gold date of each ticker."""
    return gold.groupBy("ticker").agg(F.max("date").alias("date"))


def latest_rows(gold: DataFrame) -> DataFrame:
    """Each ticker's most recent Gold row, stale tickers included.

    ``row_number() == 1`` per ticker lets Spark keep one row per ticker in each map
    task before the shuffle (partial window group limit).
    """
    w = Window.partitionBy("ticker").orderBy(F.desc("date"))
    return (gold.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*GOLD_COLUMNS))


def as_of_date(gold: DataFrame) -> DataFrame:
    """One row: the greatest date of the whole table."""
    return gold.agg(F.max("date").alias("as_of"))


def on_latest_date(gold: DataFrame) -> DataFrame:
    """Gold rows on the table's latest date (the fresh tickers' latest rows).

    The one-row date table is broadcast: its size is fixed at one row.
    """
    return (gold.join(F.broadcast(as_of_date(gold)), F.col("date") == F.col("as_of"))
            .drop("as_of"))


def latest_performance(gold: DataFrame) -> DataFrame:
    """Ticker and cumulative return of the tickers with a row on the table's latest date.

    Histories are reduced to one row per ticker first, and the latest date is taken from those, so
    Gold is computed once.
    """
    last = gold.groupBy("ticker").agg(F.max("date").alias("date"), F.max_by("cum_ret", "date").alias("cum_ret"))
    return on_latest_date(last).select("ticker", "cum_ret")


def fresh_tickers(gold: DataFrame) -> DataFrame:
    """Tickers with a Gold row on the table's latest date."""
    return on_latest_date(gold).select("ticker", "date")


def stale_tickers(gold: DataFrame) -> DataFrame:
    """Tickers whose history ends before the latest date, and by how many days."""
    last = latest_dates(gold).withColumnRenamed("date", "last_date")
    return (last.join(F.broadcast(as_of_date(gold)), F.col("last_date") < F.col("as_of"))
            .select("ticker", "last_date",
                    F.datediff("as_of", "last_date").cast("int").alias("days_behind")))


def rank_performance(rows: DataFrame) -> DataFrame:
    """Number one-row-per-ticker (ticker, cum_ret) rows best first: position 1..n."""
    return number_rows(rows.select("ticker", "cum_ret"), best_first()).select(
        "position", "ticker", "cum_ret")


def performance_ranking(gold: DataFrame) -> DataFrame:
    """Fresh tickers ranked by cumulative return on the latest date, best first."""
    return rank_performance(latest_performance(gold))


def top_and_bottom(rows: DataFrame, k: int = 5) -> DataFrame:
    """Leaderboard sides from one-row-per-ticker (ticker, cum_ret) rows.

    'top' is the first ``min(k, n)`` of the ranking and 'bottom' the last
    ``min(k, n)``; both are numbered 1 upward in ranking order (best first), so the
    sides overlap when there are fewer than ``2k`` rows.
    """
    rows = rows.select("ticker", "cum_ret")
    best = Window.orderBy(*best_first())  # over at most k rows
    top = (rows.orderBy(*best_first()).limit(k)
           .withColumn("position", F.row_number().over(best)).withColumn("side", F.lit("top")))
    bottom = (rows.orderBy(*worst_first()).limit(k)
              .withColumn("position", F.row_number().over(best))
              .withColumn("side", F.lit("bottom")))
    return top.unionByName(bottom).select(
        "side", F.col("position").cast("int").alias("position"), "ticker", "cum_ret")


def leaderboard(gold: DataFrame, k: int = 5) -> DataFrame:
    """Top and bottom ``k`` fresh tickers by cumulative return on the latest date."""
    return top_and_bottom(latest_performance(gold), k)


def daily_leaderboard(gold: DataFrame, k: int = 5) -> DataFrame:
    """The leaderboard replayed for every date of the history.

    For each date, the tickers with a row that day are ranked; sides are built as in
    :func:`top_and_bottom`.  The bottom side's positions count, within the side, from
    its best row: ``m - worst_rank + 1`` with ``m`` the side's size.
    """
    rows = gold.select("date", "ticker", "cum_ret")
    best = Window.partitionBy("date").orderBy(*best_first())
    worst = Window.partitionBy("date").orderBy(*worst_first())
    top = (rows.withColumn("position", F.row_number().over(best))
           .where(F.col("position") <= k).withColumn("side", F.lit("top")))
    bottom = (rows.withColumn("_worst", F.row_number().over(worst))
              .where(F.col("_worst") <= k)
              .withColumn("position", F.count(F.lit(1)).over(Window.partitionBy("date"))
                          - F.col("_worst") + F.lit(1))
              .withColumn("side", F.lit("bottom")).drop("_worst"))
    return top.unionByName(bottom).select(
        "side", F.col("position").cast("int").alias("position"), "ticker", "cum_ret", "date")


# Reference SQL (DuckDB) for the operators above; see the test suite.
_GOLD = f"({GOLD_SQL})"

#: Latest date per ticker.
LATEST_DATES_SQL = f"SELECT ticker, max(date) AS date FROM {_GOLD} GROUP BY ticker"

#: Latest Gold row per ticker.
LATEST_ROWS_SQL = f"""
SELECT g.* FROM {_GOLD} g JOIN ({LATEST_DATES_SQL}) l USING (ticker, date)
"""

#: Rows on the table's latest date.
_ON_LATEST = f"SELECT * FROM {_GOLD} WHERE date = (SELECT max(date) FROM {_GOLD})"

#: Tickers on the latest date.
FRESH_TICKERS_SQL = f"SELECT ticker, date FROM ({_ON_LATEST})"

#: Tickers behind the latest date.
STALE_TICKERS_SQL = f"""
SELECT ticker, date AS last_date,
       CAST((SELECT max(date) FROM {_GOLD}) - date AS INTEGER) AS days_behind
FROM ({LATEST_DATES_SQL}) WHERE date < (SELECT max(date) FROM {_GOLD})
"""


def ranking_sql(rows_sql: str) -> str:
    """Positions of one-row-per-ticker (ticker, cum_ret) rows, best first."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY cum_ret DESC NULLS LAST, ticker) AS INTEGER) AS position,
       ticker, cum_ret
FROM ({rows_sql})
"""


def leaderboard_sql(rows_sql: str, k: int = 5) -> str:
    """Top and bottom ``k`` of the ranking of ``rows_sql``, numbered best first."""
    return f"""
WITH r AS ({ranking_sql(rows_sql)}), n AS (SELECT count(*) AS n FROM r)
SELECT 'top' AS side, position, ticker, cum_ret FROM r WHERE position <= {k}
UNION ALL
SELECT 'bottom' AS side, CAST(position - (n.n - least({k}, n.n)) AS INTEGER) AS position,
       ticker, cum_ret
FROM r, n WHERE position > n.n - {k}
"""


#: Fresh tickers ranked.
PERFORMANCE_RANKING_SQL = ranking_sql(_ON_LATEST)
#: The leaderboard.
LEADERBOARD_SQL = leaderboard_sql(_ON_LATEST)
#: Leaderboard among universe tickers.
UNIVERSE_LEADERBOARD_SQL = leaderboard_sql(f"""
WITH u AS (SELECT * FROM {_GOLD} WHERE ticker IN (SELECT ticker FROM listings WHERE in_universe))
SELECT * FROM u WHERE date = (SELECT max(date) FROM u)""")

#: The leaderboard for every date.
DAILY_LEADERBOARD_SQL = f"""
WITH r AS (
  SELECT date, ticker, cum_ret,
         row_number() OVER (PARTITION BY date ORDER BY cum_ret DESC NULLS LAST, ticker) AS position,
         count(*) OVER (PARTITION BY date) AS n
  FROM {_GOLD})
SELECT 'top' AS side, CAST(position AS INTEGER) AS position, ticker, cum_ret, date
FROM r WHERE position <= 5
UNION ALL
SELECT 'bottom' AS side, CAST(position - (n - least(5, n)) AS INTEGER) AS position, ticker,
       cum_ret, date
FROM r WHERE position > n - 5
"""
