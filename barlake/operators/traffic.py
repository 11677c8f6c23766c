"""Dashboard traffic with all its subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import calendar_date

#: Columns of each level of the report.
LEVELS = {"total": [], "day": ["day"], "exchange": ["exchange"], "exchange_day": ["exchange", "day"],
          "ticker": ["exchange", "ticker"], "ticker_day": ["exchange", "ticker", "day"]}


def request_subtotals(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Requests and distinct sessions by exchange, ticker and day, with subtotals and the grand total.

    Columns outside a row's ``level`` are NULL.  Requests for a NULL or unlisted ticker have no
    exchange.  Repeated requests of a session are added up before the levels are, so each session
    crosses the network once per ticker and day.
    """
    days = (requests.join(listings.select("ticker", "exchange"), "ticker", "left")
            .groupBy("exchange", "ticker", calendar_date("requested_at").alias("day"), "session_id").agg(F.count("*").alias("n")))
    columns = ["exchange", "ticker", "day"]
    # Each column outside a grouping sets its bit, the first one the highest.
    level = F.element_at(F.create_map(*[F.lit(value) for name, kept in LEVELS.items() for value in (
        sum(4 >> place for place, column in enumerate(columns) if column not in kept), name)]), F.grouping_id().cast("int"))
    return (days.groupingSets(list(LEVELS.values()), *columns)
            .agg(level.alias("level"), F.sum("n").alias("n_requests"), F.count_distinct("session_id").alias("n_sessions"))
            .select("level", *columns, "n_requests", "n_sessions"))


# Reference SQL (DuckDB) for the operator above; see the test suite.

#: Traffic with all subtotals.
REQUEST_SUBTOTALS_SQL = """
WITH r AS (
  SELECT l.exchange, r.ticker, CAST(timezone('UTC', requested_at) AS DATE) AS day, session_id
  FROM chart_requests r LEFT JOIN listings l ON l.ticker = r.ticker)
SELECT CASE GROUPING(exchange, ticker, day) WHEN 7 THEN 'total' WHEN 6 THEN 'day' WHEN 3 THEN 'exchange'
            WHEN 2 THEN 'exchange_day' WHEN 1 THEN 'ticker' ELSE 'ticker_day' END AS level,
       exchange, ticker, day, count(*) AS n_requests, count(DISTINCT session_id) AS n_sessions
FROM r GROUP BY GROUPING SETS ((), (day), (exchange), (exchange, day), (exchange, ticker), (exchange, ticker, day))
"""
