"""Dashboard reports over Gold: range slices, series, KPI snapshots and the
answers to logged report requests.

A date range only filters finished Gold rows: values are never rebased, so
``cum_ret`` still runs from the ticker's first bar.  If either bound is missing
the whole history is used.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import (calendar_date, money_label, parse_day_bound, percent_label,
                               trend_label)
from barlake.operators.indicators import GOLD_SQL

_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
# Sentinels standing for a missing lower or upper bound.
_FAR_PAST = "0001-01-01"
_FAR_FUTURE = "9999-12-31"

PRICE_SERIES = ["date", "open", "high", "low", "close", "sma20", "sma50"]
RETURN_SERIES = ["date", "ret", "cum_ret"]
VOLATILITY_SERIES = ["date", "vol20", "vol50"]
KPI_COLUMNS = ["ticker", "date", "close", "cum_ret", "vol20"]
LABEL_COLUMNS = ["trend", "close_label", "cum_ret_label", "vol20_label"]
REQUEST_SERIES = ["date", "open", "high", "low", "close", "sma20", "sma50", "ret", "cum_ret",
                  "vol20", "vol50"]


def parse_bound(bound) -> _dt.date | None:
    """A range bound given as YYYY-MM-DD text or a date; None stays None.

    Raises ``ValueError`` for text that is not a real YYYY-MM-DD date.
    """
    if bound is None or isinstance(bound, _dt.date):
        return bound
    text = str(bound)
    if not _DAY.fullmatch(text):
        raise ValueError(f"date bound must be YYYY-MM-DD, got {text!r}")
    return _dt.date.fromisoformat(text)


def in_range(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= date <= end``; no filter at all when either bound is None."""
    lo, hi = parse_bound(start), parse_bound(end)
    if lo is None or hi is None:
        return df
    return df.where(F.col("date").between(F.lit(lo), F.lit(hi)))


def for_ticker(df: DataFrame, ticker: str | None) -> DataFrame:
    """Rows of one ticker, exact text; all rows when ``ticker`` is None."""
    return df if ticker is None else df.where(F.col("ticker") == F.lit(ticker))


def history(gold: DataFrame, ticker: str) -> DataFrame:
    """Whole history of one ticker in date order (the ticker filter reaches the scan)."""
    return for_ticker(gold, ticker).orderBy("date")


def date_range_slice(gold: DataFrame, ticker: str, start=None, end=None) -> DataFrame:
    """Gold rows of ``ticker`` within the inclusive range."""
    return in_range(for_ticker(gold, ticker), start, end)


def price_series(gold: DataFrame, ticker: str, start=None, end=None) -> DataFrame:
    """Candles with both moving averages."""
    return date_range_slice(gold, ticker, start, end).select(*PRICE_SERIES)


def return_series(gold: DataFrame, ticker: str, start=None, end=None) -> DataFrame:
    """Daily and cumulative returns (not rebased to the range start)."""
    return date_range_slice(gold, ticker, start, end).select(*RETURN_SERIES)


def volatility_series(gold: DataFrame, ticker: str, start=None, end=None) -> DataFrame:
    """Both annualised volatilities; NULL warm-up values stay."""
    return date_range_slice(gold, ticker, start, end).select(*VOLATILITY_SERIES)


def kpi_snapshot(gold: DataFrame, start=None, end=None, ticker: str | None = None) -> DataFrame:
    """Close, cumulative return and 20-bar volatility from each ticker's last bar in range.

    ``max_by`` per value column keeps this a hash aggregate with map-side partial
    aggregation; (ticker, date) is unique, so the latest row is unambiguous.
    """
    rows = in_range(for_ticker(gold, ticker), start, end)
    return rows.groupBy("ticker").agg(
        F.max("date").alias("date"),
        F.max_by("close", "date").alias("close"),
        F.max_by("cum_ret", "date").alias("cum_ret"),
        F.max_by("vol20", "date").alias("vol20"))


def with_labels(kpis: DataFrame) -> DataFrame:
    """Add the card labels: trend, price in dollars, return and volatility in percent."""
    return kpis.withColumns({
        "trend": trend_label("cum_ret"),
        "close_label": money_label("close"),
        "cum_ret_label": percent_label("cum_ret"),
        "vol20_label": percent_label("vol20"),
    })


def kpi_labels(gold: DataFrame, start=None, end=None, ticker: str | None = None) -> DataFrame:
    """KPI snapshot with display labels."""
    return with_labels(kpi_snapshot(gold, start, end, ticker))


def ticker_report(gold: DataFrame, ticker: str, start=None, end=None) -> DataFrame:
    """The dashboard's report for one ticker and range in one table.

    One row per Gold row in range carrying the price, return and volatility series,
    with the KPI cards (taken from the last bar in range) on every row.  For one ticker the
    KPI side is one row, so it is broadcast.
    """
    series = date_range_slice(gold, ticker, start, end).select(
        "ticker", *REQUEST_SERIES)
    cards = kpi_labels(gold, start, end, ticker).select(
        "ticker", F.col("date").alias("kpi_date"), *LABEL_COLUMNS)
    return series.join(cards if ticker is None else F.broadcast(cards), "ticker")


# --------------------------------------------------------------------------------------
# Logged requests
# --------------------------------------------------------------------------------------

def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests with effective bounds ``lo``/``hi`` and a ``bad_range`` flag.

    A bound is valid when it is YYYY-MM-DD naming a real date, optionally followed by
    T00:00:00; a non-NULL bound that is not valid makes the request a bad range.  As in
    the dashboard's range filter, a NULL bound means all dates: when either bound is
    NULL, both effective bounds are NULL and the whole history is in range.
    """
    lo, hi = parse_day_bound("start_date"), parse_day_bound("end_date")
    bad = ((F.col("start_date").isNotNull() & lo.isNull())
           | (F.col("end_date").isNotNull() & hi.isNull()))
    bounded = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    return requests.select("request_id", "ticker", F.when(bounded, lo).alias("lo"),
                           F.when(bounded, hi).alias("hi"), bad.alias("bad_range"))


def _answerable(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("bad_range") & F.col("ticker").isNotNull())


def latest_on_or_before(gold: DataFrame, keys: DataFrame) -> DataFrame:
    """As-of lookup: for each distinct (ticker, hi_key), the latest Gold row on or before it.

    Keys and Gold rows are unioned and swept once per ticker in date order; on equal
    dates Gold rows sort first, so a bar on the bound itself counts.  Keys are distinct,
    so a ticker's partition holds its trading days plus its distinct end dates however
    many requests repeat them, and no request is paired with every bar.
    """
    bars = gold.select("ticker", "date", F.lit(0).alias("_kind"),
                       F.struct("date", "close", "cum_ret", "vol20").alias("_bar"))
    probes = keys.select("ticker", F.col("hi_key").alias("date"), F.lit(1).alias("_kind"),
                         F.lit(None).cast(bars.schema["_bar"].dataType).alias("_bar"))
    sweep = (Window.partitionBy("ticker").orderBy("date", "_kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (bars.unionByName(probes)
            .withColumn("found", F.last("_bar", ignorenulls=True).over(sweep))
            .where(F.col("_kind") == 1)
            .select("ticker", F.col("date").alias("hi_key"), "found"))


def request_kpis(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Answer every logged request with its KPI snapshot or the reason it has none.

    status: 'bad_range' for an invalid bound, 'no_data' when no Gold row of the ticker
    lies in the range (NULL or unknown tickers too), else 'ok' with the values of the
    latest row in range.  The latest row on or before the end bound is in range exactly
    when it is on or after the start bound.
    """
    parsed = parse_requests(requests).withColumn(
        "hi_key", F.coalesce("hi", F.lit(_FAR_FUTURE).cast("date")))
    keys = _answerable(parsed).select("ticker", "hi_key").distinct()
    found = latest_on_or_before(gold, keys)
    joined = parsed.join(found, ["ticker", "hi_key"], "left")
    f = F.col("found")
    hit = f.isNotNull() & (F.col("lo").isNull() | (f["date"] >= F.col("lo")))
    status = (F.when(F.col("bad_range"), F.lit("bad_range"))
              .when(F.coalesce(hit, F.lit(False)), F.lit("ok"))
              .otherwise(F.lit("no_data")))
    ok = status == "ok"
    return joined.select(
        "request_id", "ticker", status.alias("status"),
        F.when(ok, f["date"]).alias("date"), F.when(ok, f["close"]).alias("close"),
        F.when(ok, f["cum_ret"]).alias("cum_ret"), F.when(ok, f["vol20"]).alias("vol20"))


def request_load(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Logged requests per ticker (as sent) and UTC day, by answer status.

    Sizes the serving side: how often each ticker is asked for and how many answers
    have data.  The grouping combines map-side, so a ticker drawing most requests is
    reduced before the shuffle.
    """
    answered = request_kpis(requests, gold).select("request_id", "status")
    day = calendar_date("requested_at").alias("day")
    rows = requests.select("request_id", "ticker", day).join(answered, "request_id")
    status = F.col("status")
    return rows.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(status == "ok", 1)).alias("n_ok"),
        F.count(F.when(status == "no_data", 1)).alias("n_no_data"),
        F.count(F.when(status == "bad_range", 1)).alias("n_bad_range"))


def request_kpi_labels(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Card labels for every request answered 'ok'."""
    ok = request_kpis(requests, gold).where(F.col("status") == "ok")
    return with_labels(ok).select("request_id", "ticker", "date", *LABEL_COLUMNS)


def range_rows(gold: DataFrame, ranges: DataFrame, carry=(), dated: DataFrame | None = None) -> DataFrame:
    """Gold rows inside each (ticker, lo_key, hi_key) range, with the ``carry`` columns.

    A range join on ticker alone would test every range against every bar of its
    ticker.  Instead each range is clamped to the dates of the whole table (one row),
    expanded into the calendar months it touches, and equi-joined to Gold on (ticker,
    month); only bars of the touched months are tested against the bounds.

    The dates are taken from ``dated`` if given: rows that have every date of Gold but are
    cheaper to read, so that Gold is computed once.
    """
    span = (gold if dated is None else dated).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    clamped = (ranges.join(F.broadcast(span))
               .withColumn("_lo", F.greatest("lo_key", "_first"))
               .withColumn("_hi", F.least("hi_key", "_last"))
               .where(F.col("_lo") <= F.col("_hi")))
    months = clamped.withColumn("_month", F.explode(F.sequence(
        F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH"))))
    bars = gold.withColumn("_month", F.trunc("date", "month"))
    return (months.join(bars, ["ticker", "_month"])
            .where(F.col("date").between(F.col("_lo"), F.col("_hi")))
            .select(*carry, "ticker", *REQUEST_SERIES))


def request_series(requests: DataFrame, gold: DataFrame, dated: DataFrame | None = None) -> DataFrame:
    """Chart rows for every answerable request: all Gold rows of its ticker in its range.

    The output is one row per request and bar in range, so work follows the output.  A
    range many requests share forms a hot (ticker, month) join key on the request side
    only; adaptive skew-join handling splits it, and no request meets more than the bars
    of the months it touches.  For ``dated`` see :func:`range_rows`.
    """
    parsed = _answerable(parse_requests(requests)).select(
        "request_id", "ticker",
        F.coalesce("lo", F.lit(_FAR_PAST).cast("date")).alias("lo_key"),
        F.coalesce("hi", F.lit(_FAR_FUTURE).cast("date")).alias("hi_key"))
    return range_rows(gold, parsed, carry=("request_id",), dated=dated).select("request_id", *REQUEST_SERIES)


# Reference SQL (DuckDB) for the operators above, at their default parameters
# (ticker XQTM, range 2025-09-01 to 2025-11-28); see the test suite.
_GOLD = f"({GOLD_SQL})"

#: Whole history of the default ticker.
TICKER_HISTORY_SQL = f"SELECT * FROM {_GOLD} WHERE ticker = 'XQTM'"
#: Default ticker within the default range.
DATE_RANGE_SLICE_SQL = (f"SELECT * FROM {_GOLD} WHERE ticker = 'XQTM' "
                        "AND date BETWEEN DATE '2025-09-01' AND DATE '2025-11-28'")
PRICE_SERIES_SQL = f"SELECT {', '.join(PRICE_SERIES)} FROM ({DATE_RANGE_SLICE_SQL})"
RETURN_SERIES_SQL = f"SELECT {', '.join(RETURN_SERIES)} FROM ({DATE_RANGE_SLICE_SQL})"
VOLATILITY_SERIES_SQL = f"SELECT {', '.join(VOLATILITY_SERIES)} FROM ({DATE_RANGE_SLICE_SQL})"

#: Last bar in the default range per ticker.
KPI_SNAPSHOT_SQL = f"""
SELECT ticker, max(date) AS date, arg_max_null(close, date) AS close,
       arg_max_null(cum_ret, date) AS cum_ret, arg_max_null(vol20, date) AS vol20
FROM {_GOLD} WHERE date BETWEEN DATE '2025-09-01' AND DATE '2025-11-28' GROUP BY ticker
"""

_REQUESTS = """
WITH p AS (
  SELECT request_id, ticker, start_date, end_date, requested_at,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?')
              THEN TRY_CAST(substr(start_date, 1, 10) AS DATE) END AS lo0,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?')
              THEN TRY_CAST(substr(end_date, 1, 10) AS DATE) END AS hi0
  FROM chart_requests)
SELECT request_id, ticker, start_date, end_date,
       (start_date IS NOT NULL AND lo0 IS NULL) OR (end_date IS NOT NULL AND hi0 IS NULL) AS bad,
       CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN lo0 END AS lo,
       CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN hi0 END AS hi
FROM p
"""

#: Each request answered from the latest Gold row in its range.
REQUEST_KPIS_SQL = f"""
WITH q AS ({_REQUESTS}),
m AS (SELECT q.request_id, arg_max_null(g.date, g.date) AS date, arg_max_null(g.close, g.date) AS close,
             arg_max_null(g.cum_ret, g.date) AS cum_ret, arg_max_null(g.vol20, g.date) AS vol20
      FROM q JOIN {_GOLD} g ON g.ticker = q.ticker
                 AND (q.lo IS NULL OR g.date >= q.lo) AND (q.hi IS NULL OR g.date <= q.hi)
      WHERE NOT q.bad GROUP BY q.request_id)
SELECT q.request_id, q.ticker,
       CASE WHEN q.bad THEN 'bad_range' WHEN m.request_id IS NOT NULL THEN 'ok' ELSE 'no_data' END
         AS status,
       m.date, m.close, m.cum_ret, m.vol20
FROM q LEFT JOIN m USING (request_id)
"""

#: Gold rows of each answerable request's range.
REQUEST_SERIES_SQL = f"""
WITH r AS ({_REQUESTS})
SELECT r.request_id, {', '.join('g.' + c for c in REQUEST_SERIES)}
FROM r JOIN {_GOLD} g ON g.ticker = r.ticker
       AND (r.lo IS NULL OR g.date >= r.lo) AND (r.hi IS NULL OR g.date <= r.hi)
WHERE NOT r.bad
"""

#: Each Gold ticker's latest row: date, close, cum_ret, vol20 (the snapshot without bounds).
LATEST_KPIS_SQL = f"""
SELECT ticker, max(date) AS date, arg_max_null(close, date) AS close,
       arg_max_null(cum_ret, date) AS cum_ret, arg_max_null(vol20, date) AS vol20
FROM {_GOLD} GROUP BY ticker
"""

#: Requests per ticker and UTC day by answer status.
REQUEST_LOAD_SQL = f"""
WITH k AS ({REQUEST_KPIS_SQL})
SELECT r.ticker, CAST(timezone('UTC', r.requested_at) AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE k.status = 'ok') AS n_ok,
       count(*) FILTER (WHERE k.status = 'no_data') AS n_no_data,
       count(*) FILTER (WHERE k.status = 'bad_range') AS n_bad_range
FROM chart_requests r JOIN k USING (request_id)
GROUP BY r.ticker, CAST(timezone('UTC', r.requested_at) AS DATE)
"""
