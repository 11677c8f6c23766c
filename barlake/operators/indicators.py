"""Gold indicators: per-ticker returns, trend and risk over date-ordered bars.

All indicators need a ticker's rows in date order, so Spark plans a single shuffle and a
single sort for them.  Because
Silver holds one row per (ticker, date), a ticker's partition is bounded by the
number of trading days in its history (about 6,500 for 26 years), whatever the
size of the table; scale comes from more tickers, which spread across tasks.

Windows count rows, not calendar days.  Definitions:

* ``prev_close``: close of the previous bar; ``ret``: close / prev_close - 1,
  NULL when the previous close is NULL or zero.
* ``cum_ret``: exp of the running sum of ln(1 + ret) over returns above -1, minus
  1 (a zero close's return of -1 is skipped rather than ending the series).
* ``sma20``/``sma50``: mean close of up to 20/50 trailing bars (partial frames count).
* ``cum_max``: running peak of ``cum_ret``; ``drawdown``: ``cum_ret - cum_max``
  (a difference, not a ratio; the starting level 0 does not count as a peak).
* ``sharpe20``: mean over sample deviation of the trailing 20 returns, not
  annualised; NULL with fewer than two returns or zero deviation.
* ``vol20``/``vol50``: sqrt(252) times the sample deviation, only over full frames.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.clean import SILVER_SQL
from barlake.schemas import GOLD_COLUMNS

PERIODS_PER_YEAR = 252


def _with_returns(silver: DataFrame, history: Window) -> DataFrame:
    rows = silver.withColumn("prev_close", F.lag("close").over(history))
    return rows.withColumn("ret", F.try_divide(F.col("close"), F.col("prev_close")) - F.lit(1.0))


def _with_pieces(rows: DataFrame, history: Window, short: int, long: int) -> tuple[DataFrame, int]:
    """Add summaries of the last few rows, from which trailing frames are joined; return them with
    the number of rows of a piece.

    Spark visits every row of a frame anew for each bar, so frames of ``short`` and ``long`` rows
    are joined from pieces that both are multiples of.  Columns end in the number of whole pieces
    between the bar and the piece's end; none is NULL, which keeps the generated code short.
    """
    step = math.gcd(short, long)
    piece, ret = history.rowsBetween(1 - step, Window.currentRow), F.col("ret")
    empty = {"_closes": 0, "_close_sum": 0.0, "_rets": 0, "_ret_mean": 0.0, "_ret_var": 0.0,
             "_ret_min": math.inf, "_ret_max": -math.inf}
    found = [F.count("close"), F.sum("close"), F.count(ret), F.avg(ret), F.var_pop(ret), F.min(ret), F.max(ret)]
    rows = rows.withColumns({f"{name}0": F.coalesce(value.over(piece), F.lit(none))
                             for (name, none), value in zip(empty.items(), found, strict=True)})
    return rows.withColumns({f"{name}{back}": F.lag(f"{name}0", back * step, none).over(history)
                             for name, none in empty.items() for back in range(1, long // step)}), step


def _total(values: Iterable[Column]) -> Column:
    return reduce(add, values)


def _average(n: int) -> Column:
    """Mean close of the newest ``n`` pieces."""
    return F.try_divide(_total(F.col(f"_close_sum{i}") for i in range(n)), _total(F.col(f"_closes{i}") for i in range(n)))


def _with_mean(rows: DataFrame, name: str, n: int) -> DataFrame:
    """Add the number and the mean (0 if there is none) of the returns in the newest ``n`` pieces."""
    rows = rows.withColumn(f"_n_{name}", _total(F.col(f"_rets{i}") for i in range(n)))
    total = _total(F.col(f"_rets{i}") * F.col(f"_ret_mean{i}") for i in range(n))
    return rows.withColumn(f"_mean_{name}", F.coalesce(F.try_divide(total, F.col(f"_n_{name}")), F.lit(0.0)))


def _with_deviation(rows: DataFrame, name: str, n: int) -> DataFrame:
    """Add the sample deviation of the returns in the newest ``n`` pieces: exactly 0 if all are equal."""
    def squares(i: int) -> Column:
        off = F.col(f"_ret_mean{i}") - F.col(f"_mean_{name}")
        return F.col(f"_rets{i}") * (F.col(f"_ret_var{i}") + off * off)

    least, most = ([F.col(f"{end}{i}") for i in range(n)] for end in ("_ret_min", "_ret_max"))
    apart = (F.greatest(*most) - F.least(*least)) if n > 1 else most[0] - least[0]
    count = F.col(f"_n_{name}")
    return rows.withColumn(f"_std_{name}", F.when(count > 1, F.when(apart == 0, 0.0).otherwise(
        F.sqrt(_total(squares(i) for i in range(n)) / (count - 1)))))


def with_indicators(silver: DataFrame, key: str = "ticker", order: str = "date",
                    short: int = 20, long: int = 50,
                    periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Append the ten indicator columns to every Silver row (first bars included).

    ``ret`` needs ``lag``, ``cum_ret`` needs ``ret`` and ``cum_max`` needs ``cum_ret``;
    Catalyst evaluates all window levels over one exchange.  The trailing values are worked out
    partly before and partly after the last window, as Java does not compile very long methods.
    """
    history = Window.partitionBy(key).orderBy(order)
    to_now = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ret, root = F.col("ret"), F.lit(math.sqrt(periods))
    rows = _with_returns(silver, history).withColumn("_growth", F.sum(F.when(ret > -1.0, F.log1p(ret))).over(to_now))
    rows, step = _with_pieces(rows, history, short, long)
    rows = _with_deviation(_with_mean(rows, "s", short // step), "s", short // step)
    rows = _with_mean(rows, "l", long // step).withColumns({
        "sma20": _average(short // step), "sma50": _average(long // step), "cum_ret": F.exp("_growth") - F.lit(1.0)})
    rows = _with_deviation(rows.withColumn("cum_max", F.max("cum_ret").over(to_now)), "l", long // step)
    return rows.select(
        *silver.columns, "prev_close", "ret", "sma20", "sma50", "cum_ret",
        F.try_divide(F.col("_mean_s"), F.col("_std_s")).alias("sharpe20"),
        F.when(F.col("_n_s") >= short, root * F.col("_std_s")).alias("vol20"),
        F.when(F.col("_n_l") >= long, root * F.col("_std_l")).alias("vol50"),
        "cum_max", (F.col("cum_ret") - F.col("cum_max")).alias("drawdown"))


def rolling_stats(silver: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Counts and sample deviations of returns over trailing ``short`` and ``long`` bars."""
    history = Window.partitionBy("ticker").orderBy("date")
    rows, step = _with_pieces(_with_returns(silver, history), history, short, long)
    for name, n in (("s", short // step), ("l", long // step)):
        rows = _with_deviation(_with_mean(rows, name, n), name, n)
    return rows.select("ticker", "date", F.col("_n_s").alias("n20"), F.col("_n_l").alias("n50"),
                       F.col("_std_s").alias("std20"), F.col("_std_l").alias("std50"))


def drop_warmup(indicators: DataFrame) -> DataFrame:
    """Keep rows with a return and both averages: drops each ticker's first bar and
    the bar after a zero close; dropped rows still fed the windows."""
    return indicators.where(F.col("ret").isNotNull() & F.col("sma20").isNotNull()
                            & F.col("sma50").isNotNull())


def build_gold(silver: DataFrame) -> DataFrame:
    """Gold from Silver: indicators over every bar, then the warm-up rows dropped."""
    return drop_warmup(with_indicators(silver)).select(*GOLD_COLUMNS)


def max_drawdown(gold: DataFrame) -> DataFrame:
    """Worst drawdown per ticker, the earliest day it occurred and the peak before it.

    ``min_by`` on a (drawdown, date) key picks the earliest day among equal
    drawdowns, in one hash aggregate.
    """
    dd = F.col("drawdown")
    key = F.when(dd.isNotNull(), F.struct(dd, F.col("date")))
    return gold.groupBy("ticker").agg(
        F.min(dd).alias("max_drawdown"),
        F.min_by("date", key).alias("trough_date"),
        F.min_by("cum_max", key).alias("peak_cum_ret"))


def drawdown_episodes(gold: DataFrame) -> DataFrame:
    """Each drawdown episode of each ticker: peak, trough, depth and recovery.

    A row at a running peak (drawdown 0) starts an episode; the rows below that peak
    until the next one belong to it.  Per episode: the peak's date and cumulative
    return, the earliest date of the deepest drawdown, the depth, the number of bars
    below the peak and the date of the next peak (NULL while not recovered).  Episodes
    without a bar below the peak are omitted.  The running count, the per-episode
    aggregate and the ``lead`` all work within a ticker's partition of the one shuffle.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    dd = F.col("drawdown")
    at_peak = F.coalesce(dd >= 0, F.lit(False))
    rows = gold.select("ticker", "date", "cum_max", "drawdown").withColumn(
        "episode", F.sum(F.when(at_peak, 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    deepest = F.when(dd.isNotNull(), F.struct(dd, F.col("date")))
    episodes = rows.groupBy("ticker", "episode").agg(
        F.min(F.when(at_peak, F.col("date"))).alias("peak_date"),
        F.max("cum_max").alias("peak_cum_ret"),
        F.min_by("date", deepest).alias("trough_date"),
        F.min(dd).alias("depth"),
        F.count(F.when(dd < 0, 1)).alias("bars_below_peak"))
    by_episode = Window.partitionBy("ticker").orderBy("episode")
    return (episodes.withColumn("recovery_date", F.lead("peak_date").over(by_episode))
            .where(F.col("depth") < 0)
            .select("ticker", "peak_date", "peak_cum_ret", "trough_date", "depth",
                    "bars_below_peak", "recovery_date"))


def risk_summary(gold: DataFrame) -> DataFrame:
    """One summary row per ticker: span, latest level and return, worst drawdown,
    return extremes and latest volatilities."""
    dd = F.col("drawdown")
    return gold.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
        F.max_by("cum_ret", "date").alias("last_cum_ret"),
        F.min(dd).alias("max_drawdown"),
        F.avg("ret").alias("mean_ret"),
        F.max("ret").alias("best_ret"),
        F.min("ret").alias("worst_ret"),
        F.max_by("vol20", "date").alias("last_vol20"),
        F.max_by("vol50", "date").alias("last_vol50"))


def reconcile_layers(indicators: DataFrame) -> DataFrame:
    """Per ticker, Silver rows against the Gold rows kept from them.

    Takes :func:`with_indicators` over Silver, so Silver and Gold counts come from one
    pass (one shuffle): a row is kept in Gold when it has a return and both averages.
    Gold drops the first bar and every bar that follows a zero close, so
    ``dropped = 1 + zero_closes``.
    """
    w_next = Window.partitionBy("ticker").orderBy("date")
    kept = F.col("ret").isNotNull() & F.col("sma20").isNotNull() & F.col("sma50").isNotNull()
    rows = indicators.withColumn("_has_next", F.lead("date").over(w_next).isNotNull())
    out = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count(F.when(kept, 1)).alias("gold_rows"),
        F.count(F.when((F.col("close") == 0) & F.col("_has_next"), 1)).alias("zero_closes"),
        F.min("date").alias("first_silver_date"),
        F.min(F.when(kept, F.col("date"))).alias("first_gold_date"))
    return out.select("ticker", "silver_rows", "gold_rows",
                      (F.col("silver_rows") - F.col("gold_rows")).alias("dropped"),
                      "zero_closes", "first_silver_date", "first_gold_date")


# Reference SQL (DuckDB) for the operators above; see the test suite.

def indicators_sql(silver_sql: str) -> str:
    """Every Silver row with the ten indicators, over the rows of ``silver_sql``."""
    return f"""
WITH silver AS ({silver_sql}),
a AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM silver),
b AS (SELECT *, close / nullif(prev_close, 0) - 1 AS ret FROM a),
c AS (
  SELECT *,
         exp(sum(ln(CASE WHEN ret > -1 THEN 1 + ret END)) OVER wall) - 1 AS cum_ret,
         avg(close) OVER w20 AS sma20,
         avg(close) OVER w50 AS sma50,
         avg(ret) OVER w20 / nullif(stddev_samp(ret) OVER w20, 0) AS sharpe20,
         count(ret) OVER w20 AS n20, count(ret) OVER w50 AS n50,
         stddev_samp(ret) OVER w20 AS std20, stddev_samp(ret) OVER w50 AS std50
  FROM b
  WINDOW wall AS (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING),
         w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
         w50 AS (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING)),
d AS (
  SELECT *, max(cum_ret) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS cum_max
  FROM c)
SELECT date, open, high, low, close, volume, ticker, prev_close, ret, cum_ret, sma20, sma50,
       cum_max, cum_ret - cum_max AS drawdown, sharpe20,
       CASE WHEN n20 >= 20 THEN sqrt(252) * std20 END AS vol20,
       CASE WHEN n50 >= 50 THEN sqrt(252) * std50 END AS vol50,
       n20, n50, std20, std50
FROM d
"""


def gold_sql(silver_sql: str) -> str:
    """Gold over the rows of ``silver_sql``: indicators, warm-up rows dropped."""
    cols = ", ".join(GOLD_COLUMNS)
    return (f"SELECT {cols} FROM ({indicators_sql(silver_sql)}) "
            "WHERE ret IS NOT NULL AND sma20 IS NOT NULL AND sma50 IS NOT NULL")


#: Indicators over every Silver row.
INDICATORS_SQL = indicators_sql(SILVER_SQL)
#: Gold.
GOLD_SQL = gold_sql(SILVER_SQL)

#: Worst drawdown per ticker, earliest day and the peak then.
MAX_DRAWDOWN_SQL = f"""
SELECT ticker, min(drawdown) AS max_drawdown,
       arg_min_null(date, (drawdown, date)) FILTER (WHERE drawdown IS NOT NULL) AS trough_date,
       arg_min_null(cum_max, (drawdown, date)) FILTER (WHERE drawdown IS NOT NULL) AS peak_cum_ret
FROM ({GOLD_SQL}) GROUP BY ticker
"""

#: Risk summary per ticker.
RISK_SUMMARY_SQL = f"""
SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       arg_max_null(close, date) AS last_close, arg_max_null(cum_ret, date) AS last_cum_ret,
       min(drawdown) AS max_drawdown, avg(ret) AS mean_ret, max(ret) AS best_ret,
       min(ret) AS worst_ret, arg_max_null(vol20, date) AS last_vol20, arg_max_null(vol50, date) AS last_vol50
FROM ({GOLD_SQL}) GROUP BY ticker
"""

#: Silver against Gold per ticker.
RECONCILIATION_SQL = f"""
WITH s AS (SELECT ticker, date, close,
                  lead(date) OVER (PARTITION BY ticker ORDER BY date) IS NOT NULL AS has_next
           FROM ({SILVER_SQL})),
ss AS (SELECT ticker, count(*) AS silver_rows,
              count(*) FILTER (WHERE close = 0 AND has_next) AS zero_closes,
              min(date) AS first_silver_date FROM s GROUP BY ticker),
g AS (SELECT ticker, count(*) AS gold_rows, min(date) AS first_gold_date
      FROM ({GOLD_SQL}) GROUP BY ticker)
SELECT ss.ticker, silver_rows, coalesce(gold_rows, 0) AS gold_rows,
       silver_rows - coalesce(gold_rows, 0) AS dropped, zero_closes, first_silver_date,
       first_gold_date
FROM ss LEFT JOIN g USING (ticker)
"""


def _indicator_columns_sql(*cols: str) -> str:
    return f"SELECT {', '.join(cols)} FROM ({INDICATORS_SQL})"


#: Per-Silver-row indicator views.
DAILY_RETURN_SQL = _indicator_columns_sql("ticker", "date", "close", "prev_close", "ret")
CUMULATIVE_RETURN_SQL = _indicator_columns_sql("ticker", "date", "ret", "cum_ret")
MOVING_AVERAGES_SQL = _indicator_columns_sql("ticker", "date", "close", "sma20", "sma50")
DRAWDOWN_SQL = _indicator_columns_sql("ticker", "date", "cum_ret", "cum_max", "drawdown")
ROLLING_SHARPE_SQL = _indicator_columns_sql("ticker", "date", "sharpe20")
ROLLING_STATS_SQL = _indicator_columns_sql("ticker", "date", "n20", "n50", "std20", "std50")
ROLLING_VOLATILITY_SQL = _indicator_columns_sql("ticker", "date", "vol20", "vol50")
