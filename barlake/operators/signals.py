"""Signals in each ticker's own history: exponential averages, outlying returns and day patterns.

All take split-adjusted bars and look at one ticker's rows in date order.  They share the
partitioning by ticker of the split adjustment, and a history holds one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.binding import let
from barlake.operators.adjusted import SPLIT_ADJUSTMENT_SQL

#: Rows over which a recurrence is written as one sum; its powers stay well inside a double.
BLOCK = 256
#: Gains and losses whose sum is less count as no move.
LEAST_MOVE = 1e-9
#: Least median distance that an outlier is measured by.
LEAST_DISTANCE = 0.001


def _history() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def _blocks() -> Window:
    return Window.partitionBy("ticker").orderBy("_block", "date")


def _recurrences(bars: DataFrame, series: dict[str, tuple[Column, float]]) -> DataFrame:
    """Add y(t) = keep * y(t - 1) + x(t) for each name and its (x, keep); ``_place`` numbers rows from 0.

    No window frame can refer to its own last result, so a block of rows is summed with powers
    of ``keep`` as weights, and the last results of all earlier blocks are folded into one.
    Rows are ordered by ``_block`` and date, which is the order of dates, so that blocks and whole
    histories share one sort.
    """
    offset = F.col("_place") % BLOCK
    inside = (Window.partitionBy("ticker", "_block").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = _blocks().rowsBetween(Window.unboundedPreceding, -1)
    bars = bars.withColumn("_block", F.floor(F.col("_place") / BLOCK)).withColumns({
        f"_{name}": F.sum(x * F.pow(F.lit(keep), -offset)).over(inside) * F.pow(F.lit(keep), offset)
        for name, (x, keep) in series.items()})
    bars = bars.withColumns({
        f"_{name}_ends": F.collect_list(F.when(offset == BLOCK - 1, F.col(f"_{name}"))).over(earlier) for name in series})

    def folded(name: str, keep: float) -> Column:
        return F.aggregate(f"_{name}_ends", F.lit(0.0), lambda before, end: before * keep ** BLOCK + end)

    return bars.withColumns({name: F.col(f"_{name}") + F.pow(F.lit(keep), offset + 1) * folded(name, keep)
                             for name, (_, keep) in series.items()})


def exponential_indicators(adjusted: DataFrame, short: int = 20, long: int = 50, strength: int = 14) -> DataFrame:
    """Exponential averages of the close over ``short`` and ``long`` bars, and the relative strength index.

    An average starts at the first close and then moves by 2 / (n + 1) of the distance to each new
    one.  The index is the share of gains in the smoothed moves, in per cent; it starts with the plain
    means of the first ``strength`` moves, and is NULL before them and where nothing moves.
    """
    place, close = F.col("_place"), F.col("close")
    change = F.coalesce(close - F.lag("close").over(_history()), F.lit(0.0))
    first_moves = _history().rowsBetween(1 - strength, Window.currentRow)
    bars = adjusted.select("ticker", "date", "close", (F.row_number().over(_history()) - 1).alias("_place"),
                           F.greatest(change, F.lit(0.0)).alias("_gain"), F.greatest(-change, F.lit(0.0)).alias("_loss"))
    bars = bars.withColumns({f"{move}_mean": F.avg(move).over(first_moves) for move in ("_gain", "_loss")})

    def average(n: int) -> tuple[Column, float]:
        return F.when(place == 0, close).otherwise(close * (2 / (n + 1))), 1 - 2 / (n + 1)

    def smoothed(move: str) -> tuple[Column, float]:
        begun = F.when(place < strength, 0.0).when(place == strength, F.col(f"{move}_mean"))
        return begun.otherwise(F.col(move) / strength), 1 - 1 / strength

    bars = _recurrences(bars, {"ema_short": average(short), "ema_long": average(long),
                               "gains": smoothed("_gain"), "losses": smoothed("_loss")})
    moves = F.col("gains") + F.col("losses")
    # Rounding must not carry an average past the closes it is made of.
    to_now = _blocks().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least, most = F.min("close").over(to_now), F.max("close").over(to_now)
    return bars.select(
        "ticker", "date", "close",
        F.greatest(F.least("ema_short", most), least).alias(f"ema{short}"),
        F.greatest(F.least("ema_long", most), least).alias(f"ema{long}"),
        F.when((place >= strength) & (moves >= LEAST_MOVE), 100 * F.col("gains") / moves).alias(f"rsi{strength}"))


def _median(values: Column, n: int) -> Column:
    return let(F.sort_array(values), lambda ordered: (F.get(ordered, F.lit((n - 1) // 2)) + F.get(ordered, F.lit(n // 2))) / 2)


def price_outliers(adjusted: DataFrame, limit: float = 10.0, window: int = 20) -> DataFrame:
    """Bars whose return lies more than ``limit`` median distances from the median of the ``window`` before.

    A bar is judged if it and all bars of the window have a return.  Medians are not drawn by the
    very outliers looked for, as a mean and deviation would be.
    """
    before = F.collect_list("ret").over(_history().rowsBetween(-window, -1))
    judged = adjusted.select("ticker", "date", "close", "ret", before.alias("_before")).where(
        F.col("ret").isNotNull() & (F.size("_before") == window))
    judged = judged.withColumn("median_ret", _median(F.col("_before"), window))
    distances = F.transform("_before", lambda ret: F.abs(ret - F.col("median_ret")))
    judged = judged.withColumn("mad_ret", _median(distances, window))
    score = F.round(F.abs(F.col("ret") - F.col("median_ret")) / F.greatest("mad_ret", F.lit(LEAST_DISTANCE)), 6)
    return judged.select("ticker", "date", "close", "ret", "median_ret", "mad_ret", score.alias("score")).where(F.col("score") > limit)


def day_patterns(adjusted: DataFrame, pattern: str = "D{4,}U{2,}") -> DataFrame:
    """Stretches of a ticker's history that match a regular expression over the directions of its days.

    Each day is a letter: U for a rise, D for a fall, F for neither (within 1e-9), N without a return.
    Matches are found from the first day on, as long as repeats allow, and never overlap.
    """
    ret = F.col("ret")
    letter = F.when(ret.isNull(), "N").when(ret > 1e-9, "U").when(ret < -1e-9, "D").otherwise("F")
    days = adjusted.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("date", "ret", letter.alias("letter")))).alias("days"))

    def matches(days: Column) -> Column:
        letters = F.array_join(F.transform(days, lambda day: day["letter"]), "")
        return let(F.split(F.regexp_replace(letters, pattern, "<$0>"), "<"), lambda parts: F.filter(F.transform(
            parts, lambda part, number: F.struct(
                F.length(F.replace(F.array_join(F.slice(parts, F.lit(1), number), ""), F.lit(">"), F.lit(""))).alias("start"),
                (F.instr(part, ">") - 1).alias("n"))), lambda match: match["n"] > 0))

    def described(days: Column, match: Column) -> Column:
        inside = F.slice(days, match["start"] + 1, match["n"])
        return F.struct(F.get(days, match["start"])["date"].alias("first_date"),
                        F.get(days, match["start"] + match["n"] - 1)["date"].alias("last_date"),
                        match["n"].cast("long").alias("n_days"),
                        (F.aggregate(inside, F.lit(1.0), lambda total, day: total * (1 + F.coalesce(day["ret"], F.lit(0.0)))) - 1).alias("ret"))

    found = let(F.col("days"), lambda days: F.transform(matches(days), lambda match: described(days, match)))
    return days.select("ticker", F.inline(found))


# Reference SQL (DuckDB) for the operators above; see the test suite.

#: Returns far outside the ticker's own recent ones.
PRICE_OUTLIERS_SQL = f"""
WITH b AS (
  SELECT ticker, date, close, ret, list(ret) OVER h AS before, count(ret) OVER h AS n
  FROM ({SPLIT_ADJUSTMENT_SQL}) WINDOW h AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)),
m AS (SELECT *, list_median(before) AS median_ret FROM b WHERE n = 20 AND ret IS NOT NULL),
d AS (SELECT *, list_median([abs(x - median_ret) FOR x IN before]) AS mad_ret FROM m),
s AS (SELECT *, round(abs(ret - median_ret) / greatest(mad_ret, 0.001), 6) AS score FROM d)
SELECT ticker, date, close, ret, median_ret, mad_ret, score FROM s WHERE score > 10
"""
