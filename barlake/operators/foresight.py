"""Do yesterday's figures say anything about tomorrow?  Backtests of the leaderboard and of volatility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.ranking import daily_leaderboard

#: Trading days that a year's volatility is scaled to.
YEAR_DAYS = 252
#: Share of the predictors' variance below which they count as one, so that no fit is unique.
LEAST_SPREAD = 1e-12


def backtest_leaderboard(gold: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Hold the tickers ranked top or bottom on a month's last day, or all, through the next month.

    Returns one row per held month and side, with the mean return of its tickers and the return
    over all months so far.  Ranks use Gold as shown on the dashboard, returns are adjusted for splits.
    """
    month = F.trunc("date", "month")
    held = F.lead("month").over(Window.orderBy("month"))  # one row per month of the calendar
    months = gold.groupBy(month.alias("month")).agg(F.max("date").alias("date")).select("date", held.alias("month")).where("month IS NOT NULL")
    ranked = gold.select("date", "ticker", "cum_ret").join(months, "date")
    sides = (daily_leaderboard(ranked.drop("month")).select("date", "side", "ticker")
             .unionByName(ranked.select("date", F.lit("all").alias("side"), "ticker")).join(months, "date"))
    rets = adjusted.where(F.col("ret") > -1.0).groupBy("ticker", month.alias("month")).agg((F.product(F.col("ret") + 1) - 1).alias("ret"))
    groups = (sides.join(rets, ["ticker", "month"], "left").groupBy("month", "side")
              .agg(F.count("*").alias("n_tickers"), F.avg(F.coalesce("ret", F.lit(0.0))).alias("ret")))
    so_far = Window.partitionBy("side").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return groups.withColumn("total_ret", F.product(F.col("ret") + 1).over(so_far) - 1)


def _volatility(n: int) -> Column:
    trailing = Window.partitionBy("ticker").orderBy("date").rowsBetween(1 - n, Window.currentRow)
    return F.when(F.count("ret").over(trailing) >= n, F.stddev_samp("ret").over(trailing) * YEAR_DAYS ** 0.5)


def forecast_volatility(adjusted: DataFrame, test_start: str, ahead: int = 20) -> DataFrame:
    """Forecast each ticker's 20-bar volatility ``ahead`` bars on from its last 20 and 50 bars.

    One line is fitted for all tickers by least squares, over outcomes known before ``test_start``.
    From then on it is measured against the guess that nothing changes.  The fit needs only sums
    over all rows: one aggregate, whose single row is broadcast.
    """
    order = Window.partitionBy("ticker").orderBy("date")
    rows = adjusted.select("ticker", "date", _volatility(20).alias("vol20"), _volatility(50).alias("vol50"),
                           F.lead("date", 1).over(order).isNull().alias("latest"))
    rows = rows.select("*", F.lead("vol20", ahead).over(order).alias("outcome"), F.lead("date", ahead).over(order).alias("due"))
    whole = F.col("outcome").isNotNull() & F.col("vol20").isNotNull() & F.col("vol50").isNotNull()
    start = F.lit(test_start).cast("date")
    pairs = {"xx": ("vol20", "vol20"), "zz": ("vol50", "vol50"), "xz": ("vol20", "vol50"), "xy": ("vol20", "outcome"), "zy": ("vol50", "outcome")}
    sums = rows.where(whole & (F.col("due") < start)).agg(
        *[F.avg(name).alias(f"mean_{name}") for name in ("vol20", "vol50", "outcome")],
        *[F.covar_pop(*pair).alias(name) for name, pair in pairs.items()])
    spread = F.expr("xx * zz - xz * xz")
    unique = spread > LEAST_SPREAD * F.col("xx") * F.col("zz")
    fit = sums.select("*", F.when(unique, F.expr("xy * zz - zy * xz") / spread).alias("b"),
                      F.when(unique, F.expr("zy * xx - xy * xz") / spread).alias("c"))
    fit = fit.select("b", "c", F.expr("mean_outcome - b * mean_vol20 - c * mean_vol50").alias("a"))
    tested = whole & (F.col("date") >= start)
    rows = rows.join(F.broadcast(fit)).withColumn("forecast", F.expr("a + b * vol20 + c * vol50"))
    latest = lambda column: F.max(F.when(F.col("latest"), F.col(column)))
    return (rows.groupBy("ticker").agg(
                latest("date").alias("date"), latest("vol20").alias("vol20"), latest("vol50").alias("vol50"),
                latest("forecast").alias("forecast"), F.count_if(tested).alias("n_test"),
                F.avg(F.when(tested, F.abs(F.col("outcome") - F.col("forecast")))).alias("model_error"),
                F.avg(F.when(tested, F.abs(F.col("outcome") - F.col("vol20")))).alias("naive_error"))
            .where("vol20 IS NOT NULL AND vol50 IS NOT NULL").drop("vol50"))
