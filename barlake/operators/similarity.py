"""Tickers whose daily returns move together.

Every ticker is compared with every other, since the greatest correlations of real returns are
too small and too close together for an index to tell which pairs it may skip.  Tickers are cut
into blocks, which are stored once, and each pair of blocks is one task of matrix products that
reads its two blocks.  So what is written grows with the returns and not with the pairs.  A task
passes on only the best neighbours of each of its tickers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import ensure_checkpoint_dir

#: Tickers per block on average: two blocks of returns take about 50 MB.
BLOCK_TICKERS = 256
#: Deviation below which a series of returns counts as constant.
LEAST_DEVIATION = 1e-12

_FOUND = "ticker string, neighbour string, n_days long, correlation double"
_FOUND_ARROW = pa.schema({"ticker": pa.string(), "neighbour": pa.string(), "n_days": pa.int64(), "correlation": pa.float64()})


def similar_tickers(adjusted: DataFrame, neighbours: int = 10, least_days: int = 50) -> DataFrame:
    """The ``neighbours`` tickers with the greatest correlation of daily returns with each ticker.

    Correlations are taken over the dates on which both have a return above -1.  Pairs with fewer
    than ``least_days`` such dates, or with a constant return on them, are not comparable.  Ties
    go to the lesser name.
    """
    ensure_checkpoint_dir(adjusted.sparkSession)
    series = (adjusted.where(F.col("ret") > -1.0).groupBy("ticker")
              .agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "ret")).alias("days"))
              .where(F.size("days") >= least_days)
              .select("ticker", F.col("days.day").alias("days"), F.col("days.ret").alias("rets")).checkpoint())
    blocks = series.count() // BLOCK_TICKERS + 1
    stored = (series.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
              .repartitionById(blocks, "block").groupBy("block")
              .agg(F.collect_list(F.struct("ticker", "days", "rets")).alias("series")).checkpoint())
    low, high = (stored.select(F.col("block").alias(side), F.col("series").alias(f"{side}_series")) for side in ("low", "high"))
    # Every block meets every other by reading it; a broadcast would take all returns through the driver.
    paired = low.join(high.hint("shuffle_replicate_nl"), F.col("low") <= F.col("high"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                found = best_neighbours(_tickers(batch.slice(pair, 1)), neighbours, least_days)
                yield pa.RecordBatch.from_pandas(found, _FOUND_ARROW, preserve_index=False)

    found = paired.mapInArrow(compared, _FOUND)
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "neighbour")
    return (found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= neighbours)
            .select("ticker", "neighbour", "position", "n_days", "correlation"))


def _tickers(pair: pa.RecordBatch) -> pd.DataFrame:
    """The tickers of a pair of blocks, each with its returns and the number of its block."""
    low, high = pair["low"][0].as_py(), pair["high"][0].as_py()
    parts = []
    for side, block in {"low": low, "high": high}.items() if low != high else [("low", low)]:
        names, days, rets = pair[f"{side}_series"].flatten().flatten()
        parts.append(pd.DataFrame({"ticker": names.to_pylist(), "days": [d.values.to_numpy() for d in days],
                                   "rets": [r.values.to_numpy() for r in rets], "block": block}))
    return pd.concat(parts).assign(low=low, high=high).sort_values("ticker", ignore_index=True)


def best_neighbours(rows: pd.DataFrame, neighbours: int, least_days: int) -> pd.DataFrame:
    """Best neighbours among the tickers of one or two blocks, each pair of blocks seen once.

    Matrix products give all correlations at once; those passed on are computed again pair by pair.
    """
    names, low, high = rows["ticker"].to_numpy(), rows["low"].iloc[0], rows["high"].iloc[0]
    days, places = np.unique(np.concatenate(rows["days"].to_numpy()), return_inverse=True)
    rets, known = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
    row = np.repeat(np.arange(len(rows)), rows["days"].map(len))
    rets[row, places], known[row, places] = np.concatenate(rows["rets"].to_numpy()), 1.0
    centred = (rets - (rets.sum(axis=1) / known.sum(axis=1))[:, None]) * known
    shared = known @ known.T
    with np.errstate(invalid="ignore", divide="ignore"):
        sums, squares = centred @ known.T, centred ** 2 @ known.T
        spread = squares - sums ** 2 / shared
        rough = (centred @ centred.T - sums * sums.T / shared) / np.sqrt(spread * spread.T)
    rough[(shared < least_days) | ~np.isfinite(rough)] = -2.0
    block = rows["block"].to_numpy()
    # Within one pair of blocks only tickers of different blocks meet, as each block also meets itself.
    rough[(block[:, None] == block) & (low != high) | np.identity(len(rows), bool)] = -np.inf
    # Where rounding hides whether a series is constant, the pair is looked at closely in any case.
    doubtful = (shared >= least_days) & (np.minimum(spread, spread.T) <= 1e-9 * np.maximum(squares, squares.T)) & (rough > -np.inf)
    found = []
    for one in range(len(rows)):
        least = np.partition(rough[one], -neighbours)[-neighbours] if len(rows) > neighbours else -1.5
        others = np.flatnonzero((rough[one] >= max(least, -1.5) - 1e-9) & (rough[one] >= -1.5) | doubtful[one])
        exact = [(-value, names[other], int(shared[one, other])) for other in others
                 if (value := _correlation(rets, known, *sorted((one, other)))) is not None]
        found += [(names[one], name, n, -value) for value, name, n in sorted(exact)[:neighbours]]
    return pd.DataFrame(found, columns=["ticker", "neighbour", "n_days", "correlation"])


def _correlation(rets: np.ndarray, known: np.ndarray, one: int, other: int) -> float | None:
    both = (known[one] > 0) & (known[other] > 0)
    a, b = rets[one, both], rets[other, both]
    a, b = a - a.mean(), b - b.mean()
    deviations = np.sqrt([a @ a / (len(a) - 1), b @ b / (len(b) - 1)])
    if deviations.min() < LEAST_DEVIATION:
        return None
    return float(np.clip(a @ b / np.sqrt((a @ a) * (b @ b)), -1.0, 1.0))
