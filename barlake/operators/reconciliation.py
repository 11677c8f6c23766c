"""Compare two feeds of the same bars day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import is_number, same_value

VALUES = ["Open", "High", "Low", "Close", "Volume"]


def reconcile_feeds(landed: DataFrame, saved: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """List the days on which two feeds disagree: bars that one lacks, and values that differ.

    Both hold Bronze bars with their ``Day``.  Only the span that both cover is compared, for tickers
    in both.  NULL and NaN both mean a missing value.
    """
    spans = [feed.groupBy("Ticker").agg(F.min("Day").alias(f"first_{name}"), F.max("Day").alias(f"last_{name}"))
             for name, feed in (("landed", landed), ("saved", saved))]
    common = spans[0].join(spans[1], "Ticker").select(
        "Ticker", F.greatest("first_landed", "first_saved").alias("first"), F.least("last_landed", "last_saved").alias("last"))
    bars = [feed.select("Ticker", "Day", F.struct(*VALUES).alias(name)) for name, feed in (("landed", landed), ("saved", saved))]

    def differs(value: str):
        one, other = (F.when(is_number(F.col(feed)[value]), F.col(feed)[value]) for feed in ("landed", "saved"))
        return F.when(~same_value(one, other, tolerance), value)

    both = F.col("landed").isNotNull() & F.col("saved").isNotNull()
    fields = F.when(both, F.concat_ws(",", *map(differs, VALUES)))
    kind = F.when(F.col("saved").isNull(), "landed_only").when(F.col("landed").isNull(), "saved_only").otherwise("values")
    return (bars[0].join(bars[1], ["Ticker", "Day"], "full").join(common, "Ticker").where(F.col("Day").between(F.col("first"), F.col("last")))
            .select(F.col("Ticker").alias("ticker"), F.col("Day").alias("date"), kind.alias("difference"), fields.alias("fields"),
                    F.col("landed.Close").alias("landed_close"), F.col("saved.Close").alias("saved_close"))
            .where("fields IS NULL OR fields <> ''"))
