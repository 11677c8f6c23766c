"""Data-quality rules over landed bars, producing a quarantine of bad rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import is_number
from barlake.sources.storage import partitioned_writer, read_layer

#: Rule names, in the order they are reported.
RULES = ["missing_close", "nonpositive_price", "high_low", "negative_volume", "duplicate"]
_BLOCK = 10_000


def _num(c):
    """The value when it is a number, else NULL, so comparisons skip NULL and NaN."""
    return F.when(is_number(c), F.col(c))


def _any(*conds):
    out = F.coalesce(conds[0], F.lit(False))
    for c in conds[1:]:
        out = out | F.coalesce(c, F.lit(False))
    return out


def row_rules() -> dict[str, Column]:
    """The rules that a bar breaks by its own values, by name; never NULL."""
    o, h, l, c, v = (_num(x) for x in ("Open", "High", "Low", "Close", "Volume"))
    return {
        "missing_close": ~is_number("Close"),
        "nonpositive_price": _any(o <= 0, h <= 0, l <= 0, c <= 0),
        "high_low": _any(h < l, h < o, h < c, l > o, l > c),
        "negative_volume": _any(v < 0),
    }


def broken_rules(rules: dict[str, Column]) -> Column:
    """Names of the broken rules joined by ',', empty when there is none."""
    return F.concat_ws(",", *[F.when(rules[name], F.lit(name)) for name in RULES if name in rules])


def flag_bars(bars: DataFrame) -> DataFrame:
    """One row per key with ``reasons``: the broken rules joined by ',' (empty when none).

    Rules are tested only on values that are numbers, except ``missing_close``.  Rows of one
    (fetch_id, Ticker, Date) are copies of each other, so they are reduced to one row with
    their number, which combines before the shuffle; ``_copies`` is that number.
    """
    key = ["fetch_id", "Ticker", "Date"]
    values = [F.first(x).alias(x) for x in bars.columns if x not in key]
    bars = bars.groupBy(*key).agg(*values, F.count(F.lit(1)).alias("_copies"))
    return bars.withColumn("reasons", broken_rules(row_rules() | {"duplicate": F.col("_copies") > 1}))


def quarantine(bars: DataFrame) -> DataFrame:
    """Landed rows that break at least one rule, copies included, with their reasons."""
    flagged = flag_bars(bars).where(F.col("reasons") != "")
    # Copies are put out again in blocks, which keeps the arrays behind them short.
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / _BLOCK)))
    in_block = F.least(F.lit(_BLOCK).cast("long"), F.col("_copies") - F.col("_block") * _BLOCK)
    return (flagged.withColumn("_block", blocks)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_block)))
            .select("Ticker", "Date", "fetch_id", "fetched_at", "Open", "High", "Low",
                    "Close", "Volume", "reasons"))


def rule_counts(flagged: DataFrame) -> DataFrame:
    """Number of flagged rows per rule (one row per rule, zero included)."""
    counts = [F.count(F.when(F.array_contains(F.split("reasons", ","), r), 1)).alias(r)
              for r in RULES]
    wide = flagged.agg(*counts)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_rows")) for r in RULES])))


def write_quarantine(bars: DataFrame, path: str) -> DataFrame:
    """Write the flagged rows to a quarantine table at ``path``, partitioned by ticker, and
    return them as written."""
    return write_flagged(quarantine(bars), path)


def write_flagged(flagged: DataFrame, path: str) -> DataFrame:
    """Replace the quarantine table at ``path``; return it as written."""
    partitioned_writer(flagged, "Ticker").mode("overwrite").parquet(path)
    return read_layer(flagged.sparkSession, path, flagged.schema)


# Reference SQL (DuckDB) for :func:`quarantine`; see the test suite.
QUARANTINE_SQL = """
WITH v AS (
  SELECT *, CASE WHEN NOT isnan("Open") THEN "Open" END AS o,
            CASE WHEN NOT isnan("High") THEN "High" END AS h,
            CASE WHEN NOT isnan("Low") THEN "Low" END AS l,
            CASE WHEN NOT isnan("Close") THEN "Close" END AS c,
            CASE WHEN NOT isnan("Volume") THEN "Volume" END AS v,
            count(*) OVER (PARTITION BY fetch_id, "Ticker", "Date") AS copies
  FROM bar_landing),
f AS (
  SELECT *, concat_ws(',',
    CASE WHEN c IS NULL THEN 'missing_close' END,
    CASE WHEN o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 THEN 'nonpositive_price' END,
    CASE WHEN h < l OR h < o OR h < c OR l > o OR l > c THEN 'high_low' END,
    CASE WHEN v < 0 THEN 'negative_volume' END,
    CASE WHEN copies > 1 THEN 'duplicate' END) AS reasons
  FROM v)
SELECT "Ticker", "Date", fetch_id, fetched_at, "Open", "High", "Low", "Close", "Volume", reasons
FROM f WHERE reasons <> ''
"""
