"""Set aside the rows that surely match no key, without moving them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the sieve, in cells of 64; it is broadcast, and holds at most 4 MB whatever the number of keys.
SIEVE_BITS = 1 << 24


def sieved(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` as ``row`` with ``key`` and ``likely``, which is false only if the key is not among ``keys``.

    ``keys`` has one column of 64-bit hashes.  The more keys there are, the more other rows are
    likely too, so a join still has to tell them apart.  All columns of ``rows`` lie inside ``row``,
    where no name can clash.
    """
    bit = F.pmod(keys.columns[0], F.lit(SIEVE_BITS))
    cells = (keys.select(bit.alias("bit")).where("bit IS NOT NULL")
             .groupBy(F.floor(F.col("bit") / 64).alias("cell"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("set")))
    place = F.pmod("key", F.lit(SIEVE_BITS))
    shifted = F.call_function("shiftrightunsigned", F.col("set"), (place % 64).cast("int"))
    return (rows.select(F.struct("*").alias("row"), key.alias("key"))
            .join(F.broadcast(cells), F.floor(place / 64) == F.col("cell"), "left")
            .select("row", "key", F.coalesce(shifted.bitwiseAND(F.lit(1)) == 1, F.lit(False)).alias("likely")))


def without_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``docs``, with all columns, without the rows whose key is among ``keys``.

    Only rows that the sieve finds likely are shuffled.
    """
    name = keys.columns[0]
    split = sieved(docs, key, keys)
    kept = split.where("likely").join(keys.select(F.col(name).alias("key")), "key", "left_anti")
    return split.where("NOT likely").select("row.*").unionByName(kept.select("row.*"))
