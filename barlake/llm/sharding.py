"""Split documents into shards of nearly equal bytes by Karmarkar-Karp differencing.

Differencing starts with one partial partition per item, the item alone in one of the
shards.  It repeatedly takes the two partial partitions with the largest spread between
their fullest and emptiest shard and merges them in opposite order, the fullest of one with
the emptiest of the other, until one is left.

Here that happens level by level.  Each task differences a batch of items to one partial
partition; the partial partitions are the items of the next level.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.running_totals import with_starts
from barlake.session import ensure_checkpoint_dir

#: Items that one task differences at a time.
BATCH_ITEMS = 10_000


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to a shard so that the shards' sizes are nearly equal.

    Equal texts stay in one shard; NULL counts as an empty text.  A document's ``size`` is its
    UTF-8 bytes plus one.  Returns one row per row of ``docs``: the id column, ``size``,
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from
    0).  Sizes can only differ as much as the largest group of equal texts forces them to.
    Repeated rows get slots of their own.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    sized = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest")).checkpoint()
    groups = sized.groupBy("digest").agg(F.sum("size").alias("size"))
    placed = sized.join(difference(groups, "digest", "size", shards), "digest").drop("digest").checkpoint()
    return (with_starts(placed, "shard", F.lit(1), ["id", "size", "text_crc32"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("start").alias("slot")))


def difference(items: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Partition weighted items, one row per ``key``, into ``shards``: (key, shard)."""
    level = items.select(F.col(key).cast("string").alias("item"), F.array(F.col(size)).alias("sizes"))
    placed = None
    while True:
        batches = level.count() // BATCH_ITEMS + 1
        merged = (level.withColumn("batch", F.pmod(F.xxhash64("item"), F.lit(batches))).groupBy("batch")
                  .applyInPandas(_merger(shards), "item string, sizes array<long>, batch long, shards array<int>").checkpoint())
        if placed is None:
            placed = merged.select(F.col("item").alias(key), "batch", F.get("shards", F.lit(0)).alias("shard"))
        else:
            moves = merged.select(F.col("item").cast("long").alias("below"), "batch", "shards")
            placed = (placed.withColumnRenamed("batch", "below").join(moves, "below")
                      .select(key, "batch", F.get("shards", F.col("shard")).alias("shard")))
        if batches == 1:
            return placed.select(key, "shard")
        level = (merged.select("batch", F.explode(F.arrays_zip("shards", "sizes")).alias("part"))
                 .groupBy(F.col("batch").cast("string").alias("item"))
                 .agg(F.array(*[F.sum(F.when(F.col("part.shards") == s, F.col("part.sizes")).otherwise(0))
                                for s in range(shards)]).alias("sizes")).checkpoint())


def merge_partitions(parts: list[list[int]], shards: int) -> list[list[int]]:
    """Difference partial partitions, given as shard sizes: the final shard of each size.

    A list shorter than ``shards`` stands for a partition whose other shards are empty.
    """
    orders: list[tuple] = []
    heap = []
    for sizes in parts:
        padded = [*sizes, *[0] * (shards - len(sizes))]
        ranked = sorted(range(shards), key=padded.__getitem__, reverse=True)
        ordered = [padded[i] for i in ranked]
        heapq.heappush(heap, (ordered[-1] - ordered[0], len(orders), ordered))
        orders.append((ranked,))
    while len(heap) > 1:
        (_, a, one), (_, b, two) = heapq.heappop(heap), heapq.heappop(heap)
        sums = [x + y for x, y in zip(one, reversed(two))]
        ranked = sorted(range(shards), key=sums.__getitem__, reverse=True)
        ordered = [sums[i] for i in ranked]
        heapq.heappush(heap, (ordered[-1] - ordered[0], len(orders), ordered))
        orders.append((ranked, a, b))
    final = {len(orders) - 1: list(range(shards))} if orders else {}
    found: list[list[int]] = [[] for _ in parts]
    for node in range(len(orders) - 1, -1, -1):
        ranked, *children = orders[node]
        shard = [0] * shards
        for rank, slot in enumerate(ranked):
            shard[slot] = final[node][rank]
        del final[node]
        if children:
            final[children[0]], final[children[1]] = shard, shard[::-1]
        else:
            found[node] = shard[:len(parts[node])]
    return found


def _merger(shards: int):
    def merge(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("item")
        batch["shards"] = merge_partitions([[int(x) for x in sizes] for sizes in batch["sizes"]], shards)
        return batch

    return merge
