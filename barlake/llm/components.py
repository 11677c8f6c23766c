"""Connected components of a graph of links, by repeated shuffles of small rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map every linked node to the smallest node of its component: (node, component).

    ``links`` holds one row per link between two long ids; direction, repeats, loops and
    rows with a NULL end do not matter.  The smallest node itself is not listed.  Each
    round first points every larger neighbour of a node at the node's smallest neighbour,
    then does the same for the smaller ones, until all links of a component meet in its
    smallest node; the number of rounds grows with the logarithm of the longest chain.

    The minima are checkpointed before they are joined back, so that both sides of the
    join are plain shuffles and a node with very many links is split between tasks.
    """
    ensure_checkpoint_dir(links.sparkSession)
    current = (links.where(F.col(left) != F.col(right))
               .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("near"))
               .distinct().checkpoint())
    before = None
    while (state := _state(current)) != before:
        before = state
        both = current.unionByName(current.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = (_with_lowest(both).where(F.col("near") > F.col("node"))
                  .select(F.col("near").alias("node"), F.col("lowest").alias("near")).distinct().checkpoint())
        ends = F.explode(F.array("node", "near"))
        current = (_with_lowest(larger).select(ends.alias("node"), F.col("lowest").alias("near"))
                   .where(F.col("node") != F.col("near")).distinct().checkpoint())
    return current.select("node", F.col("near").alias("component"))


def _with_lowest(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.least("node", F.min("near")).alias("lowest")).checkpoint()
    return links.join(lowest, "node")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())
