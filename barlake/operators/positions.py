"""Numbering rows 1..n in a global order without funnelling them into one task.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single partition.  Here the rows are range-partitioned and sorted by Spark, each
row takes its index within its partition (``monotonically_increasing_id`` keeps
the partition index in its upper bits), and per-partition counts turn into
offsets.  The offsets table has one row per partition, a bound fixed by the plan,
so broadcasting it is safe.

The sorted rows are checkpointed first: range boundaries come from sampling, and
a recomputation could move rows between partitions and break the offsets.  The
checkpoint goes to the session's checkpoint directory (a shared, reliable folder
on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order_by, position: str = "position") -> DataFrame:
    """Add ``position`` = 1..n following ``order_by`` (a list of sort columns).

    The order must be total (end with a unique key) for positions to be repeatable.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order_by)
               .withColumn("_rid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright("_rid", _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return (numbered.withColumn(position, (F.col("_off") + local + F.lit(1)).cast("int"))
            .drop("_rid", "_part", "_off"))
