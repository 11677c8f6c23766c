"""Running totals over groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Average number of rows that are sorted together.
BUCKET_ROWS = 1024


def with_starts(rows: DataFrame, group: str, size: Column, order: list[str]) -> DataFrame:
    """Lay the rows of each ``group`` end to end and add where each begins.

    Adds ``start`` (the total ``size`` of the group's rows before this one), and ``bucket``
    and ``place``, which with ``group`` identify the row even among repeated ones.  The order
    is fixed by the columns in ``order`` but otherwise arbitrary.  Totals are taken per bucket
    of rows first and then within the buckets.
    """
    buckets = rows.count() // BUCKET_ROWS + 1
    placed = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    earlier = Window.partitionBy("in_group").orderBy("in_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(F.col(group).alias("in_group"), F.col("bucket").alias("in_bucket"))
               .agg(F.sum(size).alias("total"))
               .select("in_group", "in_bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy(group, "bucket").orderBy(*order)
    before = F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, -1))
    ranked = placed.withColumns({"place": F.row_number().over(within), "before": F.coalesce(before, F.lit(0))})
    return (ranked.join(offsets, F.col(group).eqNullSafe(F.col("in_group")) & (F.col("bucket") == F.col("in_bucket")))
            .select(*rows.columns, "bucket", "place", (F.col("offset") + F.col("before")).alias("start")))
