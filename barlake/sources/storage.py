"""Layer tables in storage: partitioned overwrite with an empty-result guard, and
typed reads that fail clearly when the upstream layer does not exist.

The format is a parameter (Parquet by default); a table format with atomic
overwrite and history can be named instead where its connector is installed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

_LOG = logging.getLogger(__name__)

#: Folders of a partitioned table, and the column that numbers them.
GROUPS = 64
GROUP = "ticker_group"


class LayerMissingError(FileNotFoundError):
    """The input layer of a build does not exist."""


@dataclass(frozen=True)
class LayerWrite:
    """Outcome of a layer write: 'written' with the rows written, or 'skipped' with 0."""

    status: str
    n_rows: int


def read_layer(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a layer with its explicit schema, columns in schema order.

    Raises :class:`LayerMissingError` when nothing exists at ``path``.
    """
    try:
        df = spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise LayerMissingError(path) from exc
        raise
    return df.select(*schema.fieldNames())


def one_task_per_value(df: DataFrame, column: str) -> DataFrame:
    """``df`` with all rows of a ``column`` value in one task, values spread over all shuffle partitions.

    The number of partitions is given, as adaptive execution would merge small ones into a single task.
    The rows are dealt by a hash of the value, or Spark would keep the merged partitions of an
    aggregate over ``column``.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(column))


def partitioned_writer(df: DataFrame, column: str, sort_by: str | None = None) -> DataFrameWriter:
    """A writer that partitions ``df`` by a hash of ``column``, all rows of a value in one file.

    A folder per ticker would cost a file each, however few rows it holds, and every reader would
    have to list them all; the folders here stay as many when tickers are added.  Files are sorted
    by ``column``, so a reader of one value skips the rest of its file and all other files.
    """
    tasks = min(GROUPS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    grouped = df.withColumn(GROUP, F.pmod(F.xxhash64(column), F.lit(GROUPS)).cast("int"))
    return (grouped.repartitionById(tasks, F.col(GROUP) % tasks)
            .sortWithinPartitions(GROUP, column, *([sort_by] if sort_by else [])).write.partitionBy(GROUP))


def write_layer(df: DataFrame, path: str, partition_by: str, fmt: str = "parquet",
                sort_by: str | None = None) -> LayerWrite:
    """Replace the whole table at ``path`` with ``df``, partitioned by a hash of ``partition_by``.

    An empty ``df`` is not written, so the previous table survives a failed fetch or
    an over-eager cleaning step.  Each value's rows are written into one file (see
    :func:`partitioned_writer`), in the order of ``sort_by``.  The row count comes from an
    observation of the write itself, not from a second pass.

    The emptiness check and the write are two actions over the same rows; the rows are
    persisted (memory, spilling to disk) in between so the write reuses the check's
    shuffle output instead of recomputing the whole plan.
    """
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if staged.isEmpty():
            return LayerWrite("skipped", 0)
        seen = Observation("layer_write")
        out = partitioned_writer(staged.observe(seen, F.count(F.lit(1)).alias("n_rows")), partition_by, sort_by)
        out.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static").save(path)
        n_rows = int(seen.get["n_rows"])
        _LOG.info("%s: %d rows written", path, n_rows)
        return LayerWrite("written", n_rows)
    finally:
        staged.unpersist()
