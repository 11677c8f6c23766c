"""Every refresh of Gold kept as a version that can be read or restored later.

A version is a list of tickers, each with the folder that holds its rows.  A refresh writes rows
only of tickers that differ from the current version; the others go on pointing to where they
are, and restoring a version writes no rows at all.  Files are never changed or removed.

A version becomes current with its line in the log, written last.  A run that stops before that
leaves rows that no version points to, and the version before it stays current.

Use one run at a time on a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import schemas
from barlake.plans.as_of import gold_changes
from barlake.session import ensure_checkpoint_dir
from barlake.streaming.upserts import read_or_empty

_ROWS = T.StructType(schemas.GOLD.fields + [T.StructField("written", T.StringType())])
_PARTS = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("written", T.StringType()),
                       T.StructField("n_rows", T.LongType()), T.StructField("digest", T.ArrayType(T.LongType()))])
_COUNTS = ["n_rows", "n_tickers", "n_added", "n_removed", "n_changed"]
_LOG = T.StructType([T.StructField("version", T.IntegerType()), T.StructField("action", T.StringType()),
                     *[T.StructField(name, T.LongType()) for name in _COUNTS], T.StructField("parts", T.StringType())])


class GoldVersions:
    """The versions of Gold under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def history(self) -> DataFrame:
        """One row per version: how it was made, its size, and how it differs from the one before.

        ``n_added`` and ``n_removed`` count the ticker days that only this version or only the one
        before has, ``n_changed`` those with other values.
        """
        return read_or_empty(self.spark, f"{self.root}/log", _LOG).drop("parts")

    def read(self, version: int | None = None) -> DataFrame:
        """Gold as of a version, by default the current one; no rows if there is none yet."""
        return self._rows(self._parts(self._entry(version)))

    def refresh(self, gold: DataFrame) -> None:
        """Keep ``gold`` as the next version.  An empty Gold is a version too, and can be undone."""
        ensure_checkpoint_dir(self.spark)
        folder, last = uuid.uuid4().hex, self._entry(None)
        gold = gold.select(*schemas.GOLD_COLUMNS).checkpoint()
        # Each ticker's rows are summed up in two hashes, so that only changed tickers are compared and written.
        hashes = [F.bit_xor(F.xxhash64(F.lit(salt), *_hashable())) for salt in (1, 2)]
        fresh = gold.groupBy("ticker").agg(F.count("*").alias("n_rows"), F.array(*hashes).alias("digest"))
        known = self._parts(last).select(F.col("ticker").alias("_ticker"), "written", F.struct("n_rows", "digest").alias("_old"))
        same = F.struct("n_rows", "digest").eqNullSafe(F.col("_old"))
        parts = (fresh.join(known, F.col("ticker") == F.col("_ticker"), "left")
                 .select("ticker", F.when(same, F.col("written")).otherwise(F.lit(folder)).alias("written"), "n_rows", "digest"))
        parts.write.parquet(f"{self.root}/parts/{folder}")
        changed = self.spark.read.schema(_PARTS).parquet(f"{self.root}/parts/{folder}").where(F.col("written") == folder)
        (gold.join(changed, "ticker", "left_semi").repartition("ticker").sortWithinPartitions("ticker", "date")
         .write.parquet(f"{self.root}/rows/written={folder}"))
        self._publish("refresh", folder, last)

    def restore(self, version: int) -> None:
        """Make an earlier version current again, as a new version."""
        self._publish("restore", self._entry(version).parts, self._entry(None))

    def _entry(self, version: int | None) -> Row | None:
        """The log's line of a version, or of the last one."""
        log = read_or_empty(self.spark, f"{self.root}/log", _LOG)
        found = (log if version is None else log.where(F.col("version") == version)).orderBy(F.desc("version")).first()
        if found is None and version is not None:
            raise ValueError(f"{self.root} has no version {version}")
        return found

    def _parts(self, entry: Row | None) -> DataFrame:
        if entry is None:
            return self.spark.createDataFrame([], _PARTS)
        return self.spark.read.schema(_PARTS).parquet(f"{self.root}/parts/{entry.parts}")

    def _rows(self, parts: DataFrame) -> DataFrame:
        """The rows that ``parts`` points to.  The filter, which all parts meet, makes Spark look up
        the folders first and read no others."""
        parts = parts.where("n_rows > 0")
        rows = read_or_empty(self.spark, f"{self.root}/rows", _ROWS)
        return rows.join(parts, ["written", "ticker"], "left_semi").select(*schemas.GOLD_COLUMNS)

    def _publish(self, action: str, parts: str, last: Row | None) -> None:
        """Compare a completely written version with the last one and enter it in the log."""
        version = 1 + (last.version if last else 0)
        now, then = self._parts(Row(parts=parts)), self._parts(last)
        moved = ["ticker", "written"]
        changes = gold_changes(self._rows(now.join(then, moved, "left_anti")), self._rows(then.join(now, moved, "left_anti")))
        size = now.agg(F.coalesce(F.sum("n_rows"), F.lit(0)), F.count("*")).first()
        differs = changes.agg(*[F.count_if(F.col("change") == kind) for kind in ("new", "removed", "revised")]).first()
        (self.spark.createDataFrame([(version, action, *size, *differs, parts)], _LOG).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/log"))


def _hashable() -> list:
    """Gold's columns with NULL told from a value: hashing skips NULLs, so one could pass for its neighbour."""
    return [c for name in schemas.GOLD_COLUMNS for c in (F.col(name), F.col(name).isNull())]
