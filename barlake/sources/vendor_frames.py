"""Building blocks for vendor-shaped inputs that do not come from saved-response tables.

A caller may hold daily frames in the vendor's own field names (for example from
a client library), or a folder with one saved response file per symbol.  These
functions bring such inputs into the Bronze shape with Spark.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.clean import BRONZE_TO_SILVER
from barlake.sources.payloads import FIELDS

#: Vendor field names of a daily frame and their Bronze names.
VENDOR_TO_BRONZE = {"date": "Date"} | {field: name for name, field in FIELDS.items()}


def rename_vendor(df: DataFrame) -> DataFrame:
    """Rename the vendor fields to Bronze names (the names contain dots, so a plain
    ``select`` would misread them); absent fields are ignored."""
    return df.withColumnsRenamed(VENDOR_TO_BRONZE)


def tag_ticker(df: DataFrame, ticker: str) -> DataFrame:
    """Add the requested symbol as the ``Ticker`` column."""
    return df.withColumn("Ticker", F.lit(ticker))


def conform_bronze(df: DataFrame) -> DataFrame:
    """Cast a frame with Bronze column names to the Bronze schema, in schema order.

    ``try_cast`` turns unreadable values into NULL instead of failing the job; absent columns are NULL.
    """
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
                       for f in schemas.BRONZE.fields])


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case the seven known Bronze names, each only if present; others pass."""
    return df.withColumnsRenamed(BRONZE_TO_SILVER)


def combine(frames) -> DataFrame:
    """Union feeds by column name, keeping duplicates; a column missing from a feed is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def bars_of_frames(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Bronze bars of daily frames in the vendor's field names, by ticker.

    A field that a frame lacks is NULL, and so is a value that cannot be read.  Of rows with the
    same day in one frame, one stays: the greatest by price and volume, whatever their order.
    """
    empty = SparkSession.active().createDataFrame([], schemas.BRONZE)
    bars = combine([empty, *(conform_bronze(tag_ticker(rename_vendor(df), t)) for t, df in frames.items())])
    values = F.max(F.struct(*FIELDS)).alias("_values")
    return bars.groupBy("Ticker", "Date").agg(values).select("Date", *[f"_values.{c}" for c in FIELDS], "Ticker")


def read_response_files(spark: SparkSession, folder: str, suffix: str = ".json") -> DataFrame:
    """Saved responses stored as one ``<ticker>.json`` file per symbol, as a responses table.

    Each file is read whole (``wholetext``) as one row; ``ticker`` comes from the file
    name, ``requested_at`` from the file's modification time and ``response_id`` from a
    hash of the path.  The result feeds the same parsing and ingest as the table.
    """
    raw = spark.read.option("wholetext", "true").text(f"{folder.rstrip('/')}/*{suffix}")
    name = F.col("_metadata.file_name")
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
        F.regexp_extract(name, r"^(.*)" + suffix.replace(".", r"\.") + "$", 1).alias("ticker"),
        F.col("_metadata.file_modification_time").alias("requested_at"),
        F.lit(None).cast("string").alias("output_size"),
        F.lit(None).cast("int").alias("status_code"),
        F.col("value").alias("payload"))
