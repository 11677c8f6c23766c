"""Tables of which single tickers are replaced, shared by the streams and batch refreshes.

Under such a table's folder, ``rows`` holds a folder for each replacement, with the new rows of
its tickers in a few files, and ``current`` notes which tickers it replaced.  A ticker's rows are
those of its last replacement.  Files are never changed or removed, so all other tickers stay
untouched, and a replacement that stops half-way leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import schemas
from barlake.operators.indicators import build_gold
from barlake.session import ensure_checkpoint_dir
from barlake.sources.storage import LayerMissingError, one_task_per_value, read_layer

_WRITTEN = T.StructField("written", T.StringType())
_CURRENT = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("number", T.LongType()), _WRITTEN])
#: Merged bars, and whether prices or volumes of their ticker changed.
MERGED = T.StructType([*schemas.CURRENT_BARS.fields, T.StructField("revised", T.BooleanType())])


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when it does not exist yet."""
    try:
        return read_layer(spark, path, schema)
    except LayerMissingError:  # a frame known to be empty, so that joins with it need no shuffle
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def by_ticker(df: DataFrame) -> DataFrame:
    """``df`` with all rows of a ticker in one task; windows and aggregates over tickers need no other shuffle."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "ticker")


def stage_rows(df: DataFrame, path: str, written: str | None = None) -> str:
    """Write rows as they are to the table at ``path``, and return the name of their folder.

    No reader sees them until :func:`replace_tickers` is given that name.  For frames that already
    have the rows of a ticker together and in order.
    """
    written = written or uuid.uuid4().hex
    df.write.parquet(f"{path}/rows/written={written}")
    return written


def staged_rows(spark: SparkSession, path: str, written: str, schema: T.StructType) -> DataFrame:
    """The rows of one replacement of the table at ``path``, current or not."""
    return spark.read.schema(schema).parquet(f"{path}/rows/written={written}")


def replace_tickers(df: DataFrame, path: str, tickers: DataFrame, sort_by: str | None = None,
                    written: str | None = None) -> DataFrame:
    """Replace the rows of ``tickers`` in the table at ``path`` by ``df``; leave those of all others.

    A ticker without rows in ``df`` has none afterwards.  Rows that :func:`stage_rows` wrote
    before, as ``written``, are not written again.  Returns ``df`` as written.
    """
    spark = df.sparkSession
    last = read_or_empty(spark, f"{path}/current", _CURRENT).agg(F.max("number")).first()[0] or 0
    if not written:
        ticker = next(c for c in df.columns if c.lower() == "ticker")
        ordered = one_task_per_value(df, ticker).sortWithinPartitions(ticker, *([sort_by] if sort_by else []))
        written = stage_rows(ordered, path)
    (tickers.select(F.col(tickers.columns[0]).alias("ticker"), F.lit(last + 1).cast("long").alias("number"),
                    F.lit(written).alias("written")).distinct().write.mode("append").parquet(f"{path}/current"))
    return staged_rows(spark, path, written, df.schema)


def read_tickers(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of all tickers in a table of :func:`replace_tickers`; none if it does not exist.

    The filter, which all replacements meet, makes Spark look up the folders first and leave out
    those that no ticker needs any more.
    """
    current = (read_or_empty(spark, f"{path}/current", _CURRENT).where("number > 0")
               .groupBy(F.col("ticker").alias("_ticker")).agg(F.max_by("written", "number").alias("_written")))
    rows = read_or_empty(spark, f"{path}/rows", T.StructType([*schema.fields, _WRITTEN]))
    return (rows.join(current, (F.col("ticker") == F.col("_ticker")) & (F.col("written") == F.col("_written")), "left_semi")
            .select(*schema.fieldNames()))


def merge_batch(batch: DataFrame, bars_path: str, written: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge landed rows with the stored bars of their tickers, without changing the stored table.

    For each (Ticker, Date) the version of the latest fetch wins, so applying a batch
    twice, or batches in any order, gives the same table.  Returns all merged bars of the
    tickers with a new winning version, and (Ticker, revised) for these tickers; ``revised``, which
    the bars carry too, tells whether prices or volume changed.

    The merged bars are staged in the table's folder as ``written``: :func:`store_bars` only makes
    them current.  Everything here works on whole tickers, so rows are shuffled and sorted once.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    fetch, values = ["fetched_at", "fetch_id"], ["Open", "High", "Low", "Close", "Volume"]
    columns, version = schemas.CURRENT_BARS_COLUMNS, F.struct(*fetch, *values)
    stored = read_tickers(spark, bars_path, schemas.CURRENT_BARS).join(batch.select("Ticker").distinct(), "Ticker", "left_semi")
    both = (stored.select("Ticker", "Date", version.alias("_new"), version.alias("_old"))
            .unionByName(batch.select("Ticker", "Date", version.alias("_new"), F.lit(None).alias("_old"))))
    # The stored version and the latest one come from a single pass over both.
    latest = by_ticker(both).groupBy("Ticker", "Date").agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))

    def differ(names: list[str]) -> Column:
        new, old = (F.struct(*[F.col(f"{side}.{name}") for name in names]) for side in ("_new", "_old"))
        return F.max(F.col("_old").isNull() | ~new.eqNullSafe(old)).over(Window.partitionBy("Ticker"))

    merged = (latest.select("*", differ(fetch).alias("_newer"), differ(values).alias("revised")).where("_newer")
              .select(*[c if c in ("Ticker", "Date") else F.col(f"_new.{c}").alias(c) for c in columns], "revised"))
    merged = staged_rows(spark, bars_path, stage_rows(merged, bars_path, written), MERGED)
    return merged, changed_tickers(merged)


def changed_tickers(merged: DataFrame) -> DataFrame:
    """(Ticker, revised) of merged bars, worked out once."""
    return merged.groupBy("Ticker").agg(F.max("revised").alias("revised")).checkpoint(eager=True)


def store_bars(merged: DataFrame, bars_path: str, written: str | None = None) -> None:
    """Replace the stored bars of the tickers in ``merged``, which may be staged as ``written``."""
    replace_tickers(merged, bars_path, merged.select("Ticker"), "Date", written)


def refresh_gold(silver: DataFrame, gold_path: str, tickers: DataFrame) -> DataFrame:
    """Recompute Gold of ``tickers`` from all their Silver bars and replace their rows;
    return the new Gold rows of those tickers.

    A ticker's indicators depend on its whole history (the cumulative return runs from
    its first bar), so each ticker is recomputed over its bars, which are bounded by its
    trading days; rows before the first changed date come out equal.  The windows leave
    the rows of a ticker together and in order, so they are written without another shuffle.
    """
    gold = build_gold(by_ticker(silver))
    return replace_tickers(gold, gold_path, tickers, written=stage_rows(gold, gold_path))


def refresh_latest_kpis(gold_changed: DataFrame, tickers: DataFrame, kpis_path: str) -> None:
    """Replace the latest-KPI rows (date, close, cum_ret, vol20) of the refreshed tickers;
    a ticker left without Gold rows loses its KPI row."""
    kpis = gold_changed.groupBy("ticker").agg(
        F.max("date").alias("date"), F.max_by("close", "date").alias("close"),
        F.max_by("cum_ret", "date").alias("cum_ret"), F.max_by("vol20", "date").alias("vol20"))
    replace_tickers(kpis, kpis_path, tickers)
