"""Layer inspection: counts, tickers, date bounds, per-column profiles and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import calendar_date, is_number
from barlake.operators.clean import SILVER_SQL
from barlake.operators.indicators import GOLD_SQL
from barlake.operators.merge import CURRENT_BARS_SQL
from barlake.schemas import BRONZE, GOLD, GOLD_NUMERIC_COLUMNS, SILVER


def layer_count(df: DataFrame, layer: str, ticker_col: str) -> DataFrame:
    """One row: the layer name, its rows and its distinct ticker texts."""
    return df.agg(F.lit(layer).alias("layer"), F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct(ticker_col).alias("n_tickers"))


def layer_counts(layers) -> DataFrame:
    """Counts for a list of ``(name, DataFrame, ticker column)`` layers, one row each."""
    frames = [layer_count(df, name, col) for name, df, col in layers]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def silver_gold_counts(indicators: DataFrame) -> DataFrame:
    """Silver and Gold row and ticker counts from Silver rows with their indicators."""
    kept = F.col("ret").isNotNull() & F.col("sma20").isNotNull() & F.col("sma50").isNotNull()
    wide = indicators.agg(
        F.count(F.lit(1)).alias("s_rows"), F.count_distinct("ticker").alias("s_tickers"),
        F.count(F.when(kept, 1)).alias("g_rows"),
        F.count_distinct(F.when(kept, F.col("ticker"))).alias("g_tickers"))
    return wide.select(F.inline(F.array(
        F.struct(F.lit("silver").alias("layer"), F.col("s_rows").alias("n_rows"),
                 F.col("s_tickers").alias("n_tickers")),
        F.struct(F.lit("gold").alias("layer"), F.col("g_rows").alias("n_rows"),
                 F.col("g_tickers").alias("n_tickers")))))


def distinct_tickers(gold: DataFrame) -> DataFrame:
    """Tickers with Gold rows, as offered for selection."""
    return gold.select("ticker").distinct()


def date_bounds(gold: DataFrame) -> DataFrame:
    """Earliest and latest date over all tickers: the default report range."""
    return gold.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def column_profile(df: DataFrame, columns=GOLD_NUMERIC_COLUMNS, by: str = "ticker") -> DataFrame:
    """Per group and numeric column: type, rows, NULLs, NaNs, least and greatest number.

    All statistics are computed in one wide hash aggregate per group and only then
    unpivoted, so the table is scanned once and never multiplied by the column count.
    """
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        num = F.when(is_number(c), F.col(c).cast("double"))
        nan = F.isnan(c) if types[c] in ("double", "float") else F.lit(False)
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
                 F.count(F.when(nan, 1)).alias(f"{c}__nan"),
                 F.min(num).alias(f"{c}__min"), F.max(num).alias(f"{c}__max")]
    wide = df.groupBy(by).agg(*aggs)
    entries = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
        F.col("_rows").alias("n_rows"), F.col(f"{c}__null").alias("n_null"),
        F.col(f"{c}__nan").alias("n_nan"), F.col(f"{c}__min").alias("min_value"),
        F.col(f"{c}__max").alias("max_value")) for c in columns])
    return wide.select(by, F.inline(entries))


def layer_columns(df: DataFrame, layer: str) -> DataFrame:
    """One row per column of a layer: type, rows, NULLs, NaNs and range, from one aggregate.

    Dates and timestamps have their range as calendar dates in UTC, texts have none.
    """
    number, day = F.lit(None).cast("double"), F.lit(None).cast("date")
    aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
    for c, kind in df.dtypes:
        value = F.when(is_number(c), F.col(c).cast("double")) if kind in ("double", "bigint") else number
        date = calendar_date(c) if kind == "timestamp" else F.col(c) if kind == "date" else day
        nan = F.isnan(c) if kind == "double" else F.lit(False)
        aggs += [F.struct(F.count_if(F.col(c).isNull()).alias("n_null"), F.count_if(nan).alias("n_nan"),
                          F.min(value).alias("min_value"), F.max(value).alias("max_value"),
                          F.min(date).alias("min_date"), F.max(date).alias("max_date")).alias(f"_{c}")]
        entries.append(F.struct(F.lit(layer).alias("layer"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"),
                                F.col("_rows").alias("n_rows"),
                                *[F.col(f"_{c}")[f].alias(f) for f in ("n_null", "n_nan", "min_value", "max_value",
                                                                       "min_date", "max_date")]))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def first_bars(df: DataFrame, n: int = 10) -> DataFrame:
    """Each ticker's ``n`` earliest rows, ``position`` 1 for the earliest."""
    w = Window.partitionBy("ticker").orderBy(F.asc("date"))
    return (df.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n).withColumn("position", F.col("position").cast("int")))


def last_bars(df: DataFrame, n: int = 10) -> DataFrame:
    """Each ticker's ``n`` latest rows, ``position`` 1 for the latest."""
    w = Window.partitionBy("ticker").orderBy(F.desc("date"))
    return (df.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n).withColumn("position", F.col("position").cast("int")))


def preview(df: DataFrame, n: int = 10, order_by=("ticker", "date")) -> DataFrame:
    """The first ``n`` rows in key order, numbered 1..n (a repeatable preview).

    ``orderBy().limit()`` is a distributed top-n; the numbering runs over n rows.
    """
    head = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return head.withColumn("position", F.row_number().over(w).cast("int"))


# Reference SQL (DuckDB) for the operators above; see the test suite.
_SILVER = f"({SILVER_SQL})"
_GOLD = f"({GOLD_SQL})"

#: Row and ticker counts per layer.
LAYER_COUNTS_SQL = f"""
SELECT 'landing' AS layer, count(*) AS n_rows, count(DISTINCT "Ticker") AS n_tickers FROM bar_landing
UNION ALL SELECT 'bronze', count(*), count(DISTINCT "Ticker") FROM ({CURRENT_BARS_SQL})
UNION ALL SELECT 'silver', count(*), count(DISTINCT ticker) FROM {_SILVER}
UNION ALL SELECT 'gold', count(*), count(DISTINCT ticker) FROM {_GOLD}
"""
DISTINCT_TICKERS_SQL = f"SELECT DISTINCT ticker FROM {_GOLD}"
DATE_BOUNDS_SQL = f"SELECT min(date) AS min_date, max(date) AS max_date FROM {_GOLD}"


def _bars_sql(direction: str, n: int = 10) -> str:
    return f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date {direction}) AS INTEGER)
            AS position
  FROM {_SILVER}) WHERE position <= {n}
"""


FIRST_BARS_SQL = _bars_sql("ASC")
LAST_BARS_SQL = _bars_sql("DESC")
#: First ten Gold rows in key order.
LAYER_PREVIEW_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY ticker, date) AS INTEGER) AS position
FROM (SELECT * FROM {_GOLD} ORDER BY ticker, date LIMIT 10)
"""


def _profile_sql() -> str:
    parts = []
    for c in GOLD_NUMERIC_COLUMNS:
        dtype = "bigint" if c == "volume" else "double"
        nan = f"isnan({c})" if dtype == "double" else "false"
        num = f"CASE WHEN {c} IS NOT NULL AND NOT {nan} THEN CAST({c} AS DOUBLE) END"
        parts.append(f"""
SELECT ticker, '{c}' AS column_name, '{dtype}' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) FILTER (WHERE {nan}) AS n_nan,
       min({num}) AS min_value, max({num}) AS max_value
FROM {_GOLD} GROUP BY ticker""")
    return "\nUNION ALL".join(parts)


#: Per ticker and numeric column profile of Gold.
LAYER_PROFILE_SQL = _profile_sql()


def _columns_sql(layer: str, sql: str, types: dict[str, str]) -> str:
    parts = []
    for c, kind in types.items():
        number = f'CASE WHEN NOT isnan("{c}") THEN "{c}" END' if kind == "double" else f'CAST("{c}" AS DOUBLE)'
        number = number if kind in ("double", "bigint") else "CAST(NULL AS DOUBLE)"
        day = {"timestamp": f"""CAST(timezone('UTC', "{c}") AS DATE)""", "date": f'"{c}"'}.get(kind, "CAST(NULL AS DATE)")
        nan = f'isnan("{c}")' if kind == "double" else "false"
        parts.append(f"""
SELECT '{layer}' AS layer, '{c}' AS column_name, '{kind}' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "{c}" IS NULL) AS n_null, count(*) FILTER (WHERE {nan}) AS n_nan,
       min({number}) AS min_value, max({number}) AS max_value, min({day}) AS min_date, max({day}) AS max_date
FROM ({sql})""")
    return "\nUNION ALL".join(parts)


#: Every column of the three layers.
STORE_COLUMNS_SQL = "\nUNION ALL".join(
    _columns_sql(layer, sql, {f.name: f.dataType.simpleString() for f in schema.fields})
    for layer, sql, schema in (("bronze", CURRENT_BARS_SQL, BRONZE), ("silver", SILVER_SQL, SILVER), ("gold", GOLD_SQL, GOLD)))
