"""Silver: typed, renamed bars; the only cleaning rule drops bars without a close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import calendar_date, is_number, to_whole_number
from barlake.operators.merge import CURRENT_BARS_SQL
from barlake.schemas import SILVER_COLUMNS

#: Bronze names and their Silver names.
BRONZE_TO_SILVER = {"Date": "date", "Open": "open", "High": "high", "Low": "low",
                    "Close": "close", "Volume": "volume", "Ticker": "ticker"}


def silver_types(bronze: DataFrame, zone: str = "UTC") -> DataFrame:
    """Type and rename Bronze bars into Silver columns; no row is dropped.

    ``date`` is the vendor's ``Day`` where the bars carry it, else the calendar date of the bar
    instant in ``zone`` (bars stamped at US Central midnight have the same date in UTC).  ``volume`` is truncated toward
    zero, NULL when it is NULL, NaN or outside BIGINT.  Prices pass unchanged, NULL
    and NaN included.  Columns other than the Bronze ones are carried after the Silver
    columns, except fetch lineage, which Silver does not keep.
    """
    extra = [c for c in bronze.columns
             if c not in BRONZE_TO_SILVER and c not in ("fetch_id", "fetched_at", "Day")]
    date = calendar_date("Date", zone)
    return bronze.select(
        (F.coalesce("Day", date) if "Day" in bronze.columns else date).alias("date"),
        F.col("Open").cast("double").alias("open"),
        F.col("High").cast("double").alias("high"),
        F.col("Low").cast("double").alias("low"),
        F.col("Close").cast("double").alias("close"),
        to_whole_number(F.col("Volume").cast("double")).alias("volume"),
        F.col("Ticker").alias("ticker"),
        *extra)


def drop_missing_close(silver: DataFrame) -> DataFrame:
    """Remove bars whose close is NULL or NaN; zero closes and other faults stay."""
    return silver.where(is_number("close"))


def build_silver(bronze: DataFrame, zone: str = "UTC") -> DataFrame:
    """Silver from Bronze: :func:`silver_types` then :func:`drop_missing_close`."""
    return drop_missing_close(silver_types(bronze, zone)).select(*SILVER_COLUMNS)


# Reference SQL (DuckDB) for the operators above; see the test suite.


def _silver_types_sql(bronze_sql: str) -> str:
    return f"""
SELECT CAST(timezone('UTC', "Date") AS DATE) AS date, "Open" AS open, "High" AS high,
       "Low" AS low, "Close" AS close,
       CASE WHEN "Volume" IS NULL OR isnan("Volume") OR "Volume" >= 9.223372036854775807e18
                 OR "Volume" < -9.223372036854775807e18 THEN NULL
            ELSE CAST(trunc("Volume") AS BIGINT) END AS volume,
       "Ticker" AS ticker
FROM ({bronze_sql})
"""


def silver_sql(bronze_sql: str) -> str:
    """Silver over the Bronze rows of ``bronze_sql``: typed, bars without a close dropped."""
    return (f"SELECT * FROM ({_silver_types_sql(bronze_sql)}) "
            "WHERE close IS NOT NULL AND NOT isnan(close)")


#: Current bars typed into Silver columns.
SILVER_TYPES_SQL = _silver_types_sql(CURRENT_BARS_SQL)
#: Silver: typed current bars with a close that is a number.
SILVER_SQL = silver_sql(CURRENT_BARS_SQL)
