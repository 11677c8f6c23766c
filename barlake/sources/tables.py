"""Read the input tables of a folder with their explicit schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with a
declared schema keeps types stable (no inference pass over the files) and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed bar of every fetch (``bar_landing``)."""
    return read_table(spark, tables_dir, "bar_landing", schemas.LANDING)


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved vendor responses (``vendor_responses``)."""
    return read_table(spark, tables_dir, "vendor_responses", schemas.RESPONSES)


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker reference rows (``listings``)."""
    return read_table(spark, tables_dir, "listings", schemas.LISTINGS)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged dashboard requests (``chart_requests``)."""
    return read_table(spark, tables_dir, "chart_requests", schemas.REQUESTS)


def arrivals_pattern(tables_dir: str, name: str) -> str:
    """Glob of the files a stream watches for a table: ``<name>*.parquet`` in the folder.

    The table itself matches, and so does every later file landed beside it under the
    same prefix, which the stream then picks up as new input.
    """
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"
