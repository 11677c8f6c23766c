"""Silver and Gold from valid bars only; bad rows go to a quarantine table.

A fetch may deliver a broken version of a day that an earlier fetch had delivered well.  Instead
of losing the day, or letting the broken prices into every later average, the layers take the
latest version that breaks no data-quality rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.clean import build_silver, silver_sql
from barlake.operators.indicators import gold_sql
from barlake.operators.validation import broken_rules, row_rules, write_flagged
from barlake.plans.refresh import build_gold_layer, build_in_order, layer_paths, stored
from barlake.session import ensure_checkpoint_dir
from barlake.sources.storage import write_layer

_VALUES = ["Open", "High", "Low", "Close", "Volume"]


def valid_versions(landing: DataFrame) -> DataFrame:
    """One row per (Ticker, Date): ``bar``, the version of the latest fetch that breaks no rule
    (NULL if none is valid), and ``replaced``, whether a later, invalid version had to give way.

    Validity depends on a row alone (a repeated row is not invalid), so the landed rows are read
    once and combine before the shuffle.
    """
    valid = broken_rules(row_rules()) == ""
    fetch = ["fetched_at", "fetch_id"]
    return (landing.groupBy("Ticker", "Date")
            .agg(F.max(F.when(valid, F.struct(*fetch, *_VALUES))).alias("bar"),
                 F.max(F.struct(*fetch, valid.alias("valid"))).alias("latest"))
            .select("Ticker", "Date", "bar", (F.col("bar").isNotNull() & ~F.col("latest.valid")).alias("replaced")))


def validated_refresh(landing: DataFrame, store: str) -> DataFrame:
    """Rebuild Silver and Gold under ``store`` from valid bars; write the other rows to ``quarantine``.

    A layer whose new content is empty keeps its old table.  Returns one row per landed ticker,
    those without any valid bar included: the rows it has in each new layer, days on which an
    older version replaced an invalid one, days lost, and its latest cumulative return.
    """
    spark = landing.sparkSession
    ensure_checkpoint_dir(spark)
    reasons = landing.select(*schemas.BRONZE_COLUMNS, "fetch_id", "fetched_at", broken_rules(row_rules()).alias("reasons"))
    write_flagged(reasons.where("reasons <> ''"), f"{store.rstrip('/')}/quarantine")

    days = valid_versions(landing).checkpoint()
    bars = days.where("bar IS NOT NULL").select("Ticker", "Date", *[f"bar.{c}" for c in _VALUES])
    outcomes = build_in_order({
        "silver": lambda: write_layer(build_silver(bars), layer_paths(store)["silver"], "ticker", sort_by="date"),
        "gold": lambda: build_gold_layer(spark, store)})
    gold = stored(spark, store, "gold").where(F.lit(outcomes["gold"].status == "written"))  # else it holds old rows
    latest = gold.groupBy(F.col("ticker").alias("_ticker")).agg(
        F.count("*").alias("gold_rows"), F.max_by("cum_ret", "date").alias("cum_ret"))
    counts = days.groupBy(F.col("Ticker").alias("ticker")).agg(
        F.count("bar").alias("silver_rows"), F.count_if("replaced").alias("n_replaced"),
        F.count_if(F.col("bar").isNull()).alias("n_lost"))
    return (counts.join(latest, F.col("ticker") == F.col("_ticker"), "left")
            .select("ticker", "silver_rows", F.coalesce("gold_rows", F.lit(0)).cast("long").alias("gold_rows"),
                    "n_replaced", "n_lost", "cum_ret"))


# Reference SQL (DuckDB) for a refresh into an empty store; see the test suite.
_JUDGED_SQL = """
SELECT *, NOT ("Close" IS NULL OR isnan("Close")
               OR coalesce(o <= 0 OR h <= 0 OR l <= 0 OR "Close" <= 0, false)
               OR coalesce(h < l OR h < o OR h < "Close" OR l > o OR l > "Close", false)
               OR coalesce("Volume" < 0, false)) AS valid
FROM (SELECT *, CASE WHEN NOT isnan("Open") THEN "Open" END AS o, CASE WHEN NOT isnan("High") THEN "High" END AS h,
             CASE WHEN NOT isnan("Low") THEN "Low" END AS l FROM bar_landing)
"""
_VALID_BARS_SQL = f"""
SELECT * FROM ({_JUDGED_SQL}) WHERE valid
QUALIFY row_number() OVER (PARTITION BY "Ticker", "Date" ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

#: What a refresh from valid bars reports of each ticker.
VALIDATED_REFRESH_SQL = f"""
WITH d AS (SELECT "Ticker" AS ticker, "Date", bool_or(valid) AS kept, arg_max(valid, (fetched_at, fetch_id)) AS last_valid
           FROM ({_JUDGED_SQL}) GROUP BY ALL),
g AS (SELECT ticker, count(*) AS gold_rows, arg_max_null(cum_ret, date) AS cum_ret
      FROM ({gold_sql(silver_sql(_VALID_BARS_SQL))}) GROUP BY ticker)
SELECT ticker, count(*) FILTER (WHERE kept) AS silver_rows, coalesce(any_value(gold_rows), 0) AS gold_rows,
       count(*) FILTER (WHERE kept AND NOT last_valid) AS n_replaced, count(*) FILTER (WHERE NOT kept) AS n_lost,
       any_value(cum_ret) AS cum_ret
FROM d LEFT JOIN g USING (ticker) GROUP BY ticker
"""
