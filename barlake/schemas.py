"""Explicit schemas of the input tables and of the three layers."""

from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampType()
_L = T.LongType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Landed fetches: every bar of every fetch with its lineage.
LANDING = _struct(("Date", _TS), ("Open", _D), ("High", _D), ("Low", _D), ("Close", _D),
                  ("Volume", _D), ("Ticker", _S), ("fetch_id", _L), ("fetched_at", _TS))

#: Saved responses of the vendor's daily-series endpoint.
RESPONSES = _struct(("response_id", _L), ("ticker", _S), ("requested_at", _TS),
                    ("output_size", _S), ("status_code", T.IntegerType()), ("payload", _S))

#: Ticker reference data.
LISTINGS = _struct(("ticker", _S), ("company", _S), ("exchange", _S), ("currency", _S),
                   ("listed_on", T.DateType()), ("delisted_on", T.DateType()),
                   ("in_universe", T.BooleanType()), ("updated_at", _TS))

#: Dashboard report requests as logged.
REQUESTS = _struct(("request_id", _L), ("session_id", _S), ("requested_at", _TS),
                   ("ticker", _S), ("start_date", _S), ("end_date", _S))

#: Bronze: vendor bars under their delivered names, one row per ticker and day.
BRONZE = _struct(("Date", _TS), ("Open", _D), ("High", _D), ("Low", _D), ("Close", _D),
                 ("Volume", _D), ("Ticker", _S))
BRONZE_COLUMNS = BRONZE.fieldNames()
#: Bronze as stored: ``Day`` is the vendor's trading day, NULL where only the instant is known.
STORED_BRONZE = T.StructType(BRONZE.fields + [T.StructField("Day", T.DateType())])

#: Current Bronze bars with the fetch that delivered each version.
CURRENT_BARS = LANDING
CURRENT_BARS_COLUMNS = LANDING.fieldNames()

#: Silver: typed, lower-case bars.
SILVER = _struct(("date", T.DateType()), ("open", _D), ("high", _D), ("low", _D),
                 ("close", _D), ("volume", _L), ("ticker", _S))
SILVER_COLUMNS = SILVER.fieldNames()

#: The ten indicator columns Gold appends to Silver, in order.
INDICATOR_COLUMNS = ["prev_close", "ret", "cum_ret", "sma20", "sma50", "cum_max",
                     "drawdown", "sharpe20", "vol20", "vol50"]

#: Gold: Silver plus the indicators.
GOLD = T.StructType(SILVER.fields + [T.StructField(c, _D, True) for c in INDICATOR_COLUMNS])
GOLD_COLUMNS = GOLD.fieldNames()

#: Numeric Gold columns, as profiled per ticker.
GOLD_NUMERIC_COLUMNS = [c for c in GOLD_COLUMNS if c not in ("date", "ticker")]

PRICE_COLUMNS = ["Open", "High", "Low", "Close"]
