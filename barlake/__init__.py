"""barlake: daily market-bar analytics on Spark.

Raw vendor responses and landed fetches become a current Bronze table of
open/high/low/close/volume bars, a typed Silver table and an enriched Gold
table with per-ticker return, trend and risk indicators.  Reports (series,
KPI snapshots, leaderboards, request answering) are DataFrame operators over
Gold.  Every operator is a lazy DataFrame transformation; only the storage and
refresh plans run actions.
"""

__version__ = "0.1.0"
