"""Named jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``bar_landing``, ``vendor_responses``, ``listings``,
``chart_requests``) and returns a lazy DataFrame.  Jobs that store layers or run
streams write under a fresh folder inside the session's checkpoint directory.

The Bronze/Silver/Gold chain behind most jobs is: landed fetches, merged to one
current bar per ticker and day (latest fetch wins), typed into Silver (bars
without a close dropped), enriched into Gold (indicators, warm-up rows dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.functions import calendar_date
from barlake.operators import (adjusted, coverage, foresight, indicators, merge, profiling, ranking, reconciliation,
                               reports, signals, similarity, sketches, traffic, validation)
from barlake.operators.clean import build_silver, silver_types as _silver_types
from barlake.plans import as_of, refresh, store as kept, validated, versions
from barlake.schemas import CURRENT_BARS_COLUMNS, GOLD_COLUMNS
from barlake.session import scratch_dir
from barlake.sources import payloads, tables, vendor_frames

#: Report defaults: the watched ticker and the dashboard's default range.
DEFAULT_TICKER = "XQTM"
DEFAULT_START = "2025-09-01"
DEFAULT_END = "2025-11-28"
#: Default moment (UTC) of the point-in-time views.
DEFAULT_CUTOFF = "2025-12-01 00:00:00"


# -- the shared chain ------------------------------------------------------------------

def current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.merge_versions(tables.landing(spark, tables_dir))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_silver(current_bars(spark, tables_dir))


def silver_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Silver row with all indicators (first bars included)."""
    return indicators.with_indicators(silver(spark, tables_dir))


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.build_gold(silver(spark, tables_dir))


# -- landing and Bronze ----------------------------------------------------------------

def bar_merge(spark, tables_dir, store=None):
    """Landed bars upserted into the store's table of current bars: one row per ticker and
    day, from the latest fetch."""
    from barlake.streaming.bars import BarStore, apply_landed_batch, current_bars_table
    bars = BarStore(store or scratch_dir(spark, "bars"))
    apply_landed_batch(tables.landing(spark, tables_dir), bars, gold=False)
    return current_bars_table(spark, bars).select(*CURRENT_BARS_COLUMNS)


def bars_as_of(spark, tables_dir, cutoff=DEFAULT_CUTOFF):
    """Current Bronze bars as they stood at ``cutoff`` (UTC)."""
    return merge.bars_as_of(tables.landing(spark, tables_dir), cutoff)


def bar_restatements(spark, tables_dir):
    """Ticker days delivered with different values by different fetches."""
    return merge.restatements(tables.landing(spark, tables_dir))


def landing_duplicates(spark, tables_dir):
    """Rows landed more than once within the same fetch, with their copies."""
    return merge.landing_duplicates(tables.landing(spark, tables_dir))


def landing_profile(spark, tables_dir):
    """Per-ticker health of the landed data."""
    return merge.landing_profile(tables.landing(spark, tables_dir))


def fetch_freshness(spark, tables_dir):
    """Per fetch and ticker: its latest bar day and how many days behind the fetch it is."""
    return merge.fetch_freshness(tables.landing(spark, tables_dir))


def listing_mismatches(spark, tables_dir, tolerance_days=5):
    """Listings whose first or last trading day disagrees with the landed bars."""
    return merge.listing_mismatches(tables.listings(spark, tables_dir),
                                    tables.landing(spark, tables_dir), tolerance_days)


def approx_distinct_tickers(spark, tables_dir):
    """Estimated number of distinct landed tickers (HyperLogLog, 1% standard error)."""
    return merge.approx_ticker_count(tables.landing(spark, tables_dir))


def ticker_universe(spark, tables_dir):
    """Current Bronze bars of the configured universe tickers."""
    return merge.restrict_to_universe(current_bars(spark, tables_dir),
                                      tables.listings(spark, tables_dir))


def universe_gaps(spark, tables_dir):
    """Configured tickers never landed."""
    return merge.universe_gaps(tables.listings(spark, tables_dir), tables.landing(spark, tables_dir))


def bar_validation(spark, tables_dir, store=None):
    """Landed rows breaking data-quality rules, with every reason, as kept in the store's
    quarantine table."""
    store = store or scratch_dir(spark, "quarantine")
    return validation.write_quarantine(tables.landing(spark, tables_dir), f"{store.rstrip('/')}/quarantine")


# -- vendor responses --------------------------------------------------------------------

def ingest_payloads(spark, tables_dir, store=None):
    """Stored Bronze from the latest usable saved response of each universe ticker.

    The store also gets the report on every universe ticker, under ``ingest_report``.
    """
    store = store or scratch_dir(spark, "ingest")
    _, report = refresh.ingest_to_bronze(tables.responses(spark, tables_dir), tables.listings(spark, tables_dir), store)
    report.write.mode("overwrite").parquet(f"{store.rstrip('/')}/ingest_report")
    return refresh.stored(spark, store, "bronze")


def ingest_report(spark, tables_dir):
    """Per universe ticker: loaded, failed or missing, with response and bar count."""
    return payloads.ingest_report(tables.responses(spark, tables_dir), tables.listings(spark, tables_dir))


def payload_failures(spark, tables_dir):
    """Saved responses that cannot be loaded, with reason and vendor message."""
    return payloads.payload_failures(tables.responses(spark, tables_dir))


def union_feeds(spark, tables_dir):
    """Landed bars plus the bars of every usable response, duplicates kept."""
    return payloads.union_feeds(tables.landing(spark, tables_dir), tables.responses(spark, tables_dir))


def feed_reconciliation(spark, tables_dir):
    """Days on which the landed bars and those of the saved responses disagree."""
    landed = current_bars(spark, tables_dir).withColumn("Day", calendar_date("Date"))
    saved = payloads.ingest_bars(tables.responses(spark, tables_dir), tables.listings(spark, tables_dir))
    return reconciliation.reconcile_feeds(landed, saved)


# -- Silver --------------------------------------------------------------------------------

def silver_types(spark, tables_dir):
    """Current Bronze bars typed and renamed to Silver columns, no row dropped."""
    from barlake.schemas import SILVER_COLUMNS
    return _silver_types(current_bars(spark, tables_dir)).select(*SILVER_COLUMNS)


def silver_table(spark, tables_dir, store=None):
    """Stored Silver: typed current bars without the bars lacking a close."""
    store = store or scratch_dir(spark, "silver")
    refresh.refresh_from_bars(spark, current_bars(spark, tables_dir), store, gold=False)
    return refresh.stored(spark, store, "silver")


def first_bars(spark, tables_dir, n=10):
    """Each ticker's ``n`` earliest Silver bars."""
    return profiling.first_bars(silver(spark, tables_dir), n)


def last_bars(spark, tables_dir, n=10):
    """Each ticker's ``n`` latest Silver bars."""
    return profiling.last_bars(silver(spark, tables_dir), n)


# -- indicators on every Silver bar -------------------------------------------------------

def daily_return(spark, tables_dir):
    """Previous close and daily return of every Silver bar."""
    return silver_indicators(spark, tables_dir).select("ticker", "date", "close", "prev_close", "ret")


def cumulative_return(spark, tables_dir):
    """Return compounded from each ticker's first bar, for every Silver bar."""
    return silver_indicators(spark, tables_dir).select("ticker", "date", "ret", "cum_ret")


def moving_averages(spark, tables_dir):
    """20- and 50-bar simple moving averages of the close."""
    return silver_indicators(spark, tables_dir).select("ticker", "date", "close", "sma20", "sma50")


def drawdown(spark, tables_dir):
    """Running peak of the cumulative return and the drawdown from it."""
    return silver_indicators(spark, tables_dir).select("ticker", "date", "cum_ret", "cum_max", "drawdown")


def rolling_sharpe(spark, tables_dir):
    """20-bar rolling Sharpe ratio (not annualised, no risk-free rate)."""
    return silver_indicators(spark, tables_dir).select("ticker", "date", "sharpe20")


def rolling_stats(spark, tables_dir):
    """Counts and sample deviations of returns over trailing 20 and 50 bars."""
    return indicators.rolling_stats(silver(spark, tables_dir))


def rolling_volatility(spark, tables_dir):
    """Annualised 20- and 50-bar volatility, only over full windows."""
    return silver_indicators(spark, tables_dir).select("ticker", "date", "vol20", "vol50")


# -- split-adjusted prices and coverage ----------------------------------------------------

def split_adjustment(spark, tables_dir):
    """Every Silver bar adjusted for the share splits found in the prices, with its returns."""
    return adjusted.adjust_splits(silver(spark, tables_dir))


def market_comparison(spark, tables_dir):
    """Return, beta and correlation of every ticker against the mean of all tickers."""
    return adjusted.compare_with_market(split_adjustment(spark, tables_dir))


def crossover_backtest(spark, tables_dir):
    """What holding a ticker only while its 20-bar average is above the 50-bar one returned."""
    return adjusted.backtest_crossover(split_adjustment(spark, tables_dir))


def period_bars(spark, tables_dir):
    """Weekly, monthly and yearly candles of every ticker, with returns."""
    return adjusted.period_candles(split_adjustment(spark, tables_dir))


def exponential_indicators(spark, tables_dir):
    """Exponential averages over 20 and 50 bars and the 14-bar relative strength index of every bar."""
    return signals.exponential_indicators(split_adjustment(spark, tables_dir))


def price_outliers(spark, tables_dir, limit=10.0):
    """Bars whose return lies far outside the ticker's own 20 returns before it."""
    return signals.price_outliers(split_adjustment(spark, tables_dir), limit)


def day_patterns(spark, tables_dir, pattern="D{4,}U{2,}"):
    """Stretches of rising (U), falling (D) and flat (F) days that match a regular expression."""
    return signals.day_patterns(split_adjustment(spark, tables_dir), pattern)


def similar_tickers(spark, tables_dir):
    """The ten tickers whose daily returns move most closely with each ticker's."""
    return similarity.similar_tickers(split_adjustment(spark, tables_dir))


def return_quantiles(spark, tables_dir, store=None, first=None, last=None):
    """Quantiles of each ticker's returns per year and in all, from stored monthly summaries."""
    path = f"{(store or scratch_dir(spark, 'sketches')).rstrip('/')}/return_sketches"
    sketches.write_return_sketches(split_adjustment(spark, tables_dir), path)
    return sketches.return_quantiles(sketches.read_return_sketches(spark, path, first, last))


def leaderboard_backtest(spark, tables_dir):
    """What holding each month's top five, bottom five or all tickers through the next month returned."""
    bars = silver(spark, tables_dir)
    return foresight.backtest_leaderboard(indicators.build_gold(bars), adjusted.adjust_splits(bars))


def volatility_forecast(spark, tables_dir, test_start="2025-11-01"):
    """Each ticker's forecast volatility over the next 20 bars, measured against assuming no change."""
    return foresight.forecast_volatility(split_adjustment(spark, tables_dir), test_start)


def history_gaps(spark, tables_dir):
    """Runs of trading days missing inside each ticker's history."""
    return coverage.history_gaps(_silver_types(current_bars(spark, tables_dir)))


def fetch_plan(spark, tables_dir):
    """The next vendor calls for the configured tickers, within the vendor's call limits."""
    return coverage.fetch_plan(tables.listings(spark, tables_dir), silver(spark, tables_dir))


# -- Gold -----------------------------------------------------------------------------------

def gold_table(spark, tables_dir, store=None):
    """Stored Gold: Silver plus ten indicators, warm-up rows dropped."""
    store = store or scratch_dir(spark, "gold")
    refresh.refresh_from_bars(spark, current_bars(spark, tables_dir), store)
    return refresh.stored(spark, store, "gold")


def max_drawdown(spark, tables_dir):
    """Worst drawdown of each ticker, the day it occurred and the peak before it."""
    return indicators.max_drawdown(gold(spark, tables_dir))


def drawdown_episodes(spark, tables_dir):
    """Every drawdown episode of every ticker: peak, trough, depth and recovery."""
    return indicators.drawdown_episodes(gold(spark, tables_dir))


def ticker_risk_summary(spark, tables_dir):
    """One risk summary row per Gold ticker."""
    return indicators.risk_summary(gold(spark, tables_dir))


def layer_reconciliation(spark, tables_dir):
    """Per ticker, Silver rows against Gold rows (dropped = 1 + zero closes)."""
    return indicators.reconcile_layers(silver_indicators(spark, tables_dir))


def layer_counts(spark, tables_dir):
    """Row and ticker counts of the landed, Bronze, Silver and Gold layers.

    Silver and Gold are counted in one aggregate over the indicator frame (a Silver row
    is in Gold when it has a return and both averages), so the chain runs once.
    """
    landed = tables.landing(spark, tables_dir)
    bronze = merge.merge_versions(landed)
    return profiling.layer_counts([("landing", landed, "Ticker"), ("bronze", bronze, "Ticker")]) \
        .unionByName(profiling.silver_gold_counts(indicators.with_indicators(build_silver(bronze))))


def distinct_tickers(spark, tables_dir):
    """Tickers with Gold rows."""
    return profiling.distinct_tickers(gold(spark, tables_dir))


def date_bounds(spark, tables_dir):
    """Earliest and latest Gold date."""
    return profiling.date_bounds(gold(spark, tables_dir))


def layer_profile(spark, tables_dir):
    """Per ticker and numeric Gold column: type, rows, NULLs, NaNs, min and max."""
    return profiling.column_profile(gold(spark, tables_dir))


def layer_preview(spark, tables_dir, n=10):
    """The first ``n`` Gold rows in (ticker, date) order."""
    return profiling.preview(gold(spark, tables_dir), n)


def latest_dates(spark, tables_dir):
    """Latest Gold date of each ticker."""
    return ranking.latest_dates(gold(spark, tables_dir))


def latest_rows(spark, tables_dir):
    """Each ticker's most recent Gold row."""
    return ranking.latest_rows(gold(spark, tables_dir))


def fresh_tickers(spark, tables_dir):
    """Tickers with a Gold row on the table's latest date."""
    return ranking.fresh_tickers(gold(spark, tables_dir))


def stale_tickers(spark, tables_dir):
    """Tickers whose history ends before the latest date, and by how many days."""
    return ranking.stale_tickers(gold(spark, tables_dir))


def performance_ranking(spark, tables_dir):
    """Fresh tickers ranked by cumulative return, best first."""
    return ranking.performance_ranking(gold(spark, tables_dir))


def leaderboard(spark, tables_dir):
    """Top five and bottom five fresh tickers."""
    return ranking.leaderboard(gold(spark, tables_dir))


def daily_leaderboard(spark, tables_dir):
    """The leaderboard for every date of the history."""
    return ranking.daily_leaderboard(gold(spark, tables_dir))


def universe_leaderboard(spark, tables_dir):
    """The leaderboard among the configured universe tickers."""
    g = merge.restrict_to_universe(gold(spark, tables_dir), tables.listings(spark, tables_dir),
                                   ticker_col="ticker")
    return ranking.leaderboard(g)


# -- point in time ----------------------------------------------------------------------------

def gold_as_of(spark, tables_dir, cutoff=DEFAULT_CUTOFF):
    """Gold as it would have stood at ``cutoff``."""
    return as_of.gold_as_of(tables.landing(spark, tables_dir), cutoff)


def gold_changes_since(spark, tables_dir, cutoff=DEFAULT_CUTOFF):
    """Gold rows new, revised or removed since ``cutoff``."""
    landed = as_of.fetched_since(tables.landing(spark, tables_dir), cutoff)
    now = indicators.build_gold(build_silver(merge.merge_versions(landed)))
    return as_of.gold_changes(now, as_of.gold_as_of(landed, cutoff))


def leaderboard_as_of(spark, tables_dir, cutoff=DEFAULT_CUTOFF):
    """The leaderboard as shown at ``cutoff``."""
    return as_of.leaderboard_as_of(tables.landing(spark, tables_dir), cutoff)


# -- reports -------------------------------------------------------------------------------

def ticker_history(spark, tables_dir, ticker=DEFAULT_TICKER):
    """Whole Gold history of one ticker, in date order."""
    return reports.history(gold(spark, tables_dir), ticker)


def date_range_slice(spark, tables_dir, ticker=DEFAULT_TICKER, start=DEFAULT_START, end=DEFAULT_END):
    """Gold rows of one ticker in an inclusive range."""
    return reports.date_range_slice(gold(spark, tables_dir), ticker, start, end)


def price_series(spark, tables_dir, ticker=DEFAULT_TICKER, start=DEFAULT_START, end=DEFAULT_END):
    """Candles and moving averages of one ticker and range."""
    return reports.price_series(gold(spark, tables_dir), ticker, start, end)


def return_series(spark, tables_dir, ticker=DEFAULT_TICKER, start=DEFAULT_START, end=DEFAULT_END):
    """Daily and cumulative returns of one ticker and range."""
    return reports.return_series(gold(spark, tables_dir), ticker, start, end)


def volatility_series(spark, tables_dir, ticker=DEFAULT_TICKER, start=DEFAULT_START, end=DEFAULT_END):
    """Annualised volatilities of one ticker and range."""
    return reports.volatility_series(gold(spark, tables_dir), ticker, start, end)


def kpi_snapshot(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, ticker=None):
    """Each ticker's close, cumulative return and volatility on its last bar in range."""
    return reports.kpi_snapshot(gold(spark, tables_dir), start, end, ticker)


def kpi_labels(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, ticker=None):
    """KPI snapshot with display labels."""
    return reports.kpi_labels(gold(spark, tables_dir), start, end, ticker)


def ticker_report(spark, tables_dir, ticker=DEFAULT_TICKER, start=DEFAULT_START, end=DEFAULT_END):
    """One ticker's dashboard report: series rows with the KPI cards."""
    return reports.ticker_report(gold(spark, tables_dir), ticker, start, end)


def request_kpis(spark, tables_dir):
    """Every logged request answered with its KPI snapshot or the reason it has none."""
    return reports.request_kpis(tables.requests(spark, tables_dir), gold(spark, tables_dir))


def request_series(spark, tables_dir):
    """Chart rows of every answerable logged request."""
    return reports.request_series(tables.requests(spark, tables_dir), gold(spark, tables_dir),
                                  dated=build_silver(tables.landing(spark, tables_dir)))


def request_load(spark, tables_dir):
    """Logged requests per ticker and day, by answer status."""
    return reports.request_load(tables.requests(spark, tables_dir), gold(spark, tables_dir))


def request_subtotals(spark, tables_dir):
    """Requests and sessions by exchange, ticker and day, with all subtotals and the grand total."""
    return traffic.request_subtotals(tables.requests(spark, tables_dir), tables.listings(spark, tables_dir))


def returning_sessions(spark, tables_dir, store=None):
    """Sessions per ticker and week, and those that came back from the week before, from stored summaries."""
    path = f"{(store or scratch_dir(spark, 'sketches')).rstrip('/')}/session_sketches"
    sketches.write_session_sketches(tables.requests(spark, tables_dir), path)
    return sketches.returning_sessions(spark.read.parquet(path))


def request_kpi_labels(spark, tables_dir):
    """KPI card labels of every logged request that has data."""
    return reports.request_kpi_labels(tables.requests(spark, tables_dir), gold(spark, tables_dir))


# -- storage -------------------------------------------------------------------------------

def full_refresh(spark, tables_dir):
    """Bronze from saved responses, then Silver, then Gold into a new store; status per layer."""
    store = scratch_dir(spark, "store")
    return refresh.full_refresh(spark, tables.responses(spark, tables_dir),
                                tables.listings(spark, tables_dir), store)


def refresh_from_files(spark, tables_dir, responses_dir, store=None):
    """As ``full_refresh``, from a folder of one ``<ticker>.json`` response for each symbol."""
    return refresh.full_refresh(spark, vendor_frames.read_response_files(spark, responses_dir),
                                tables.listings(spark, tables_dir), store or scratch_dir(spark, "store"))


def validated_refresh(spark, tables_dir, store=None):
    """Silver and Gold from valid bars only, bad rows in quarantine; what each ticker kept and lost."""
    return validated.validated_refresh(tables.landing(spark, tables_dir), store or scratch_dir(spark, "validated"))


def layer_roundtrip(spark, tables_dir):
    """Silver written partitioned by ticker to a new folder and read back."""
    return refresh.layer_roundtrip(spark, silver(spark, tables_dir), scratch_dir(spark, "silver"))


def layer_guards(spark, tables_dir):
    """The missing-input and empty-write guards exercised on Silver, step by step."""
    return refresh.layer_guards(spark, silver(spark, tables_dir), scratch_dir(spark, "guards"))


# -- streams and incremental refresh ---------------------------------------------------------

def _run_landing_stream(spark, tables_dir, gold):
    from barlake.streaming.bars import BarStore, start_landing_stream
    root = scratch_dir(spark, "landing-stream")
    store = BarStore(f"{root}/store")
    query = start_landing_stream(spark, tables.arrivals_pattern(tables_dir, "bar_landing"), store,
                                 f"{root}/checkpoint", gold=gold)
    query.awaitTermination()
    return store


def stream_bar_merge(spark, tables_dir):
    """Current Bronze bars maintained by a stream over the landed fetches."""
    from barlake.streaming.bars import current_bars_table
    store = _run_landing_stream(spark, tables_dir, gold=False)
    return current_bars_table(spark, store).select(*CURRENT_BARS_COLUMNS)


def stream_gold_refresh(spark, tables_dir):
    """Gold maintained by a stream over the landed fetches."""
    from barlake.streaming.bars import gold_table as stored_gold
    store = _run_landing_stream(spark, tables_dir, gold=True)
    return stored_gold(spark, store).select(*GOLD_COLUMNS)


def stream_latest_kpis(spark, tables_dir):
    """Latest close, cumulative return and volatility per ticker, maintained by a stream."""
    from barlake.streaming.bars import latest_kpis_table
    store = _run_landing_stream(spark, tables_dir, gold=True)
    return latest_kpis_table(spark, store)


def request_sessions(spark, tables_dir):
    """Visits: the requests of each session up to a pause of more than 30 minutes, grouped by a stream."""
    from barlake.streaming.requests import FeedStore, start_visit_stream, visits_table
    store, source = FeedStore(scratch_dir(spark, "visits")), tables.arrivals_pattern(tables_dir, "chart_requests")
    _run_feed(spark, tables_dir, store, lambda: start_visit_stream(spark, source, store))
    return visits_table(spark, store)


def stream_request_freshness(spark, tables_dir):
    """Each request with its ticker's fetches of the 24 hours before, matched by a stream."""
    from barlake.streaming.requests import FeedStore, freshness_table, start_freshness_stream
    store = FeedStore(scratch_dir(spark, "freshness"))
    asked, landed = (tables.arrivals_pattern(tables_dir, name) for name in ("chart_requests", "bar_landing"))
    _run_feed(spark, tables_dir, store, lambda: start_freshness_stream(spark, asked, landed, store))
    return freshness_table(spark, store).select("request_id", "requested_at", "ticker", "n_fetches", "last_fetched_at", "age_seconds")


def _run_feed(spark, tables_dir, store, start):
    """Run a stream over all requests that have landed, then once more to finish the last ones."""
    from barlake.streaming.requests import end_feed
    start().awaitTermination()
    last = tables.requests(spark, tables_dir).agg({"requested_at": "max"}).first()[0]
    if last is not None:
        end_feed(spark, store, last)
        start().awaitTermination()


def stream_ingest_payloads(spark, tables_dir):
    """Bronze maintained by a stream over the saved vendor responses."""
    from barlake.streaming.payloads import PayloadStore, bronze_table, start_response_stream
    root = scratch_dir(spark, "response-stream")
    store = PayloadStore(f"{root}/store")
    query = start_response_stream(spark, tables.arrivals_pattern(tables_dir, "vendor_responses"),
                                  tables.listings(spark, tables_dir), store, f"{root}/checkpoint")
    query.awaitTermination()
    return bronze_table(spark, store)


def incremental_gold_refresh(spark, tables_dir):
    """Stored Gold kept current by applying landed fetches month by month."""
    from barlake.plans.incremental import incremental_gold_refresh as refresh_by_period
    from barlake.streaming.bars import BarStore
    store = BarStore(scratch_dir(spark, "incremental"))
    return refresh_by_period(spark, tables.landing(spark, tables_dir), store).select(*GOLD_COLUMNS)


def quarantine_counts(spark, tables_dir, store=None):
    """Rows per data-quality rule in the quarantine table."""
    return validation.rule_counts(bar_validation(spark, tables_dir, store))


# -- the kept store ----------------------------------------------------------------------------

def store_refresh(spark, tables_dir, store):
    """Bronze, Silver and Gold of a kept store brought up to date with the landed fetches."""
    return kept.refresh_store(spark, tables.landing(spark, tables_dir), kept.LayerStore(store))


def _refreshed(spark, tables_dir, store):
    layers = kept.LayerStore(store or scratch_dir(spark, "store"))
    kept.refresh_store(spark, tables.landing(spark, tables_dir), layers)
    return layers


def publish_reports(spark, tables_dir, store=None):
    """Chart series, leaderboard and index of all tickers published from stored Gold."""
    return kept.publish_reports(spark, _refreshed(spark, tables_dir, store))


def inspect_store(spark, tables_dir, store=None, ticker=DEFAULT_TICKER):
    """Every column of the stored layers: type, rows, missing values and range."""
    return kept.inspect_store(spark, _refreshed(spark, tables_dir, store), ticker)


# -- versions of Gold --------------------------------------------------------------------------

def versioned_refresh(spark, tables_dir, store):
    """Gold kept in ``store`` as a new version; the history of all versions."""
    kept_versions = versions.GoldVersions(spark, store)
    kept_versions.refresh(gold(spark, tables_dir))
    return kept_versions.history()


def restore_version(spark, tables_dir, store, version):
    """An earlier version of the Gold in ``store`` made current again; the history of all versions."""
    kept_versions = versions.GoldVersions(spark, store)
    kept_versions.restore(int(version))
    return kept_versions.history()
