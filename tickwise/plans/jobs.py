"""Jobs over a folder of Parquet tables: each takes (spark, base_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the staged
tables, derive bars and statistics with the operators, and return lazy
DataFrames, so a caller's further filters and projections reach the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import bars as B
from tickwise.operators import crosses as C
from tickwise.operators import indicators as I
from tickwise.operators import reports as R
from tickwise.operators import study as S
from tickwise.schemas import BAR_COLUMNS
from tickwise.sources.tables import Tables

# The benchmark ticker the downloader polls constantly; the per-symbol views
# show it unless asked for another symbol.
DEFAULT_SYMBOL = "QMKT"
# Per-symbol views and exports start here; earlier bars only warm up windows.
DEFAULT_SINCE = 2010


def bars_of(t: Tables) -> DataFrame:
    return B.current_bars(t.feed_bars, t.load_manifest)


def analytics_of(t: Tables) -> DataFrame:
    return I.price_analytics(bars_of(t))


def crosses_of(t: Tables) -> DataFrame:
    return C.cross_events(I.price_analytics(bars_of(t), columns=C.CROSS_COLUMNS))


def study_of(t: Tables) -> DataFrame:
    return S.event_study(t.stored_events, analytics_of(t))


def analytics_of_symbol(t: Tables, symbol: str | None) -> DataFrame:
    """One symbol's statistics, from its own downloads only."""
    rows = B.downloads_of(t.feed_bars, t.load_manifest, symbol)
    return I.price_analytics(R.for_symbol(B.current_bars(rows, t.load_manifest), symbol))


def current_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert all staged downloads into a bar table and return the table."""
    t = Tables(spark, base_dir)
    store = _fresh_store(spark, "bars")
    store.upsert_bars(B.resolve_symbols(t.feed_bars, t.load_manifest))
    return store.bars()


def price_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.price_offsets(bars_of(Tables(spark, base_dir)))


def price_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics_of(Tables(spark, base_dir))


def exact_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.exact_moving_average(bars_of(Tables(spark, base_dir)), days=200)


def trailing_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.trailing_volatility(analytics_of(Tables(spark, base_dir)))


def cross_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return crosses_of(Tables(spark, base_dir))


def cross_events_carried(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cross_events_carried(analytics_of(Tables(spark, base_dir)))


def cross_forward_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators.market import cross_forward_returns as cfr
    return cfr(analytics_of(Tables(spark, base_dir)))


def event_study(spark: SparkSession, base_dir: str) -> DataFrame:
    return study_of(Tables(spark, base_dir))


def symbol_events(spark: SparkSession, base_dir: str, symbol: str | None = DEFAULT_SYMBOL,
                  since: int | None = DEFAULT_SINCE) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.symbol_events(S.event_study(t.stored_events, analytics_of_symbol(t, symbol)), symbol, since)


def symbol_history(spark: SparkSession, base_dir: str, symbol: str | None = DEFAULT_SYMBOL,
                   since: int | None = DEFAULT_SINCE) -> DataFrame:
    return R.symbol_history(analytics_of_symbol(Tables(spark, base_dir), symbol), symbol, since)


def events_newest_first(spark: SparkSession, base_dir: str,
                        symbol: str | None = DEFAULT_SYMBOL) -> DataFrame:
    return R.events_newest_first(C.cross_events(analytics_of_symbol(Tables(spark, base_dir), symbol)), symbol)


def forward_net_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return S.forward_net_returns(t.stored_events, bars_of(t))


def forward_net_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return S.forward_net_extremes(t.stored_events, bars_of(t))


def event_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return S.event_positions(t.stored_events, bars_of(t))


def mark_events(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.mark_events(bars_of(t), t.stored_events)


def chart_series(spark: SparkSession, base_dir: str, symbol: str | None = DEFAULT_SYMBOL,
                 since: int | None = DEFAULT_SINCE) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.chart_series(analytics_of_symbol(t, symbol), t.stored_events, symbol, since)


def event_report(spark: SparkSession, base_dir: str, symbol: str | None = DEFAULT_SYMBOL,
                 since: int | None = DEFAULT_SINCE) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.event_report(S.event_study(t.stored_events, analytics_of_symbol(t, symbol)), symbol, since)


def event_summary(spark: SparkSession, base_dir: str, since: int | None = DEFAULT_SINCE) -> DataFrame:
    return R.event_summary(study_of(Tables(spark, base_dir)), since)


def event_count(spark: SparkSession, base_dir: str, since: int | None = DEFAULT_SINCE) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.event_count(study_of(t), t.tracked_symbols, since)


def avg_recovery_days(spark: SparkSession, base_dir: str, since: int | None = DEFAULT_SINCE) -> DataFrame:
    return R.avg_recovery_days(crosses_of(Tables(spark, base_dir)), since)


def next_event_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.next_event_gaps(crosses_of(Tables(spark, base_dir)))


def series_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.series_arrays(bars_of(Tables(spark, base_dir)))


def restated_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return B.restated_bars(t.feed_bars, t.load_manifest)


def validate_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staged rows that break a rule to a quarantine table and return it."""
    from tickwise.session import work_dir
    t = Tables(spark, base_dir)
    rejected = B.validate_bars(t.feed_bars, t.load_manifest)
    path = work_dir(spark, "quarantine")
    rejected.write.mode("append").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


# Repaired bars and what builds on them.

def repaired_of(t: Tables) -> DataFrame:
    """The repaired bars, written once for jobs that read them several times."""
    from tickwise.operators.repairs import repaired_bars as repair
    from tickwise.session import work_dir
    repaired = repair(t.feed_bars, t.load_manifest)
    path = work_dir(t.spark, "repaired-bars")
    repaired.write.parquet(path)
    return t.spark.read.schema(repaired.schema).parquet(path)


def repaired_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import repairs
    t = Tables(spark, base_dir)
    return repairs.repaired_bars(t.feed_bars, t.load_manifest)


def bar_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import repairs
    t = Tables(spark, base_dir)
    return repairs.bar_versions(t.feed_bars, t.load_manifest)


def split_adjusted_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import periods
    return periods.split_adjusted_volume(bars_of(Tables(spark, base_dir)))


def period_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import periods
    return periods.period_bars(repaired_bars(spark, base_dir))


def symbol_risk_report(spark: SparkSession, base_dir: str, market: str = DEFAULT_SYMBOL) -> DataFrame:
    from tickwise.operators import risk
    return risk.symbol_risk_report(repaired_of(Tables(spark, base_dir)), market)


def cross_excess_returns(spark: SparkSession, base_dir: str, market: str = DEFAULT_SYMBOL) -> DataFrame:
    from tickwise.operators import risk
    return risk.cross_excess_returns(repaired_of(Tables(spark, base_dir)), market)


def trend_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import risk
    return risk.trend_portfolio(repaired_bars(spark, base_dir))


def confirmed_crosses(spark: SparkSession, base_dir: str, rows: int = 5) -> DataFrame:
    return C.confirmed_crosses(analytics_of(Tables(spark, base_dir)), rows)


# Market-wide views.

def market_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import market as M
    return M.market_breadth(analytics_of(Tables(spark, base_dir)))


def daily_cross_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import market as M
    return M.daily_cross_counts(crosses_of(Tables(spark, base_dir)))


def event_outcomes_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import market as M
    return M.event_outcomes_by_type(M.cross_forward_returns(analytics_of(Tables(spark, base_dir))))


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import market as M
    return M.approx_return_quantiles(M.cross_forward_returns(analytics_of(Tables(spark, base_dir))))


def approx_distinct_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import market as M
    return M.approx_distinct_symbols(Tables(spark, base_dir).feed_bars)


def crossover_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import market as M
    t = Tables(spark, base_dir)
    bars = bars_of(t)
    return M.crossover_backtest(C.cross_events(I.price_analytics(bars)), bars)


def ma_pair_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import market as M
    return M.ma_pair_sweep(bars_of(Tables(spark, base_dir)))


# Operational checks.

def audit_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    t = Tables(spark, base_dir)
    return A.audit_loads(t.feed_bars, t.load_manifest)


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    t = Tables(spark, base_dir)
    return A.run_report(t.refresh_runs, t.load_manifest, t.feed_bars)


def retry_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    t = Tables(spark, base_dir)
    return A.retry_queue(t.tracked_symbols, t.load_manifest)


def stale_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    t = Tables(spark, base_dir)
    return A.stale_symbols(t.tracked_symbols, bars_of(t))


def watchlist_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    t = Tables(spark, base_dir)
    return A.watchlist_drift(t.tracked_symbols, bars_of(t))


def forming_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    return A.forming_bars(bars_of(Tables(spark, base_dir)))


def stored_events_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    return A.stored_events_audit(Tables(spark, base_dir).stored_events)


def bar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    return A.bar_gaps(bars_of(Tables(spark, base_dir)))


def symbol_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    return A.symbol_coverage(bars_of(Tables(spark, base_dir)))


def latest_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    return A.latest_quotes(bars_of(Tables(spark, base_dir)))


def corporate_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    return A.corporate_actions(bars_of(Tables(spark, base_dir)))


def adjusted_close_check(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    return A.adjusted_close_check(bars_of(Tables(spark, base_dir)))


def late_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import audits as A
    return A.late_landings(Tables(spark, base_dir).load_manifest)


# Sources and sinks.

def payload_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.sources import payloads as P
    return P.classify_payloads(Tables(spark, base_dir).feed_payloads)


def ingest_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode landed payloads, quarantine unusable ones, append the rows to a staged table."""
    from tickwise.session import work_dir
    from tickwise.sources import payloads as P
    from tickwise.schemas import CURRENT_BARS
    payloads = Tables(spark, base_dir).feed_payloads
    root = work_dir(spark, "ingest")
    P.quarantined_payloads(payloads).write.mode("append").parquet(f"{root}/quarantine")
    P.decode_payloads(payloads).write.mode("append").parquet(f"{root}/staged")
    return spark.read.schema(CURRENT_BARS).parquet(f"{root}/staged")


def stage_bars_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each symbol's bars as a CSV folder and return the files read back."""
    from tickwise.session import work_dir
    from tickwise.sources import csv_stage
    path = work_dir(spark, "staged-csv")
    csv_stage.write_bars_csv(bars_of(Tables(spark, base_dir)), path)
    return csv_stage.read_bars_csv(spark, path)


def export_events_json(spark: SparkSession, base_dir: str, since: int | None = DEFAULT_SINCE) -> DataFrame:
    """Write the event study from a year on as JSON lines and return the files read back."""
    from tickwise.session import work_dir
    from tickwise.sources import json_export
    study = R.since_year(study_of(Tables(spark, base_dir)), since)
    path = work_dir(spark, "events-json")
    json_export.write_json_records(study, path)
    return json_export.read_json_records(spark, path, study.schema)


def export_history_json(spark: SparkSession, base_dir: str, since: int | None = DEFAULT_SINCE) -> DataFrame:
    """Write every symbol's eight-column history from a year on as JSON lines, read back."""
    from tickwise.session import work_dir
    from tickwise.sources import json_export
    history = R.history_columns(analytics_of(Tables(spark, base_dir)), since)
    path = work_dir(spark, "history-json")
    json_export.write_json_records(history, path)
    return json_export.read_json_records(spark, path, history.schema)


# Stored tables.

def _fresh_store(spark: SparkSession, purpose: str):
    from tickwise.plans.store import Store
    from tickwise.session import work_dir
    return Store(spark, work_dir(spark, purpose))


def replace_symbol_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace each symbol's stored history with its latest complete full download."""
    t = Tables(spark, base_dir)
    store = _fresh_store(spark, "replace")
    store.replace_symbols(B.replace_symbol_history(t.feed_bars, t.load_manifest))
    return store.bars().select(*BAR_COLUMNS, "load_id")


def delete_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the bars into a table, delete symbols taken off the watchlist, return what is left."""
    from pyspark.sql import functions as F
    t = Tables(spark, base_dir)
    store = _fresh_store(spark, "delete")
    store.upsert_bars(bars_of(t))
    store.delete_symbols(t.tracked_symbols.where(F.col("removed_at").isNotNull()))
    return B.stored_bars(store.bars())


def rebuild_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh of the stored analytics table from the current bars."""
    store = _fresh_store(spark, "rebuild")
    store.rebuild_analytics_of(bars_of(Tables(spark, base_dir)))
    return store.analytics()


def undo_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all bars and their analytics, take the latest run back out, return the bars that changed."""
    from tickwise.plans.undo import latest_run_downloads, undo_downloads
    t = Tables(spark, base_dir)
    store = _fresh_store(spark, "undo")
    store.upsert_bars(B.resolve_symbols(t.feed_bars, t.load_manifest))
    store.rebuild_analytics_of(store.bars())
    downloads = latest_run_downloads(t.refresh_runs, t.load_manifest, t.feed_bars)
    return undo_downloads(store, t.feed_bars, t.load_manifest, downloads)


def append_new_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append today's crosses whose key is not stored yet; returns the appended rows."""
    t = Tables(spark, base_dir)
    store = _fresh_store(spark, "events")
    store.seed_events(t.stored_events)
    return store.append_new_events(crosses_of(t))


def refresh_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled refresh over all staged downloads and payloads; returns stored events."""
    from pyspark.sql import functions as F
    from tickwise.plans.refresh import refresh
    t = Tables(spark, base_dir)
    store = _fresh_store(spark, "refresh")
    store.seed_events(t.stored_events)
    run_id = t.refresh_runs.agg(F.max("run_id")).first()[0] or 0
    events = refresh(store, run_id, t.feed_bars, t.load_manifest, t.feed_payloads)
    return events.select("date", "symbol", "event")


def stored_vs_live_events(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.stored_vs_live_events(t.stored_events, crosses_of(t))


# Learned views.

def cross_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import models
    return models.cross_outcome_model(analytics_of(Tables(spark, base_dir)))


def volatility_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import models
    return models.volatility_forecast(analytics_of(Tables(spark, base_dir)))


def regime_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickwise.operators import models
    return models.regime_clusters(bars_of(Tables(spark, base_dir)))
