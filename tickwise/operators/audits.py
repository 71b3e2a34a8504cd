"""Operational checks on the downloader, the watchlist and the bar table.

These reconcile the download log with what landed, find stale or missing
symbols, and summarise each symbol's bar history. All are joins and
aggregations keyed by load, symbol or (symbol, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickwise.functions import ratio, trading_days_between
from tickwise.operators.indicators import later_bars, series
from tickwise.operators.market import utc_date


def audit_loads(feed_bars: DataFrame, load_manifest: DataFrame) -> DataFrame:
    """Per download: rows and distinct dates that landed against what the vendor announced."""
    landed = feed_bars.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_distinct("date").alias("distinct_dates"),
        F.first("symbol", ignorenulls=True).alias("_tagged"),
    )
    logged = load_manifest.select("load_id", "symbol", "status", "rows_reported",
                                  F.lit(True).alias("logged"))
    joined = logged.join(landed, "load_id", "full")
    return joined.select(
        "load_id",
        F.when(F.col("logged"), F.col("symbol")).otherwise(F.col("_tagged")).alias("symbol"),
        "status", "rows_reported",
        F.coalesce("rows_landed", F.lit(0)).cast("bigint").alias("rows_landed"),
        F.coalesce("distinct_dates", F.lit(0)).cast("bigint").alias("distinct_dates"),
        F.coalesce("logged", F.lit(False)).alias("logged"),
    )


def run_report(refresh_runs: DataFrame, load_manifest: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Per refresh run: downloads requested, failed, cut off, rows landed and duration."""
    landed = feed_bars.groupBy("load_id").agg(F.count(F.lit(1)).alias("_rows"))
    requests = load_manifest.select("load_id", "run_id", "status").join(landed, "load_id", "left")
    per_run = requests.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status").isin("error", "rate_limited")).alias("n_failed"),
        F.count_if(F.col("status") == "partial").alias("n_partial"),
        F.sum(F.coalesce("_rows", F.lit(0))).alias("rows_landed"),
    )
    duration = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    joined = refresh_runs.join(per_run, "run_id", "left")
    return joined.select(
        "run_id", "status", "full_refresh",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_requests", "n_failed", "n_partial", "rows_landed")],
        duration.cast("double").alias("duration_s"),
    )


def active_watchlist(tracked_symbols: DataFrame) -> DataFrame:
    return tracked_symbols.where(F.col("removed_at").isNull()).select("symbol")


def retry_queue(tracked_symbols: DataFrame, load_manifest: DataFrame) -> DataFrame:
    """Active watchlist symbols whose latest download attempt failed or was cut off."""
    latest = load_manifest.groupBy("symbol").agg(
        F.max(F.struct("requested_at", "load_id", "status")).alias("_last"))
    joined = active_watchlist(tracked_symbols).join(latest, "symbol", "inner")
    return (joined.where(F.col("_last.status").isin("error", "rate_limited", "partial"))
            .select("symbol", F.col("_last.load_id").alias("last_load_id"),
                    F.col("_last.status").alias("last_status"),
                    F.col("_last.requested_at").alias("last_requested_at")))


def stale_symbols(tracked_symbols: DataFrame, bars: DataFrame, max_days: int = 7) -> DataFrame:
    """Active symbols with no bars, or whose last bar is more than ``max_days`` behind the newest."""
    last = bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
    as_of = bars.agg(F.max("date")).scalar()
    joined = active_watchlist(tracked_symbols).join(last, "symbol", "left")
    behind = F.datediff(as_of, F.col("last_date"))
    return (joined.select("symbol", "last_date", behind.alias("days_behind"))
            .where(F.col("last_date").isNull() | (F.col("days_behind") > max_days)))


def watchlist_drift(tracked_symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Symbols with bars but no active watchlist row, and active symbols with no bars."""
    have = bars.select("symbol").distinct().withColumn("_bars", F.lit(True))
    tracked = active_watchlist(tracked_symbols).distinct().withColumn("_tracked", F.lit(True))
    both = have.join(tracked, "symbol", "full")
    side = (F.when(F.col("_tracked").isNull(), F.lit("untracked"))
            .when(F.col("_bars").isNull(), F.lit("no_bars")))
    return both.select("symbol", side.alias("side")).where(F.col("side").isNotNull())


def forming_bars(bars: DataFrame, session_open: str = "14:30:00",
                 session_close: str = "21:00:00") -> DataFrame:
    """Bars whose winning download was fetched during that day's session (UTC)."""
    def seconds(hms: str) -> int:
        h, m, s = (int(x) for x in hms.split(":"))
        return h * 3600 + m * 60 + s

    micros_in_day = F.pmod(F.unix_micros("fetched_at"), F.lit(86_400_000_000))
    same_day = utc_date("fetched_at") == F.col("date")
    in_session = ((micros_in_day >= seconds(session_open) * 1_000_000)
                  & (micros_in_day < seconds(session_close) * 1_000_000))
    return (bars.where(same_day & in_session)
            .select("symbol", "date", "close", "volume", "fetched_at"))


def stored_events_audit(stored_events: DataFrame) -> DataFrame:
    """Stored keys held more than once, with how many kinds and which was stored first."""
    grouped = stored_events.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event").alias("n_kinds"),
        F.min(F.struct("recorded_at", "event")).alias("_first"),
    )
    return (grouped.where(F.col("n_rows") > 1)
            .select("symbol", "date", "n_rows", "n_kinds", F.col("_first.event").alias("first_event")))


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Consecutive bars of a symbol with trading days missing between them."""
    prev = F.lag("date").over(series())
    pairs = bars.select("symbol", prev.alias("prev_date"), "date").where(F.col("prev_date").isNotNull())
    missing = trading_days_between("prev_date", "date").cast("int")
    return pairs.withColumn("missing_days", missing).where(F.col("missing_days") > 0)


def symbol_coverage(bars: DataFrame, min_rows: int = 201) -> DataFrame:
    """Span and size of each symbol's history; whether the 201-row statistics are defined."""
    return bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(F.col("adj_close").isNull()).alias("n_null_adj_close"),
    ).withColumn("has_sma_200", F.col("n_bars") >= min_rows)


def latest_quotes(bars: DataFrame) -> DataFrame:
    """Each symbol's newest bar with the previous adjusted close and the one-row return.

    Only each symbol's two newest bars matter, and every task leaves out the others
    before the shuffle.
    """
    cols = ("close", "adj_close", "volume", "fetched_at")
    newest_first = Window.partitionBy("symbol").orderBy(*[F.desc(c) for c in ("date", *cols)])
    two = bars.select("symbol", "date", *cols, F.row_number().over(newest_first).alias("_n")).where("_n <= 2")
    with_prev = two.withColumn("prev_adj_close", F.lead("adj_close").over(newest_first))
    return with_prev.where("_n = 1").select(
        "symbol", "date", *cols, "prev_adj_close", ratio("adj_close", "prev_adj_close").alias("day_return"))


def corporate_actions(bars: DataFrame) -> DataFrame:
    """Bars carrying a split (coefficient not 1) or a cash dividend (amount above 0)."""
    split = F.col("split_coefficient").isNotNull() & (F.col("split_coefficient") != 1)
    dividend = F.col("dividend_amount").isNotNull() & (F.col("dividend_amount") > 0)
    return (bars.where(split | dividend)
            .select("symbol", "date", "split_coefficient", "dividend_amount"))


def own_adjusted_close(bars: DataFrame, name: str) -> DataFrame:
    """Add the adjusted close, recomputed from raw closes, dividends and splits, as column ``name``.

    Each bar e has factor (1 - dividend_e / previous close) / split_e; the
    adjusted close of bar t is its close times the product of the factors of
    all later bars. That product is a running ``product`` over the series in
    reverse date order, which Spark evaluates incrementally (one pass per
    symbol) rather than re-aggregating a shrinking frame for every row.
    """
    prev_close = F.lag("close").over(series())
    split = F.coalesce("split_coefficient", F.lit(1.0))
    dividend = F.coalesce("dividend_amount", F.lit(0.0))
    dividend_part = F.when(prev_close.isNull() | (prev_close <= 0), F.lit(1.0)).otherwise(
        1 - dividend / prev_close)
    with_factor = bars.withColumn("_f", ratio(dividend_part, split))
    later = later_bars()
    product_later = F.coalesce(F.product("_f").over(later), F.lit(1.0))
    null_factor_later = F.coalesce(F.max(F.col("_f").isNull().cast("int")).over(later), F.lit(0)) > 0
    return with_factor.withColumn(name, F.when(~null_factor_later, F.col("close") * product_later)).drop("_f")


def adjusted_close_check(bars: DataFrame) -> DataFrame:
    """The vendor's adjusted close beside our own, and their relative difference."""
    used = bars.select("symbol", "date", "close", "adj_close", "split_coefficient", "dividend_amount")
    checked = own_adjusted_close(used, "own_adj_close").select("symbol", "date", "adj_close", "own_adj_close")
    return checked.withColumn("rel_diff", ratio("adj_close", "own_adj_close") - 1)


def late_landings(load_manifest: DataFrame) -> DataFrame:
    """Downloads that landed after a newer download of the same symbol had landed.

    Download D is overtaken by E when E was fetched later but landed earlier.
    Two running extremes single out the downloads that take part in any
    overtaking. Those are numbered by fetch time, and counted as a merge sort
    would: on each level, neighbouring runs of equal length are merged in landing
    order, and a download of the earlier run counts those of the later run that
    come before it. Each pair meets on exactly one level, so a symbol with n such
    downloads costs n log n steps, however closely it is polled.
    """
    rows = (load_manifest
            .where(F.col("fetched_at").isNotNull() & F.col("landed_at").isNotNull()
                   & F.col("symbol").isNotNull())
            .select("load_id", "symbol", "fetched_at", "landed_at",
                    F.unix_micros("fetched_at").alias("_f"), F.unix_micros("landed_at").alias("_l")))
    of_symbol = Window.partitionBy("symbol")
    fetched_before = of_symbol.orderBy("_f").rangeBetween(Window.unboundedPreceding, -1)
    fetched_after = of_symbol.orderBy(-F.col("_f")).rangeBetween(Window.unboundedPreceding, -1)
    involved = (rows.withColumn("_latest", F.max("_l").over(fetched_before))
                .withColumn("_earliest", F.min("_l").over(fetched_after))
                .where((F.col("_latest") > F.col("_l")) | (F.col("_earliest") < F.col("_l"))))
    numbered = (involved.withColumn("_place", F.rank().over(of_symbol.orderBy("_f")) - 1)
                .withColumn("_levels", F.length(F.bin(F.max("_place").over(of_symbol)))))
    levels = numbered.select("load_id", "symbol", "fetched_at", "landed_at", "_l", "_place",
                             F.explode(F.sequence(F.lit(0), F.col("_levels") - 1)).alias("_level"))
    run = F.call_function("shiftright", F.col("_place"), F.col("_level"))
    merged = (levels.withColumn("_later", run.bitwiseAND(1))
              .withColumn("_pair", F.call_function("shiftright", run, F.lit(1))))
    landed_before = (Window.partitionBy("symbol", "_level", "_pair").orderBy("_l")
                     .rangeBetween(Window.unboundedPreceding, -1))
    counted = merged.withColumn("_n", F.when(F.col("_later") == 0, F.sum("_later").over(landed_before)))
    return (counted.groupBy("load_id", "symbol", "fetched_at", "landed_at")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_overtaken"))
            .where(F.col("n_overtaken") > 0))
