"""Per-symbol views served to users, and per-symbol event summaries.

Symbol arguments are compared as literal values (never pasted into SQL text),
exactly and case-sensitively; a null or unknown symbol gives an empty result
with the full schema. Year filters apply after the statistics, so earlier
years still warm up the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickwise.functions import days_between, direction, percent_text, ratio, round_half_up
from tickwise.operators.indicators import series
from tickwise.schemas import DEATH, GOLDEN

HISTORY_COLUMNS = ["date", "adj_close", "symbol", "sma_20", "std_20", "sma_50", "sma_200", "bb_perc_20"]


def for_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Rows of exactly ``symbol``; none for a null symbol."""
    return df.where(F.col("symbol").eqNullSafe(F.lit(symbol)) & F.lit(symbol is not None))


def since_year(df: DataFrame, since: int | None) -> DataFrame:
    """Rows dated in ``since`` or later (all rows when ``since`` is None)."""
    return df if since is None else df.where(F.year("date") >= F.lit(since))


def symbol_events(study: DataFrame, symbol: str | None, since: int | None = 2010) -> DataFrame:
    """The event study rows of one symbol from a start year on."""
    return since_year(for_symbol(study, symbol), since)


def symbol_history(analytics: DataFrame, symbol: str | None, since: int | None = 2010) -> DataFrame:
    """One symbol's eight-column price history from a start year on."""
    return since_year(for_symbol(analytics, symbol), since).select(*HISTORY_COLUMNS)


def history_columns(analytics: DataFrame, since: int | None = 2010) -> DataFrame:
    """Every symbol's eight-column history from a start year on."""
    return since_year(analytics, since).select(*HISTORY_COLUMNS)


def events_newest_first(crosses: DataFrame, symbol: str | None) -> DataFrame:
    """One symbol's crosses, newest first."""
    return for_symbol(crosses, symbol).orderBy(F.col("date").desc())


def first_stored_events(stored_events: DataFrame) -> DataFrame:
    """One event per stored (symbol, date): the earliest recorded, then the smaller text."""
    return (stored_events.where(F.col("symbol").isNotNull())
            .groupBy("symbol", "date")
            .agg(F.min(F.struct("recorded_at", "event")).alias("_first"))
            .select("symbol", "date", F.col("_first.event").alias("event")))


def marker(event_col: str = "event"):
    e = F.col(event_col)
    return F.when(e == GOLDEN, F.lit("green")).when(e == DEATH, F.lit("red"))


def mark_events(bars: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Every bar with the stored event of its day (if any) and a marker colour."""
    marked = bars.select("date", "symbol", "adj_close").join(
        first_stored_events(stored_events), ["symbol", "date"], "left")
    return marked.select("date", "symbol", "adj_close", "event", marker().alias("marker"))


def chart_series(analytics: DataFrame, stored_events: DataFrame, symbol: str | None,
                 since: int | None = 2010) -> DataFrame:
    """The ordered series behind one symbol's chart."""
    rows = since_year(for_symbol(analytics, symbol), since)
    events = for_symbol(first_stored_events(stored_events), symbol)
    joined = rows.join(events, ["symbol", "date"], "left")
    return joined.select(
        "date", "adj_close", "sma_20", "sma_50", "sma_200",
        ratio("std_20", "sma_20").alias("norm_vol_20"),
        "event", marker().alias("marker"),
    ).orderBy("date")


def event_report(study: DataFrame, symbol: str | None, since: int | None = 2010) -> DataFrame:
    """The event table shown to users: percent returns as text, rounded volatilities."""
    rows = symbol_events(study, symbol, since)
    return rows.select(
        "date", "symbol", "event",
        *[percent_text(f"return_lead_{k}").alias(f"pct_lead_{k}") for k in (1, 5, 10, 20)],
        percent_text("return_min_lead_20").alias("pct_min_20"),
        percent_text("return_max_lead_20").alias("pct_max_20"),
        direction("return_lead_20").alias("direction_20"),
        round_half_up("norm_vol_lead_20", 2).alias("vol_20"),
        round_half_up("norm_vol_lead_50", 2).alias("vol_50"),
    ).orderBy("date")


def _death_gaps(events: DataFrame) -> DataFrame:
    """Per event row: calendar days to the next row of the symbol when it is a death cross.

    Rows are ordered by date, death crosses first within a date.
    """
    order = Window.partitionBy("symbol").orderBy(
        "date", F.when(F.col("event") == DEATH, 0).otherwise(1))
    nxt = F.lead("date").over(order)
    return events.withColumn(
        "_gap", F.when(F.col("event") == DEATH, days_between("date", nxt)))


def event_summary(study: DataFrame, since: int | None = 2010) -> DataFrame:
    """Per symbol: events since a year and the mean days from a death cross to the next event."""
    rows = _death_gaps(since_year(study, since).select("date", "symbol", "event"))
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_events"),
        round_half_up(F.avg("_gap"), 2).alias("avg_recovery_days"),
    )


def event_count(study: DataFrame, tracked_symbols: DataFrame, since: int | None = 2010) -> DataFrame:
    """Studied events per watchlist row since a year; 0 where none."""
    counts = since_year(study, since).groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    return (tracked_symbols.select("symbol").join(counts, "symbol", "left")
            .select("symbol", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_events")))


def avg_recovery_days(crosses: DataFrame, since: int | None = 2010) -> DataFrame:
    """Mean calendar days from each death cross to the symbol's next cross."""
    rows = since_year(crosses, since)
    gaps = rows.withColumn("_gap", F.when(F.col("event") == DEATH,
                                          days_between("date", F.lead("date").over(series()))))
    return gaps.groupBy("symbol").agg(
        F.count("_gap").alias("n_pairs"),
        F.avg("_gap").alias("avg_days"),
    )


def next_event_gaps(crosses: DataFrame) -> DataFrame:
    """Each cross with the date of the symbol's next cross and the days until it."""
    nxt = F.lead("date").over(series())
    return crosses.select("date", "symbol", "event", nxt.alias("next_date")).withColumn(
        "days_to_next", days_between("date", "next_date"))


def series_arrays(bars: DataFrame, price: str = "adj_close") -> DataFrame:
    """Each symbol's dates and prices as two aligned, date-ordered arrays.

    One array per symbol is bounded by the number of trading days.
    """
    points = F.sort_array(F.collect_list(F.struct("date", price)))
    return bars.groupBy("symbol").agg(points.alias("_pts")).select(
        "symbol",
        F.transform("_pts", lambda x: x["date"]).alias("dates"),
        F.transform("_pts", lambda x: x[price]).alias("prices"),
    )


def stored_vs_live_events(stored_events: DataFrame, crosses: DataFrame) -> DataFrame:
    """Keys where the first stored event and today's cross disagree (a missing side counts)."""
    stored = first_stored_events(stored_events).withColumnRenamed("event", "stored_event")
    live = crosses.select("symbol", "date", F.col("event").alias("live_event"))
    both = stored.join(live, ["symbol", "date"], "full")
    return (both.where(~F.col("stored_event").eqNullSafe(F.col("live_event")))
            .select("symbol", "date", "stored_event", "live_event"))
