"""What prices did around each event.

Stored events are matched to the live statistics of their bar. Ratios are gross
(1.02 means +2%) in the event study and net (0.02 means +2%) in the per-event
helpers; any ratio with a null operand or zero divisor is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickwise.functions import ratio
from tickwise.operators.indicators import series, bar_index
from tickwise.schemas import FRAMES, OFFSETS

STUDY_FRAMES = tuple(n for n in FRAMES if n < 200)


def study_columns(p: str = "adj_close"):
    cols = [F.col(p)]
    cols += [ratio(p, f"{p}_lag_{k}").alias(f"return_lag_{k}") for k in OFFSETS]
    cols += [ratio(f"{p}_lead_{k}", p).alias(f"return_lead_{k}") for k in OFFSETS]
    cols += [ratio("min_lead_20", p).alias("return_min_lead_20"),
             ratio("max_lead_20", p).alias("return_max_lead_20")]
    for n in STUDY_FRAMES:
        cols += [F.col(f"min_lead_{n}"), F.col(f"max_lead_{n}"), F.col(f"std_lead_{n}"),
                 ratio(f"std_lead_{n}", f"mean_lead_{n}").alias(f"norm_vol_lead_{n}")]
    return cols


def event_study(stored_events: DataFrame, analytics: DataFrame) -> DataFrame:
    """Every stored event row (repeats included) joined to its bar's live statistics."""
    events = stored_events.select("date", "symbol", "event")
    joined = events.join(analytics, ["symbol", "date"], "inner")
    return joined.select("date", "symbol", "event", *study_columns())


def distinct_events(stored_events: DataFrame) -> DataFrame:
    return stored_events.select("date", "symbol", "event").distinct()


def locate_events(stored_events: DataFrame, located_on: DataFrame) -> DataFrame:
    """Distinct stored events placed on their bar of ``located_on``; unmatched events drop out."""
    return distinct_events(stored_events).join(located_on, ["symbol", "date"], "inner")


def forward_net_returns(stored_events: DataFrame, bars: DataFrame,
                        offsets=OFFSETS, price: str = "adj_close") -> DataFrame:
    """Net return k rows after each distinct stored event."""
    p = F.col(price)
    framed = bars.select("symbol", "date",
                         *[(ratio(F.lead(p, k).over(series()), p) - 1).alias(f"net_return_{k}")
                           for k in offsets])
    located = locate_events(stored_events, framed)
    return located.select("date", "symbol", "event", *[f"net_return_{k}" for k in offsets])


def forward_net_extremes(stored_events: DataFrame, bars: DataFrame, rows: int = 20,
                         price: str = "adj_close") -> DataFrame:
    """Worst and best net return over the ``rows`` bars starting at each event."""
    p = F.col(price)
    frame = series().rowsBetween(0, rows - 1)
    framed = bars.select("symbol", "date",
                         (ratio(F.min(p).over(frame), p) - 1).alias(f"min_net_{rows}"),
                         (ratio(F.max(p).over(frame), p) - 1).alias(f"max_net_{rows}"))
    located = locate_events(stored_events, framed)
    return located.select("date", "symbol", "event", f"min_net_{rows}", f"max_net_{rows}")


def event_positions(stored_events: DataFrame, bars: DataFrame) -> DataFrame:
    """Row number of each event's bar in its symbol, and how many bars follow it."""
    whole = series().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    framed = bars.select("symbol", "date", bar_index().alias("bar_index"),
                         F.count(F.lit(1)).over(whole).alias("_n"))
    located = locate_events(stored_events, framed)
    return located.select("date", "symbol", "event", "bar_index",
                          (F.col("_n") - F.col("bar_index")).cast("int").alias("bars_after"))
