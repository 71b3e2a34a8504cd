"""tickwise: daily price analytics and market-event studies as Spark DataFrame jobs.

The library turns staged vendor downloads of daily stock bars into one clean bar
per symbol and trading day, computes trailing and forward rolling statistics,
detects golden and death crosses of moving averages and measures how prices
behaved around each cross. Every job is a function of DataFrames (or of a folder
of Parquet tables) that returns a DataFrame, so Catalyst sees the whole plan.
"""

from tickwise.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
