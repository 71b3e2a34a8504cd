"""Small hand-checkable price series built in the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import BARS

START = dt.date(2020, 1, 1)


def series_bars(spark: SparkSession, prices_by_symbol: dict[str, list[float | None]],
                start: dt.date = START) -> DataFrame:
    """Bars on consecutive calendar days from ``start``; other price fields follow adj_close."""
    rows = []
    for symbol, prices in prices_by_symbol.items():
        for i, p in enumerate(prices):
            d = start + dt.timedelta(days=i)
            rows.append((d, symbol, p, p, p, p, 1000.0, p, 1.0, 0.0))
    return spark.createDataFrame(rows, BARS)


def ramp(n: int = 260) -> list[float]:
    return [float(i) for i in range(1, n + 1)]


def fall(n: int = 260) -> list[float]:
    return [float(i) for i in range(n, 0, -1)]


def flat(n: int = 260) -> list[float]:
    return [100.0] * n


def step() -> list[float]:
    return [100.0] * 210 + [90.0] * 20 + [130.0] * 30
