"""Equal prices have equal averages, so they never cross."""

from __future__ import annotations

import datetime as dt

from tickwise.operators.indicators import running_frame_statistics, trailing_means


def test_flat_prices_have_equal_means(spark):
    rows = [(f"S{p}", dt.date(2020, 1, 1) + dt.timedelta(k), p) for p in (0.07, 21.37, 99.99, 250.55) for k in range(230)]
    bars = spark.createDataFrame(rows, "symbol string, date date, adj_close double")
    means = trailing_means(bars, [50, 200])
    assert means.where("_mean_50 != adj_close or _mean_200 != adj_close").count() == 0
    stats = running_frame_statistics(bars, frames=(20, 50))
    assert stats.where("mean_lag_50 != adj_close or mean_lead_20 != adj_close").count() == 0


def test_frame_statistics_do_no_decimal_arithmetic(spark):
    bars = spark.createDataFrame([("A", dt.date(2020, 1, 1) + dt.timedelta(k), k / 8 if k % 7 else None) for k in range(300)], "symbol string, date date, adj_close double")
    stats = running_frame_statistics(bars)
    assert "decimal" not in stats._jdf.queryExecution().optimizedPlan().toString().lower()
    last = stats.orderBy("date").collect()[-1]
    prices = [k / 8 for k in range(99, 300) if k % 7]
    mean = sum(prices) / len(prices)
    assert abs(last.mean_lag_200 - mean) < 1e-12 * mean
    assert abs(last.std_lag_200 ** 2 - sum((p - mean) ** 2 for p in prices) / (len(prices) - 1)) < 1e-9
    assert last.min_lead_200 == last.max_lead_200 == last.mean_lead_200 == 299 / 8 and last.std_lead_200 is None
