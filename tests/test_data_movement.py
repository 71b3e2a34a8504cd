"""How often the rows of large tables are moved or written: each job does so no more than it must."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tests.fixtures import series_bars, step
from tests.test_properties import plan_text, stored_bars
from tickwise.operators import audits as A, bars as B, crosses as C, frames, indicators as I, models
from tickwise.plans.store import Store
from tickwise.sources import csv_stage
from tickwise.streaming import jobs

DAY = dt.date(2024, 1, 2)
FEED = ("load_id long, fetched_at timestamp, date date, low double, open double, high double, close double, "
        "volume double, adj_close double, split_coefficient double, dividend_amount double, symbol string")


def feed(spark, *rows):
    """Downloaded bars made up for the test: (load_id, days after the first, price, symbol)."""
    return spark.createDataFrame([(load, dt.datetime(2024, 3, load), DAY + dt.timedelta(day), p, p, p, p, 1.0, p, 1.0, 0.0, symbol)
                                  for load, day, p, symbol in rows], FEED)


def no_log(spark):
    return spark.createDataFrame([], "load_id long, symbol string")


def test_statistics_work_on_whole_series_at_once(spark):
    assert "Window" not in plan_text(I.price_analytics(stored_bars(spark)))


def test_quotes_shuffle_only_the_newest_bars(spark):
    bars = B.merge_downloads(feed(spark, (1, 0, 4.0, "A"), (1, 1, 5.0, "A"), (1, 2, 6.0, "A"), (1, 0, 3.0, "B")))
    quotes = A.latest_quotes(bars)
    assert "WindowGroupLimit" in plan_text(quotes)
    assert sorted((r.symbol, r.close, r.prev_adj_close) for r in quotes.collect()) == [("A", 6.0, 5.0), ("B", 3.0, None)]


def test_restatements_are_counted_where_a_keys_rows_meet(spark):
    restated = B.restated_bars(feed(spark, (1, 0, 4.0, "A"), (2, 0, 5.0, "A"), (3, 0, 5.0, "A"), (1, 1, 6.0, "A"),
                                   (1, 0, 0.0, "Z"), (2, 0, -0.0, "Z")), no_log(spark))
    keyed = [ln for ln in plan_text(restated).splitlines() if "Exchange hashpartitioning(symbol" in ln]
    assert len(keyed) == 1
    assert [(r.n_downloads, r.n_values) for r in restated.collect()] == [(3, 2)]


def test_staged_rows_are_not_shuffled_to_check_their_files(spark):
    path = tempfile.mkdtemp(prefix="staged-") + "/csv"
    csv_stage.write_bars_csv(B.merge_downloads(feed(spark, (1, 0, 4.0, "A"), (1, 0, 3.0, "B"))), path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, _ = csv_stage.read_staged_files(spark, path)
        assert "SortMergeJoin" not in plan_text(rows) and rows.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_bars_of_some_symbols_are_chosen_where_they_are_read(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    store.upsert_bars(feed(spark, (1, 0, 4.0, "A"), (1, 0, 3.0, "B")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bars = store.bars_of(spark.createDataFrame([("A",), ("A",)], "symbol string"))
        assert "Exchange hashpartitioning" not in plan_text(bars)
        assert [(r.symbol, r.close) for r in bars.collect()] == [("A", 4.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_forecasts_move_only_days_to_find_what_was_known_before_the_split(spark, monkeypatch):
    plans, save = [], models._saved
    monkeypatch.setattr(models, "_saved", lambda df: plans.append(plan_text(df)) or save(df))
    prices = [(1, k, 9 + math.sin(k * k), s) for s, rows in (("A", 300), ("B", 90), ("C", 15)) for k in range(rows)]
    analytics = I.price_analytics(feed(spark, *prices).select("symbol", "date", "adj_close"))
    found = models.volatility_forecast(analytics).withColumn("known", F.lead("date", 20).over(I.series())).collect()
    assert plans and not any("Window" in p for p in plans)
    first = min(r.date for r in found if r.split == "forecast")
    assert {r.split for r in found} == {"train", "held_back", "forecast"}
    usable = [r for r in found if r.date < first and r.forecast_std_20 is not None]
    assert usable and all((r.split == "train") == (r.known is not None and r.known < first) for r in usable)


def assert_written_as_worked_out(found, times):
    assert len(found) == times
    for plan, gathered in found:
        above = plan.split("ArrowEvalPython")[0]
        assert gathered and "partitioning(" not in above and "SortMergeJoin" not in above


def test_alerts_need_only_the_averages_that_cross(spark, monkeypatch):
    worked_out, statistics = [], frames.trailing_statistics
    bars = series_bars(spark, {"S": step()})
    assert "std_lag_200" not in plan_text(I.price_analytics(bars, columns=C.CROSS_COLUMNS))
    assert C.cross_events(I.price_analytics(bars, columns=C.CROSS_COLUMNS)).collect() == C.cross_events(I.price_analytics(bars)).collect()
    monkeypatch.setattr(jobs, "cross_events", lambda analytics: worked_out.append(analytics.columns) or C.cross_events(analytics))
    store = Store(spark, tempfile.mkdtemp(prefix="store-"), buckets=1)
    store.upsert_bars(feed(spark, (1, 0, 4.0, "A")))
    jobs.refresh_alerts(store, spark.createDataFrame([("A",)], "symbol string"))
    assert worked_out == [list(C.CROSS_COLUMNS)]
    assert list(statistics(np.full(60, 2.0), np.ones(60), 50, ["mean"])) == ["mean"]
