"""Properties of the crosses and the merge, and the shape of the physical plans."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.fixtures import series_bars
from tickwise.operators import bars as B
from tickwise.operators import crosses as C
from tickwise.operators import indicators as I
from tickwise.operators import reports as R
from tickwise.plans import jobs
from tickwise.schemas import BARS


def check_alternation(rows):
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r["symbol"], []).append(r)
    for events in by_symbol.values():
        events.sort(key=lambda r: r["date"])
        kinds = [e["event"] for e in events]
        assert kinds[0] == "death_cross"
        assert all(a != b for a, b in zip(kinds, kinds[1:]))


def test_crosses_alternate_and_start_with_death(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    analytics = jobs.analytics_of(jobs.Tables(spark, base))
    crosses = C.cross_events(analytics, keep=()).collect()
    check_alternation(crosses)
    rows = analytics.select("symbol", "date", I.bar_index().alias("rn")).join(
        C.cross_events(analytics), ["symbol", "date"]).agg(F.min("rn")).first()[0]
    assert rows >= 201


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=1, max_value=50), min_size=200, max_size=320))
def test_random_series_crosses_alternate(spark, steps):
    prices = []
    level = 100.0
    for s in steps:
        level = max(1.0, level + (s - 25))
        prices.append(level)
    crosses = C.cross_events(I.price_analytics(series_bars(spark, {"X": prices}))).collect()
    if crosses:
        check_alternation(crosses)


def test_merge_ignores_row_order_partitions_and_repeats(spark, data_root):
    base = os.path.join(data_root, "odd")
    t = jobs.Tables(spark, base)
    want = rows_of_spark(B.current_bars(t.feed_bars, t.load_manifest))
    shuffled = t.feed_bars.unionByName(t.feed_bars.limit(500)).repartition(7).orderBy(F.rand(3))
    got = rows_of_spark(B.current_bars(shuffled, t.load_manifest))
    assert_same_rows(got, want)


def test_other_symbols_do_not_change_a_symbols_statistics(spark):
    alone = I.price_analytics(series_bars(spark, {"A": [float(i % 17) for i in range(250)]}))
    mixed = I.price_analytics(series_bars(spark, {"A": [float(i % 17) for i in range(250)],
                                                  "B": [float(i % 5) for i in range(240)]}))
    assert_same_rows(rows_of_spark(mixed.where("symbol = 'A'")), rows_of_spark(alone))


def stored_bars(spark):
    path = tempfile.mkdtemp(prefix="bars-", dir="/tmp") + "/bars"
    series_bars(spark, {"A": [1.0] * 30, "B": [2.0] * 30}).write.parquet(path)
    return spark.read.schema(BARS).parquet(path)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_over_stored_bars_shuffle_once(spark):
    plan = plan_text(I.price_analytics(stored_bars(spark)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SinglePartition" not in plan


def test_symbol_filter_reaches_the_scan(spark):
    plan = plan_text(R.symbol_history(I.price_analytics(stored_bars(spark)), "A", 2010))
    scan = [ln for ln in plan.splitlines() if "FileScan" in ln][0]
    assert "EqualTo(symbol,A)" in scan or "EqualNullSafe(symbol,A)" in scan
