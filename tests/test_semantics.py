"""The semantic decisions of the statistics, crosses and reports, on hand-checkable series."""

from __future__ import annotations

import math
from decimal import ROUND_FLOOR, Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import fall, flat, ramp, series_bars, step
from tickwise.functions import percent_text, round_half_up
from tickwise.operators import crosses as C
from tickwise.operators import indicators as I
from tickwise.operators import reports as R
from tickwise.operators import study as S


def by_row(df, order="date"):
    return [r.asDict() for r in df.orderBy(order).collect()]


@pytest.fixture(scope="module")
def ramp_stats(spark):
    return by_row(I.price_analytics(series_bars(spark, {"R": ramp()})))


def test_ramp_statistics(ramp_stats):
    r1, r2, r20, r21, r201, r260 = (ramp_stats[i - 1] for i in (1, 2, 20, 21, 201, 260))
    assert r1["sma_20"] is None and r1["mean_lag_20"] == 1 and r1["std_lag_20"] is None
    assert r1["bb_perc_20"] is None and r1["max_lead_20"] == 21
    assert r2["mean_lag_20"] == 1.5
    assert r2["std_lag_20"] == pytest.approx(0.707107, abs=1e-6)
    assert r2["bb_perc_20"] == pytest.approx(0.176777, abs=1e-6)
    assert r20["sma_20"] is None and r20["mean_lag_20"] == 10.5
    assert r20["std_lag_20"] == pytest.approx(5.916080, abs=1e-6)
    assert r20["bb_perc_20"] == pytest.approx(28.101379, abs=1e-6)
    assert r21["sma_20"] == 11 and r21["std_lag_20"] == pytest.approx(6.204837, abs=1e-6)
    assert r201["sma_200"] == 101 and r201["sma_20"] == 191
    assert r260["max_lead_20"] == 260 and r260["std_lead_20"] is None
    assert r260["sma_20"] == 250 and r260["bb_perc_20"] == pytest.approx(31.024184, abs=1e-6)


def test_running_frames_equal_plain_windows(spark):
    prices = {"A": step(), "B": [None if i % 7 == 0 else float((i * 37) % 101) for i in range(300)],
              "C": [5.0, None, None, 7.0]}
    bars = series_bars(spark, prices)
    fast = I.price_analytics(bars).orderBy("symbol", "date").collect()
    slow = I.price_analytics(bars, exact_frames=True).orderBy("symbol", "date").collect()
    for a, b in zip(fast, slow):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12)
            else:
                assert x == y


def test_exact_moving_average_uses_exactly_n_rows(spark):
    rows = by_row(I.exact_moving_average(series_bars(spark, {"R": ramp()}), days=20))
    assert rows[19]["ma_20"] is None
    assert rows[20]["ma_20"] == 11.5
    assert rows[259]["ma_20"] == 250.5


def crosses_of(spark, prices):
    return by_row(C.cross_events(I.price_analytics(series_bars(spark, prices))), ["symbol", "date"])


def test_no_cross_on_a_ramp_or_flat_series(spark):
    assert crosses_of(spark, {"R": ramp(), "F": flat()}) == []


def test_downtrend_gets_death_cross_on_row_201(spark):
    rows = crosses_of(spark, {"D": fall()})
    assert [(r["event"], (r["date"] - rows[0]["date"]).days) for r in rows] == [("death_cross", 0)]
    bars = by_row(series_bars(spark, {"D": fall()}))
    assert rows[0]["date"] == bars[200]["date"]


def test_step_series_crosses(spark):
    rows = crosses_of(spark, {"S": step()})
    bars = by_row(series_bars(spark, {"S": step()}))
    assert [(r["event"], r["date"]) for r in rows] == [
        ("death_cross", bars[210]["date"]), ("golden_cross", bars[236]["date"])]


def test_carried_flag_crosses_symbol_boundary(spark):
    analytics = I.price_analytics(series_bars(spark, {"A": fall(), "B": ramp()}))
    per_symbol = by_row(C.cross_events(analytics), ["symbol", "date"])
    carried = by_row(C.cross_events_carried(analytics, slices=3), ["symbol", "date"])
    assert [(r["symbol"], r["event"]) for r in per_symbol] == [("A", "death_cross")]
    assert [(r["symbol"], r["event"]) for r in carried] == [("A", "death_cross"), ("B", "golden_cross")]
    assert carried[1]["date"].isoformat() == "2020-01-01"


def test_step_event_returns_and_extremes(spark):
    bars = series_bars(spark, {"S": step()})
    analytics = I.price_analytics(bars)
    dates = by_row(bars)
    event = spark.createDataFrame([(dates[210]["date"], "S", "death_cross")], "date date, symbol string, event string")
    study = S.event_study(event, analytics).collect()[0]
    assert study["return_lag_1"] == pytest.approx(0.9)
    assert study["return_lead_1"] == 1
    assert study["return_lead_20"] == pytest.approx(130 / 90)
    assert study["return_max_lead_20"] == pytest.approx(130 / 90)
    extremes = S.forward_net_extremes(event, bars).collect()[0]
    assert extremes["max_net_20"] == 0


def test_zero_price_gives_null_ratios(spark):
    prices = step()
    prices[210] = 0.0
    bars = series_bars(spark, {"Z": prices})
    dates = by_row(bars)
    event = spark.createDataFrame([(dates[210]["date"], "Z", "death_cross")], "date date, symbol string, event string")
    row = S.event_study(event, I.price_analytics(bars)).collect()[0]
    assert row["return_lead_1"] is None and row["return_min_lead_20"] is None
    assert row["return_lag_1"] == 0


def test_symbol_filters_are_exact_and_safe(spark):
    analytics = I.price_analytics(series_bars(spark, {"A": ramp(30), "a": ramp(30)}))
    assert R.symbol_history(analytics, "A", since=None).count() == 30
    for bad in (None, "B", "A' OR '1'='1", "a "):
        out = R.symbol_history(analytics, bad, since=None)
        assert out.count() == 0 and len(out.columns) == 8


def test_year_filter_applies_after_the_windows(spark):
    import datetime as dt
    bars = series_bars(spark, {"R": ramp(400)}, start=dt.date(2009, 6, 1))
    first = R.symbol_history(I.price_analytics(bars), "R", since=2010).orderBy("date").first()
    assert first["date"].year == 2010 and first["sma_200"] is not None


def test_sample_events_summary(spark):
    rows = [("2010-07-08", "death_cross"), ("2010-10-13", "golden_cross"),
            ("2011-08-17", "death_cross"), ("2012-01-23", "golden_cross"),
            ("2015-09-04", "death_cross"), ("2015-12-10", "golden_cross"),
            ("2016-01-19", "death_cross"), ("2016-04-21", "golden_cross")]
    events = spark.createDataFrame([(d, "SPY", e) for d, e in rows], "date string, symbol string, event string")
    events = events.withColumn("date", F.to_date("date"))
    summary = R.event_summary(events, since=2010).collect()[0]
    assert summary["n_events"] == 8 and summary["avg_recovery_days"] == 111.5
    gaps = R.avg_recovery_days(events, since=2010).collect()[0]
    assert gaps["n_pairs"] == 4 and gaps["avg_days"] == 111.5


def test_rounding_goes_half_toward_plus_infinity(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.5,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [1.01, -1.0, 2.5, -2.5, None]
    texts = [r[0] for r in spark.createDataFrame([(1.02,), (1.000005,), (0.99999,), (None,), (1.0,)], "r double")
             .select(percent_text("r")).collect()]
    assert texts == ["2%", "0.001%", "-0.001%", None, "0%"]


def test_rounding_agrees_with_decimal_arithmetic(spark):
    halves = [k / 2000 for k in range(-9, 10, 2)] + [123.4565, -123.4565, 1e15, 3e20, 0.0024999999999941735]
    values = [y for x in halves for y in (math.nextafter(x, -math.inf), x, math.nextafter(x, math.inf))]
    exact = [(Decimal(repr(x)) + Decimal("0.0005")).quantize(Decimal("0.001"), ROUND_FLOOR) for x in values]
    df = spark.createDataFrame([(k, x) for k, x in enumerate(values)], "k int, x double")
    assert [r[0] for r in df.orderBy("k").select(round_half_up("x", 3)).collect()] == [float(x) for x in exact]
    assert spark.createDataFrame([(1.000025,)], "r double").select(percent_text("r")).first()[0] == "0.002%"


def test_previous_value_of_many_keys_over_many_slices(spark):
    n = 150_000
    edges = spark.range(n, numPartitions=40).select(F.format_string("%06d", "id").alias("symbol"), "id", (F.col("id") % 3).alias("flag"))
    got = C.previous_in_order(edges, "symbol", "flag", slices=64)
    wrong = got.where(~F.col("prev_flag").eqNullSafe(F.when(F.col("id") > 0, (F.col("id") - 1) % 3)))
    assert got.count() == n and wrong.count() == 0


@pytest.mark.parametrize(("level", "step_size", "decimals"), [(1.23456789, 1e-8, 8), (0.05, 0.00005, 5), (0.0004, 1e-10, 10), (87_654.25, 0.25, 2), (3e7, 1.5, 1)])
def test_means_and_deviations_at_any_price_level(spark, level, step_size, decimals):
    prices = [round(level + step_size * ((k * k) % 17), decimals) for k in range(90)] + [None, round(level * 6, decimals)]
    exact = [None if p is None else Decimal(repr(p)) for p in prices]
    rows = by_row(I.price_analytics(series_bars(spark, {"X": prices})))
    means = by_row(I.trailing_means(series_bars(spark, {"X": prices}), [20]))
    for k, row in enumerate(rows):
        for direction, frame in (("lag", exact[max(0, k - 20):k + 1]), ("lead", exact[k:k + 21])):
            known = [p for p in frame if p is not None]
            mean = sum(known) / len(known)
            assert row[f"mean_{direction}_20"] == pytest.approx(float(mean), rel=1e-12)
            if len(known) > 1:
                deviation = (sum((p - mean) ** 2 for p in known) / (len(known) - 1)).sqrt()
                assert row[f"std_{direction}_20"] == pytest.approx(float(deviation), rel=1e-9)
        assert means[k]["_mean_20"] == pytest.approx(row["mean_lag_20"], rel=1e-12)


def test_downloads_of_one_symbol_are_found_before_merging(spark):
    from tests.feeds import frames, glitchy_feed
    from tickwise.operators import bars as B
    feed, log = frames(spark, *glitchy_feed(9, days=20))
    everything = B.current_bars(feed, log)
    for symbol in ("AA", "QMKT", "none such", None):
        own = B.downloads_of(feed, log, symbol)
        got = R.for_symbol(B.current_bars(own, log), symbol)
        assert sorted(got.collect(), key=str) == sorted(R.for_symbol(everything, symbol).collect(), key=str)
        assert own.count() < feed.count()
