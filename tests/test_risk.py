"""Volumes, periods, risk, excess returns, confirmed crosses and overtaken downloads against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tickwise.operators import crosses as C
from tickwise.operators import periods, risk
from tickwise.operators.audits import late_landings
from tickwise.operators.indicators import price_analytics
from tickwise.schemas import BARS, LOAD_MANIFEST


def walk(seed: int, n: int, start=dt.date(2023, 12, 20), gaps: float = 0.1) -> dict:
    """Made-up bars of one symbol by date: close, adjusted close, volume and split."""
    rng, price, out = random.Random(seed), 50.0, {}
    for k in range(n):
        price = max(1.0, price * (1 + rng.uniform(-0.05, 0.05) + 0.02 * math.sin(k / 17)))
        if rng.random() >= gaps:
            out[start + dt.timedelta(days=k)] = {"close": price, "adj_close": rng.choice([price * 0.9] * 30 + [None, 0.0]),
                                                 "volume": rng.choice([100.0, 7.0, 0.0, None]), "split_coefficient": rng.choice([1.0] * 20 + [2.0, 0.5, None, 0.0, -1.0])}
    return out


def bars_of(spark, panel):
    rows = [(d, s, b["close"] * 0.9, b["close"] * 1.01, b["close"] * 1.1, b["close"], b["volume"], b["adj_close"], b["split_coefficient"], 0.0)
            for s, series in panel.items() for d, b in series.items()]
    return spark.createDataFrame(rows, BARS)


PANEL = {"QMKT": walk(1, 330, gaps=0.02), "AA": walk(2, 330), "BB": walk(3, 300), "C": walk(4, 12), "ONE": walk(7, 1, gaps=0), "NONE": {dt.date(2024, 1, 2): {"close": 1.0, "adj_close": None, "volume": None, "split_coefficient": None}}}
UP = {dt.date(2024, 1, d): {"close": float(d), "adj_close": float(d), "volume": 1.0, "split_coefficient": 1.0} for d in range(1, 9)}


def plain_volumes(series):
    dates, factors = sorted(series), {}
    factor = 1.0
    for d in reversed(dates):
        factors[d] = factor
        split = series[d]["split_coefficient"]
        factor *= split if split is not None and split > 0 else 1.0
    volumes = {d: None if series[d]["volume"] is None else series[d]["volume"] * factors[d] for d in dates}
    return dates, factors, volumes


def test_volume_in_todays_shares(spark):
    want = []
    for symbol, series in PANEL.items():
        dates, factors, volumes = plain_volumes(series)
        for k, d in enumerate(dates):
            near = [volumes[x] for x in dates[max(0, k - 20):k + 1] if volumes[x] is not None]
            want.append((symbol, d, series[d]["volume"], factors[d], volumes[d], statistics.fmean(near) if near else None))
    assert_same_rows(rows_of_spark(periods.split_adjusted_volume(bars_of(spark, PANEL))), want)


def test_weeks_and_months(spark):
    want = []
    for symbol, series in PANEL.items():
        dates, _, volumes = plain_volumes(series)
        groups = defaultdict(list)
        for d in dates:
            if series[d]["adj_close"]:
                groups["week", d - dt.timedelta(days=d.weekday())].append(d)
                groups["month", d.replace(day=1)].append(d)
        for (period, start), days in groups.items():
            scaled = [(series[d]["adj_close"], series[d]["adj_close"] / series[d]["close"] * series[d]["close"]) for d in days]
            known = [volumes[d] for d in days if volumes[d] is not None]
            want.append((symbol, period, start, scaled[0][1] * 1.01, max(x[1] for x in scaled) * 1.1, min(x[1] for x in scaled) * 0.9,
                         scaled[-1][0], sum(known) if known else None, len(days)))
    assert any(start == dt.date(2024, 12, 30) or start == dt.date(2023, 12, 25) for _, _, start, *_ in want)
    assert_same_rows(rows_of_spark(periods.period_bars(bars_of(spark, PANEL))), want)


def test_risk_report(spark):
    panel = PANEL | {"UP": UP}
    prices = {s: {d: b["adj_close"] for d, b in sorted(series.items()) if b["adj_close"]} for s, series in panel.items()}
    market, want = prices["QMKT"], []
    for symbol, own in prices.items():
        if not own:
            continue
        dates = list(own)
        steps = [(own[b] / own[a] - 1, market[b] / market[a] - 1 if a in market and b in market else None) for a, b in zip(dates, dates[1:])]
        pairs = [p for p in steps if p[1] is not None]
        slope = statistics.linear_regression([m for _, m in pairs], [r for r, _ in pairs]).slope if len(pairs) > 1 else None
        together = statistics.correlation([m for _, m in pairs], [r for r, _ in pairs]) if len(pairs) > 1 else None
        high, worst, where = 0.0, 0.0, (None, None, None)
        for d in dates:
            high = max(high, own[d])
            if own[d] / high - 1 < worst:
                worst = own[d] / high - 1
                where = (next(x for x in dates if own[x] == high), d, next((x for x in dates if x > d and own[x] >= high), None))
        want.append((symbol, len(steps), statistics.stdev(r for r, _ in steps) if len(steps) > 1 else None, slope, together, worst, *where))
    got = rows_of_spark(risk.symbol_risk_report(bars_of(spark, panel), "QMKT"))
    assert_same_rows(got, want)
    assert next(r for r in got if r[0] == "QMKT")[3] == pytest.approx(1) and next(r for r in got if r[0] == "UP")[5:] == (0.0, None, None, None)


def test_prices_equal_but_for_rounding_are_no_fall(spark):
    series = {dt.date(2024, 1, d): {"close": 1.0, "adj_close": p, "volume": 1.0, "split_coefficient": 1.0} for d, p in ((1, 1.0), (2, 1 - 1e-12), (3, 2.0), (4, 1.0), (5, 1.0 - 1e-13), (6, 2 - 1e-12))}
    row = risk.symbol_risk_report(bars_of(spark, {"A": series}), "QMKT").first()
    assert [d.day for d in (row.peak_date, row.trough_date, row.recovered_date)] == [3, 4, 6] and row.beta is None


def test_excess_returns_around_crosses(spark):
    bars = bars_of(spark, PANEL)
    crosses = [r for r in C.cross_events(price_analytics(bars)).collect() if r.symbol != "QMKT"]
    paths = defaultdict(list)
    ratio = lambda a, b: None if a is None or not b else a / b
    price = lambda symbol, d: PANEL[symbol].get(d, {}).get("adj_close")
    for cross in crosses:
        dates = sorted(PANEL[cross.symbol])
        at = dates.index(cross.date)
        for k in range(-20, 21):
            if 0 <= at + k < len(dates):
                r = ratio(price(cross.symbol, dates[at + k]), price(cross.symbol, cross.date))
                if r is not None:
                    paths[cross.event, k].append((r, ratio(price("QMKT", dates[at + k]), price("QMKT", cross.date))))
    want = []
    for (event, k), found in paths.items():
        excess = [r - m for r, m in found if m is not None]
        want.append((event, k, len(found), statistics.fmean(r for r, _ in found), len(excess), statistics.fmean(excess) if excess else None, statistics.stdev(excess) if len(excess) > 1 else None))
    assert len(want) > 41
    assert_same_rows(rows_of_spark(risk.cross_excess_returns(bars, "QMKT")), want)


def test_trend_portfolio(spark):
    bars = bars_of(spark, PANEL)
    rows = defaultdict(list)
    for r in price_analytics(bars.where("adj_close > 0")).select("symbol", "date", "adj_close", "sma_50", "sma_200").collect():
        rows[r.symbol].append(r)
    days = defaultdict(list)
    for own in rows.values():
        own.sort(key=lambda r: r.date)
        for a, b in zip(own, own[1:]):
            if a.sma_50 is not None and a.sma_200 is not None:
                days[b.date].append((b.adj_close / a.adj_close - 1, a.sma_50 >= a.sma_200))
    want, values, highs = [], [1.0, 1.0], [1.0, 1.0]
    for day, found in sorted(days.items()):
        held = [r for r, kept in found if kept]
        returns = [statistics.fmean(held) if held else 0.0, statistics.fmean(r for r, _ in found)]
        values = [v * (1 + r) for v, r in zip(values, returns)]
        highs = [max(h, v) for h, v in zip(highs, values)]
        want.append((day, len(found), len(held), *returns, *values, *(v / h - 1 for v, h in zip(values, highs))))
    assert 0 < sum(r[2] for r in want) < sum(r[1] for r in want)
    assert_same_rows(rows_of_spark(risk.trend_portfolio(bars)), want)


@pytest.mark.parametrize("rows", [0, 1, 5, 40])
def test_confirmed_crosses(spark, rows):
    analytics = price_analytics(bars_of(spark, PANEL))
    crosses = {(r.symbol, r.date): r.event for r in C.cross_events(analytics).collect()}
    want = []
    for (symbol, date), event in crosses.items():
        later = [d for d in sorted(PANEL[symbol]) if d > date][:rows]
        if len(later) == rows and not any((symbol, d) in crosses for d in later):
            want.append((date, symbol, event, later[-1] if rows else date))
    assert len(want) == len(crosses) if rows == 0 else want
    assert_same_rows(rows_of_spark(C.confirmed_crosses(analytics, rows)), want)


def test_overtaken_downloads(spark):
    rng, start = random.Random(8), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    at = lambda m: start + dt.timedelta(minutes=m)
    rows = [(k, 1, rng.choice(["AA", "BB"]), "full", start, rng.choice([None] + [at(m) for m in range(60)]), rng.choice([None] + [at(m) for m in range(40, 90)]), "ok", 1, None) for k in range(400)]
    landed = [r for r in rows if r[5] and r[6]]
    want = [(d[0], d[2], d[5].replace(tzinfo=None), d[6].replace(tzinfo=None), n) for d in landed
            if (n := sum(e[2] == d[2] and e[5] > d[5] and e[6] < d[6] for e in landed))]
    assert_same_rows(rows_of_spark(late_landings(spark.createDataFrame(rows, LOAD_MANIFEST))), want)


def test_closely_polled_symbol_is_counted_quickly(spark):
    from pyspark.sql import functions as F
    polled = spark.range(100_000).select(
        F.col("id").alias("load_id"), F.lit("AA").alias("symbol"), F.timestamp_micros(F.col("id") * 36_000).alias("fetched_at"),
        F.timestamp_micros(F.lit(7_200_000_000) - F.col("id") * 36_000).alias("landed_at"))
    n = late_landings(polled).agg(F.sum("n_overtaken")).first()[0]
    assert n == 100_000 * 99_999 // 2
