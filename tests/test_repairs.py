"""Repaired bars, bar versions and symbol replacement against plain Python over glitchy feeds."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tests.feeds import closed, frames, glitchy_feed, resolved
from tickwise.operators import repairs
from tickwise.operators.bars import current_bars, replace_symbol_history
from tickwise.schemas import BAR_COLUMNS, PRICE_COLUMNS

QUOTES = ("low", "open", "high", "close")


def own_adjusted(series):
    """Adjusted closes of one symbol's bars in date order, last bar first."""
    factor, out = 1.0, []
    for k in range(len(series) - 1, -1, -1):
        bar = series[k]
        out.append(None if bar["close"] is None or factor is None else bar["close"] * factor)
        before = series[k - 1]["close"] if k else None
        part = 1.0 if before is None or before <= 0 else 1 - (bar["dividend_amount"] or 0.0) / before
        split = 1.0 if bar["split_coefficient"] is None else bar["split_coefficient"]
        factor = None if factor is None or split == 0 else factor * part / split
    return out[::-1]


def plain_repaired(rows):
    keys = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if not closed(r["date"]):
            keys[r["symbol"], r["date"]][r["fetched_at"], r["load_id"]].append(r)
    bars = defaultdict(list)
    for (symbol, date), loads in sorted(keys.items()):
        sure = [(k, v) for k, v in sorted(loads.items(), reverse=True) if len({tuple(r[c] for c in QUOTES) for r in v}) == 1]
        if not sure:
            continue
        bar = {"date": date, "symbol": symbol, **dict.fromkeys(QUOTES), "load_id": None}
        for (_, load_id), found in sure:
            low, opened, high, close = (found[0][c] for c in QUOTES)
            if None not in (low, opened, high, close) and min(low, opened, high, close) > 0 and low <= opened <= high and low <= close <= high:
                bar |= {"low": low, "open": opened, "high": high, "close": close, "load_id": load_id}
                break
        for c in ("volume", "split_coefficient", "dividend_amount"):
            bar[c] = next((max(r[c] for r in v if r[c] is not None) for _, v in sure if any(r[c] is not None for r in v)), None)
        bar["from_newest"] = bar["load_id"] == max(loads)[1]
        bars[symbol].append(bar)
    for series in bars.values():
        for bar, price in zip(series, own_adjusted(series), strict=True):
            bar["adj_close"] = price
    return [tuple(bar[c] for c in (*BAR_COLUMNS, "load_id", "from_newest")) for series in bars.values() for bar in series]


def plain_current(rows):
    keys = defaultdict(list)
    for r in rows:
        keys[r["symbol"], r["date"]].append(r)
    out = {}
    for key, found in keys.items():
        last = max((r["fetched_at"], r["load_id"]) for r in found)
        values = {tuple(r[c] for c in PRICE_COLUMNS) for r in found if (r["fetched_at"], r["load_id"]) == last}
        if len(values) == 1:
            out[key] = values.pop()
    return out


@pytest.mark.parametrize(("seed", "downloads"), [(1, 2), (2, 9)])
def test_repaired_bars(spark, seed, downloads):
    feed, log = glitchy_feed(seed, downloads=downloads)
    want = plain_repaired(resolved(feed, log))
    assert any(r[-2] is None for r in want) == (downloads == 2) and any(not r[-1] for r in want)
    assert_same_rows(rows_of_spark(repairs.repaired_bars(*frames(spark, feed, log))), want)


def test_one_glitch_does_not_reach_the_series(spark):
    feed, log = glitchy_feed(3, symbols=("AA",), downloads=1)
    days = [dt.date(2025, 1, d) for d in (6, 7, 8)]
    good = {"low": 9.0, "open": 10.0, "high": 11.0, "close": 10.0, "volume": 5.0, "adj_close": 10.0, "split_coefficient": 1.0, "dividend_amount": 0.0, "symbol": "ZZ"}
    at = lambda h: {"load_id": h, "fetched_at": dt.datetime(2025, 2, 1, h, tzinfo=dt.timezone.utc)}
    rows = [good | at(1) | {"date": d} for d in days]
    rows += [good | at(2) | {"date": days[0], "close": 0.0}, good | at(2) | {"date": days[1], "close": 100.0}, good | at(2) | {"date": days[2], "low": 11.0, "high": 9.0}]
    got = repairs.repaired_bars(*frames(spark, rows, log)).orderBy("date").collect()
    assert [(r.close, r.adj_close, r.load_id, r.from_newest) for r in got] == [(10.0, 10.0, 1, False)] * 3


@pytest.mark.parametrize("seed", [4, 5])
def test_versions_rebuild_every_past_bar_table(spark, seed):
    feed, log = glitchy_feed(seed, days=15)
    staged, logged = frames(spark, feed, log)
    spans = [r.asDict() for r in repairs.bar_versions(staged, logged).collect()]
    naive = lambda t: t and t.astimezone(dt.timezone.utc)
    times = sorted({r["fetched_at"] for r in feed})
    for t in [times[0] - dt.timedelta(hours=1), *times, times[0] + dt.timedelta(minutes=30), times[-1] + dt.timedelta(days=9)]:
        valid = [s for s in spans if naive(s["valid_from"]) <= t and (s["valid_to"] is None or naive(s["valid_to"]) > t)]
        state = {(s["symbol"], s["date"]): tuple(s[c] for c in PRICE_COLUMNS) for s in valid}
        assert len(state) == len(valid)
        assert state == plain_current([r for r in resolved(feed, log) if r["fetched_at"] <= t])
    by_key = defaultdict(list)
    for s in spans:
        by_key[s["symbol"], s["date"]].append(s)
    for own in by_key.values():
        own.sort(key=lambda s: s["valid_from"])
        for a, b in zip(own, own[1:]):
            assert a["valid_to"] < b["valid_from"] or any(a[c] != b[c] for c in PRICE_COLUMNS)
    now = repairs.bar_versions(staged, logged).where("valid_to is null").select(*BAR_COLUMNS)
    assert_same_rows(rows_of_spark(now), rows_of_spark(current_bars(staged, logged).select(*BAR_COLUMNS)))


def test_replacement_takes_the_latest_staged_download(spark):
    base = {"low": 1.0, "open": 1.0, "high": 1.0, "close": 1.0, "volume": 1.0, "adj_close": 1.0, "split_coefficient": 1.0, "dividend_amount": 0.0, "symbol": "AA"}
    at = lambda h: dt.datetime(2025, 2, 1, h, tzinfo=dt.timezone.utc)
    day = dt.date(2025, 1, 6)
    feed = [base | {"load_id": i, "fetched_at": at(h), "date": d} for i, h, d in ((1, 5, day), (2, 9, day), (3, 9, day), (4, 12, None))]
    log = [{"load_id": i, "symbol": "AA", "output_size": "full", "status": "ok", "run_id": 1, "requested_at": at(1), "fetched_at": f}
           for i, f in ((1, at(5)), (2, at(9)), (3, None), (4, at(12)), (5, at(20)))]
    got = replace_symbol_history(*frames(spark, feed, log)).collect()
    assert [(r.date, r.load_id) for r in got] == [(day, 3)]


def test_taking_a_run_back(spark, tmp_path):
    from tickwise.operators.bars import resolve_symbols
    from tickwise.operators.indicators import price_analytics
    from tickwise.plans.store import Store
    from tickwise.plans.undo import latest_run_downloads, undo_downloads
    from tickwise.schemas import REFRESH_RUNS
    feed, log = glitchy_feed(6, days=15, downloads=4)
    for k, r in enumerate(log):
        r["run_id"] = 1 if r["symbol"] == "CC" else 1 + k % 2
    at = lambda h: dt.datetime(2025, 2, 1, h, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([(run, at(h), None, False, "completed", "manual") for run, h in ((1, 3), (2, 3), (3, 9))], REFRESH_RUNS)
    staged, logged = frames(spark, feed, log)
    faulty = {r["load_id"] for r in log if r["run_id"] == 2}
    downloads = latest_run_downloads(runs, logged, staged)
    assert {r.load_id for r in downloads.collect()} == faulty & {r["load_id"] for r in feed}
    store = Store(spark, str(tmp_path), buckets=4)
    store.upsert_bars(resolve_symbols(staged, logged))
    store.rebuild_analytics(price_analytics(store.bars()))
    before = plain_current(resolved(feed, log))
    after = plain_current(resolved([r for r in feed if r["load_id"] not in faulty], log))
    want = [(*key, "removed" if key not in after else "restored" if key in before else "added", *after.get(key, [None] * 8))
            for key in before.keys() | after.keys() if before.get(key) != after.get(key)]
    assert {r[2] for r in want} == {"removed", "restored", "added"} and not any(r[0] == "CC" for r in want)
    assert_same_rows(rows_of_spark(undo_downloads(store, staged, logged, downloads)), want)
    assert {(r.symbol, r.date): tuple(r[c] for c in PRICE_COLUMNS) for r in store.bars().collect()} == after
    assert_same_rows(rows_of_spark(store.analytics()), rows_of_spark(price_analytics(store.bars())))
    assert undo_downloads(store, staged, logged, downloads).count() == 0
