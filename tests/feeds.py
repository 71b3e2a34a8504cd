"""Small staged feeds for tests, with glitches; every value is made up."""

from __future__ import annotations

import datetime as dt
import random

from tickwise.functions.scalar import HOLIDAYS
from tickwise.schemas import FEED_BARS, LOAD_MANIFEST, PRICE_COLUMNS

UTC = dt.timezone.utc


def closed(day: dt.date) -> bool:
    return day.weekday() >= 5 or (day.month, day.day) in HOLIDAYS


def glitchy_feed(seed: int, symbols=("QMKT", "AA", "BB", "CC"), days: int = 40, downloads: int = 9):
    """Rows of feed_bars and load_manifest as dicts, in shuffled order, with repeats."""
    rng = random.Random(seed)
    start = dt.date(2024, 12, 2)
    feed, log = [], []
    for number, symbol in enumerate(s for s in symbols for _ in range(downloads)):
        load_id = 1000 + rng.randrange(10**6) * 100 + number
        fetched = dt.datetime(2025, 3, 1, tzinfo=UTC) + dt.timedelta(hours=rng.randrange(12))
        if rng.random() < 0.9:
            log.append({"load_id": load_id, "symbol": symbol, "output_size": rng.choice(["full", "compact"]), "status": "ok",
                        "run_id": 1, "requested_at": fetched, "fetched_at": rng.choice([fetched, None])})
        for k in range(days):
            day = start + dt.timedelta(days=k)
            if rng.random() < 0.35 or (closed(day) and rng.random() < 0.8):
                continue
            price = 10.0 + rng.randrange(8)
            row = {"low": price - 1, "open": price, "high": price + 1, "close": price + 0.5, "volume": float(rng.randrange(3) * 100),
                   "adj_close": price, "split_coefficient": 1.0, "dividend_amount": 0.0}
            if rng.random() < 0.3:
                row[rng.choice(PRICE_COLUMNS)] = rng.choice([None, float("nan"), 0.0, 200.0, 2.0])
            row |= {"load_id": load_id, "fetched_at": fetched, "date": rng.choice([day] * 20 + [None]), "symbol": rng.choice([symbol] * 20 + [None])}
            feed.append(row)
            if rng.random() < 0.1:
                feed.append(row | rng.choice([{}, {"close": price}, {"volume": 7.0}]))
    rng.shuffle(feed)
    return feed, log


def frames(spark, feed, log):
    rows = [tuple(r.get(c) for c in FEED_BARS.fieldNames()) for r in feed]
    logged = [tuple(r.get(c) for c in LOAD_MANIFEST.fieldNames()) for r in log]
    return spark.createDataFrame(rows, FEED_BARS), spark.createDataFrame(logged, LOAD_MANIFEST)


def resolved(feed, log):
    """Rows with their requested symbol and NaN as None, those without symbol or date left out."""
    names = {r["load_id"]: r["symbol"] for r in log}
    rows = [{k: None if isinstance(v, float) and v != v else v for k, v in r.items()} | {"symbol": names.get(r["load_id"]) or r["symbol"]} for r in feed]
    return [r for r in rows if r["symbol"] is not None and r["date"] is not None]
