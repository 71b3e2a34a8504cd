"""Streaming maintenance survives restarts: batches land in two runs over one checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.fixtures import ramp, series_bars, step
from tickwise.operators import bars as B
from tickwise.operators.crosses import cross_events
from tickwise.operators.indicators import price_analytics
from tickwise.plans.store import Store
from tickwise.schemas import FEED_BARS, FEED_PAYLOADS, LOAD_MANIFEST
from tickwise.sources import payloads as P
from tickwise.streaming import jobs as J

T0 = dt.datetime(2024, 1, 1, 22, 0)


def feed_rows(spark, prices, load_id, fetched):
    bars = series_bars(spark, prices)
    return bars.select(F.lit(load_id).cast("long").alias("load_id"),
                       F.lit(fetched).cast("timestamp").alias("fetched_at"),
                       "date", "low", "open", "high", "close", "volume", "adj_close",
                       "split_coefficient", "dividend_amount", "symbol")


def scratch():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def test_bar_stream_resumes_without_loss_or_repeats(spark):
    landing, ckpt = scratch() + "/landing", scratch()
    manifest = spark.createDataFrame([], LOAD_MANIFEST)
    newer = feed_rows(spark, {"S": step()}, 2, T0 + dt.timedelta(days=1))
    older = feed_rows(spark, {"S": [p + 1 for p in step()], "R": ramp(240)}, 1, T0)
    store = Store(spark, scratch(), buckets=4)

    # The newer download lands first; the older one lands late, after a restart.
    newer.coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(FEED_BARS).option("maxFilesPerTrigger", 1).parquet(landing)
    J.maintain_bars(stream, manifest, store, ckpt, after_batch=J.refresh_alerts)
    older.coalesce(1).write.mode("append").parquet(landing)
    J.maintain_bars(stream, manifest, store, ckpt, after_batch=J.refresh_alerts)
    J.maintain_bars(stream, manifest, store, ckpt, after_batch=J.refresh_alerts)

    want = B.current_bars(newer.unionByName(older), manifest)
    assert_same_rows(rows_of_spark(store.bars().select(*want.columns)), rows_of_spark(want))
    alerts = cross_events(price_analytics(want))
    assert_same_rows(rows_of_spark(J.alerts(store)), rows_of_spark(alerts))


def test_payload_stream_appends_each_payload_once(spark):
    landing, ckpt, root = scratch() + "/landing", scratch(), scratch()
    # Made-up vendor payloads: one usable, one cut off, one refusal.
    good = json.dumps({"2024-01-02": {"1. open": "1.5", "4. close": "2", "5. adjusted close": "2"},
                       "2024-01-03": {"4. close": "None", "6. volume": ""},
                       "2024-02-30": {"4. close": "3"}})
    rows = [(1, "AAA", T0, "compact", good), (2, "AAA", T0, "compact", good[:20]),
            (3, "BBB", T0, "compact", json.dumps({"Note": "slow down"}))]
    frame = spark.createDataFrame(rows, FEED_PAYLOADS)
    frame.limit(1).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(FEED_PAYLOADS).option("maxFilesPerTrigger", 1).parquet(landing)
    J.ingest_payload_stream(stream, root, ckpt)
    frame.coalesce(1).write.mode("append").parquet(landing)
    J.ingest_payload_stream(stream, root, ckpt)
    got = J.staged_payload_rows(spark, root)
    # Payload 1 landed twice (two files), so its rows appear once per landing.
    assert got.count() == 4
    decoded = P.decode_payloads(frame).collect()
    assert len(decoded) == 2
    assert {r["close"] for r in decoded} == {2.0, None}
    assert sorted((r["load_id"], r["reason"], r["entry"]) for r in P.quarantined_payloads(frame).collect()) == [
        (1, "impossible_date", "2024-02-30"), (2, "invalid", None), (3, "refused", None)]
    audit = {r["load_id"]: r["outcome"] for r in P.classify_payloads(frame).collect()}
    assert audit == {1: "ok", 2: "invalid", 3: "refused"}


def test_download_volume_survives_restarts_and_split_downloads(spark):
    landing, ckpt, root = scratch() + "/landing", scratch(), scratch() + "/volume"
    manifest = spark.createDataFrame([], LOAD_MANIFEST)
    both = feed_rows(spark, {"S": ramp(8)}, 1, T0).unionByName(feed_rows(spark, {"S": ramp(3)}, 2, T0))
    for rows in (both.where("date < '2020-01-05'"), both.where("date >= '2020-01-05'"), feed_rows(spark, {"S": ramp(3)}, 2, T0)):
        rows.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(FEED_BARS).option("maxFilesPerTrigger", 1).parquet(landing)
        query = J.download_volume_stream(stream, manifest, root, ckpt)
        assert not query.lastProgress or not query.lastProgress["stateOperators"]
    assert rows_of_spark(J.download_volume(spark, root)) == [("S", T0.date(), 2, 14)]
