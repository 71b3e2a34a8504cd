"""Streaming maintenance of bars, alerts, quotes, payload ingestion and download volume."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F, types as T

from tickwise.operators import bars as B
from tickwise.operators.audits import latest_quotes
from tickwise.operators.crosses import CROSS_COLUMNS, cross_events
from tickwise.operators.indicators import price_analytics
from tickwise.operators.market import utc_date
from tickwise.plans.store import Store, read_or_empty
from tickwise.schemas import CURRENT_BARS, EVENTS
from tickwise.sources import payloads as P

QUOTES = T.StructType([
    T.StructField("symbol", T.StringType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("close", T.DoubleType(), True),
    T.StructField("adj_close", T.DoubleType(), True),
    T.StructField("volume", T.DoubleType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("prev_adj_close", T.DoubleType(), True),
    T.StructField("day_return", T.DoubleType(), True),
])

ALERTS = T.StructType([EVENTS["symbol"], EVENTS["date"], EVENTS["event"]])

VOLUME_LOG = T.StructType([
    T.StructField("symbol", T.StringType(), True),
    T.StructField("fetch_day", T.DateType(), True),
    T.StructField("load_id", T.LongType(), True),
    T.StructField("n_rows", T.LongType(), True),
    T.StructField("batch_id", T.LongType(), True),
])


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def maintain_bars(stream: DataFrame, load_manifest: DataFrame, store: Store, checkpoint: str,
                  after_batch: Callable[[Store, DataFrame], None] | None = None,
                  available_now: bool = True):
    """Upsert each batch of staged rows into the bar table (latest fetch wins, whatever the order).

    ``after_batch`` receives the store and the symbols whose bars the batch
    changed, for views that are recomputed per symbol; a replayed batch
    changes nothing and recomputes nothing.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = B.resolve_symbols(batch, load_manifest).where(F.col("symbol").isNotNull())
        if after_batch is None:
            store.upsert_bars(rows)
            return
        changed = store.upsert_bars(rows, changed_symbols=True)
        if not changed.isEmpty():
            after_batch(store, changed)

    return _run(stream, handle, checkpoint, available_now)


def refresh_alerts(store: Store, touched: DataFrame) -> None:
    """Recompute the crosses of the touched symbols and swap their alerts as a whole."""
    bars = store.bars_of(touched)
    store.replace_symbol_rows("alerts", ALERTS, touched, cross_events(price_analytics(bars, columns=CROSS_COLUMNS)))


def refresh_quotes(store: Store, touched: DataFrame) -> None:
    """Recompute the quote of each touched symbol from its current bars."""
    bars = store.bars_of(touched)
    store.replace_symbol_rows("quotes", QUOTES, touched, latest_quotes(bars))


def alerts(store: Store) -> DataFrame:
    return store.table("alerts", ALERTS).select("date", "symbol", "event")


def quotes(store: Store) -> DataFrame:
    return store.table("quotes", QUOTES)


def ingest_payload_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Decode each batch of landed payloads; rows and quarantine go to the batch's own partition.

    A replayed batch overwrites its partition, so each payload's rows land exactly once.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        decoded = P.decode_payloads(batch).withColumn("batch_id", F.lit(epoch_id))
        quarantine = P.quarantined_payloads(batch).withColumn("batch_id", F.lit(epoch_id))
        for frame, name in ((decoded, "staged"), (quarantine, "quarantine")):
            (frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{root}/{name}"))

    return _run(stream, handle, checkpoint, available_now)


def staged_payload_rows(spark, root: str) -> DataFrame:
    schema = T.StructType([*CURRENT_BARS.fields, T.StructField("batch_id", T.LongType(), True)])
    return read_or_empty(spark, f"{root}/staged", schema).drop("batch_id")


def download_volume_stream(stream: DataFrame, load_manifest: DataFrame, root: str,
                           checkpoint: str, available_now: bool = True):
    """Log how many rows of each download every batch brings; :func:`download_volume` adds them up.

    The stream keeps no state: a download whose rows come in several batches is
    recognised when the log is read, where it is a row per batch. A replayed
    batch overwrites its own partition, and no lateness limit drops rows.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = B.resolve_symbols(batch, load_manifest).where(F.col("symbol").isNotNull())
        counts = (rows.groupBy("symbol", utc_date("fetched_at").alias("fetch_day"), "load_id")
                  .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("batch_id", F.lit(epoch_id).cast("long")))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(root))

    return _run(stream, handle, checkpoint, available_now)


def download_volume(spark, root: str) -> DataFrame:
    """Downloads and landed rows per symbol and UTC fetch day, over all batches so far."""
    per_download = (read_or_empty(spark, root, VOLUME_LOG)
                    .groupBy("symbol", "fetch_day", "load_id").agg(F.sum("n_rows").alias("n_rows")))
    return per_download.groupBy("symbol", "fetch_day").agg(
        F.count("load_id").alias("n_downloads"), F.sum("n_rows").alias("n_rows"))
