"""Bars put together from several downloads, and every state a bar has had.

A merged bar takes all its values from the latest download, glitches included.
``repaired_bars`` looks back for the newest plausible prices instead, and
``bar_versions`` keeps what each fetch changed.

Both deal the staged rows out once by (symbol, date). All later steps group or
order within that key, so they run on the same partitions; a constantly polled
symbol spreads over as many tasks as it has trading days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwise.functions import closed_day
from tickwise.operators.audits import own_adjusted_close
from tickwise.operators.bars import resolve_symbols
from tickwise.schemas import BAR_COLUMNS, PRICE_COLUMNS

QUOTED = ("low", "open", "high", "close")
COUNTED = ("volume", "split_coefficient", "dividend_amount")


def keyed_rows(feed_bars: DataFrame, load_manifest: DataFrame) -> DataFrame:
    """Staged rows with a symbol and a date, dealt out by both."""
    rows = resolve_symbols(feed_bars, load_manifest)
    return rows.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).repartition("symbol", "date")


def plausible() -> Column:
    """Four prices above 0, open and close between low and high."""
    positive = reduce(Column.__and__, [F.col(c) > 0 for c in QUOTED])
    return F.coalesce(positive & F.col("open").between(F.col("low"), F.col("high"))
                      & F.col("close").between(F.col("low"), F.col("high")), F.lit(False))


def repaired_bars(feed_bars: DataFrame, load_manifest: DataFrame) -> DataFrame:
    """One bar per symbol and trading day from the newest download with plausible prices for it.

    A download that gives a key different low, open, high or close values is
    ignored for that key, and rows on closed days are dropped. Volume, split and
    dividend come each from the newest download that has them. The adjusted
    close is recomputed from the repaired closes, splits and dividends. Prices,
    load_id and adjusted close are null where no download is plausible;
    ``from_newest`` tells whether the prices come from the last download of the key.
    """
    quotes = F.struct(*QUOTED)
    downloads = (
        keyed_rows(feed_bars, load_manifest).where(~closed_day("date"))
        .groupBy("symbol", "date", "load_id")
        .agg(F.max("fetched_at").alias("fetched_at"), F.max(quotes).alias("quotes"),
             F.min(quotes).eqNullSafe(F.max(quotes)).alias("sure"),
             *[F.max(c).alias(c) for c in COUNTED])
        .select("symbol", "date", "fetched_at", "load_id", "sure", "quotes.*", *COUNTED)
    )

    def newest(condition: Column, *values: str) -> Column:
        return F.max(F.when(condition, F.struct("fetched_at", "load_id", *values)))

    sure = F.col("sure")
    merged = downloads.groupBy("symbol", "date").agg(
        newest(F.lit(True)).alias("last"),
        newest(sure & plausible(), *QUOTED).alias("quotes"),
        *[newest(sure & F.col(c).isNotNull(), c).alias(c) for c in COUNTED],
        F.bool_or("sure").alias("held"),
    ).where("held")
    bars = merged.select(
        "date", "symbol", *[F.col(f"quotes.{c}").alias(c) for c in QUOTED],
        *[F.col(f"{c}.{c}").alias(c) for c in COUNTED], F.col("quotes.load_id").alias("load_id"),
        F.coalesce(F.col("quotes.load_id") == F.col("last.load_id"), F.lit(False)).alias("from_newest"))
    return own_adjusted_close(bars, "adj_close").select(*BAR_COLUMNS, "load_id", "from_newest")


def bar_versions(feed_bars: DataFrame, load_manifest: DataFrame) -> DataFrame:
    """Every state of every bar with the span of time in which it was the current one.

    The rows valid at an instant (valid_from <= t, valid_to null or later) are
    the current bars of the downloads fetched by then; rows without valid_to are
    today's. Only the last download of each fetch time counts, and one that
    disagrees with itself on a key hides the bar until the next fetch. Two
    passes in fetch order find where values change and when the next change is.
    """
    values = F.struct(*PRICE_COLUMNS)
    fetches = (
        keyed_rows(feed_bars, load_manifest)
        .groupBy("symbol", "date", "fetched_at", "load_id")
        .agg(F.max(values).alias("high"), F.min(values).alias("low"))
        .groupBy("symbol", "date", "fetched_at")
        .agg(F.max(F.struct("load_id", F.when(F.col("high").eqNullSafe(F.col("low")), F.col("high")).alias("bar"))).alias("last"))
        .select("symbol", "date", "fetched_at", F.col("last.bar").alias("bar"))
    )
    in_order = Window.partitionBy("symbol", "date").orderBy("fetched_at")
    changes = (fetches.withColumn("before", F.lag("bar").over(in_order))
               .where(~F.col("bar").eqNullSafe(F.col("before"))))
    spans = changes.withColumn("valid_to", F.lead("fetched_at").over(in_order)).where(F.col("bar").isNotNull())
    return spans.select("date", "symbol", "bar.*", F.col("fetched_at").alias("valid_from"), "valid_to")
