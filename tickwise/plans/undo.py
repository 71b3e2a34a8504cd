"""Take a faulty refresh run back out of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwise.operators import bars as B
from tickwise.plans.store import BAR_STATE, Store
from tickwise.schemas import PRICE_COLUMNS
from tickwise.session import work_dir


def latest_run_downloads(refresh_runs: DataFrame, load_manifest: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """The load_ids of the run that started last among those with staged rows (ties: the larger run_id)."""
    landed = load_manifest.join(feed_bars.select("load_id"), "load_id", "left_semi").select("run_id", "load_id")
    latest = (refresh_runs.join(landed, "run_id", "left_semi")
              .agg(F.max(F.struct("started_at", "run_id")).alias("run")).select(F.col("run.run_id").alias("run_id")))
    return landed.join(latest, "run_id", "left_semi").select("load_id")


def undo_downloads(store: Store, feed_bars: DataFrame, load_manifest: DataFrame, downloads: DataFrame) -> DataFrame:
    """Make the stored bars what they would be without some downloads, and the stored analytics follow.

    Only the symbols of those downloads are merged again, from their other
    staged rows. Returns a row for each bar that changed: ``removed``,
    ``restored`` to earlier values, or ``added`` because only the downloads'
    own contradiction had hidden it. A second call finds nothing to change.
    """
    rows = B.resolve_symbols(feed_bars, load_manifest)
    symbols = (rows.join(downloads, "load_id", "left_semi").where(F.col("symbol").isNotNull())
               .select("symbol").distinct().checkpoint())
    others = rows.join(downloads, "load_id", "left_anti").join(symbols, "symbol", "left_semi")
    after, parts = store.merged_bars(others)
    values = F.struct(*PRICE_COLUMNS)
    old = store.bars_of(symbols).select("symbol", "date", values.alias("old"))
    new = after.where(~F.col("conflict")).select("symbol", "date", values.alias("new"))
    change = (F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("restored"))
    changes = (old.join(new, ["symbol", "date"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
               .select("symbol", "date", change.alias("change"), *[F.col(f"new.{c}").alias(c) for c in PRICE_COLUMNS]))
    path = work_dir(store.spark, "undone-bars")
    changes.write.parquet(path)
    changes = store.spark.read.schema(changes.schema).parquet(path)
    if not changes.isEmpty():
        store.swap_bars(symbols, parts)
        store.replace_analytics_of(changes.select("symbol").distinct())
    else:
        store.versioned("bars", BAR_STATE).discard([p for folders in parts.values() for p in folders])
    return changes
