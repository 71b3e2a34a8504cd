"""Merge staged downloads into bars, and the checks around that merge.

A vendor download holds a symbol's whole history (``full``) or its latest 100
bars (``compact``), so one bar arrives in many downloads, restated after each
dividend or split and sometimes still forming during the session. The merge
keeps, per symbol and trading day, the bar of the latest fetch.

Scale notes. The merge is one hash aggregation on ``(symbol, date)``: a key
holds at most one row per download, so even a constantly polled benchmark
symbol spreads over as many reducers as it has trading days, and map-side
partial aggregation folds the repeats before the shuffle. The join to the
download log is on ``load_id``; the log is far smaller than the bars and adaptive
execution broadcasts it only when its measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickwise.functions import closed_day, nan_to_null
from tickwise.schemas import BAR_COLUMNS, PRICE_COLUMNS


def resolve_symbols(feed_bars: DataFrame, load_manifest: DataFrame) -> DataFrame:
    """Staged rows with the symbol the download log requested (else the file's tag).

    NaN prices become null. Columns: load_id, fetched_at, date, the eight
    numbers, symbol, and ``tagged_symbol`` (the symbol as written in the file).
    """
    logged = load_manifest.select("load_id", F.col("symbol").alias("_logged_symbol"))
    joined = feed_bars.join(logged, "load_id", "left")
    return joined.select(
        "load_id", "fetched_at", "date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        F.coalesce("_logged_symbol", "symbol").alias("symbol"),
        F.col("symbol").alias("tagged_symbol"),
    )


def downloads_of(feed_bars: DataFrame, load_manifest: DataFrame, symbol: str | None) -> DataFrame:
    """The staged rows of one symbol's downloads, found before anything is merged.

    Its logged downloads are looked up in the small log, so other rows drop out
    at the scan. Downloads the log lacks are recognised by the symbol in their
    rows, a filter that Parquet applies to whole row groups.
    """
    logged = load_manifest.where(F.col("symbol").isNotNull())
    own = logged.where(F.col("symbol") == F.lit(symbol)).select("load_id")
    unlogged = feed_bars.where(F.col("symbol") == F.lit(symbol)).join(logged.select("load_id"), "load_id", "left_anti")
    return feed_bars.join(own, "load_id", "left_semi").unionByName(unlogged)


def merge_downloads(rows: DataFrame, keep_conflicts: bool = False, keys: tuple[str, ...] = ("symbol", "date")) -> DataFrame:
    """One bar per (symbol, date): the row of the latest fetch, ties to the larger load_id.

    ``rows`` carries load_id, fetched_at, date, symbol and the eight numbers,
    and optionally ``conflict`` (true on a marker row standing for a download
    already known to disagree with itself on that key). Exact repeats in the
    winning download count once; when the winning download holds two
    different rows for the key, the key is left out, or kept as a marker row
    with ``conflict`` true when ``keep_conflicts`` is set, so that merging new
    downloads into a merged table later gives the same result as merging
    everything at once. ``keys`` may add columns that follow from the symbol.

    Both the largest and the smallest row of the winning download come from one
    aggregation: ordering by (fetched_at, load_id, conflict, values) picks the
    winner's largest row, and ordering by the bitwise complement of
    (fetched_at, load_id) followed by the values picks the same download's
    smallest row. They agree exactly when the download holds one distinct row.
    """
    conflict = (F.coalesce(F.col("conflict"), F.lit(False)) if "conflict" in rows.columns
                else F.lit(False))
    values = F.struct(*[F.col(c) for c in PRICE_COLUMNS]).alias("v")
    newest_high = F.max(F.struct(F.col("fetched_at").alias("t"), F.col("load_id").alias("id"),
                                 conflict.alias("c"), values))
    newest_low = F.min(F.struct(
        F.bitwise_not(F.unix_micros("fetched_at")).alias("t"),
        F.bitwise_not(F.col("load_id")).alias("id"),
        values))
    merged = (
        rows.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
        .groupBy(*keys)
        .agg(newest_high.alias("hi"), newest_low.alias("lo"))
        .withColumn("conflict", F.col("hi.c") | ~F.col("hi.v").eqNullSafe(F.col("lo.v")))
    )
    if not keep_conflicts:
        merged = merged.where(~F.col("conflict"))
    out = [F.col(f"hi.v.{c}").alias(c) for c in PRICE_COLUMNS]
    extra = ["conflict"] if keep_conflicts else []
    return merged.select(
        "date", "symbol", *out,
        F.col("hi.id").alias("load_id"), F.col("hi.t").alias("fetched_at"), *extra,
        *[k for k in keys if k not in ("symbol", "date")],
    )


def current_bars(feed_bars: DataFrame, load_manifest: DataFrame) -> DataFrame:
    """The bar table every analytic reads: staged downloads merged, latest fetch winning."""
    return merge_downloads(resolve_symbols(feed_bars, load_manifest))


def stored_bars(bars: DataFrame) -> DataFrame:
    """The ten stored columns of a bar table, in stored order."""
    return bars.select(*BAR_COLUMNS)


def restated_bars(feed_bars: DataFrame, load_manifest: DataFrame) -> DataFrame:
    """Keys whose adjusted close differs between rows: restatements and corrections.

    A key's rows are brought together first. Its different downloads and values, a
    handful, are then counted as sets, so no task holds those of a whole input file.
    """
    rows = (resolve_symbols(feed_bars, load_manifest)
            .where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
            .select("symbol", "date", "load_id", "adj_close", "fetched_at").repartition("symbol", "date"))
    per_key = rows.groupBy("symbol", "date").agg(
        F.size(F.collect_set("load_id")).cast("long").alias("n_downloads"),
        # Adding zero makes -0.0 and 0.0 one value.
        F.size(F.collect_set(F.col("adj_close") + F.lit(0.0))).cast("long").alias("n_values"),
        F.min("adj_close").alias("min_adj_close"),
        F.max("adj_close").alias("max_adj_close"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_key.where(F.col("n_values") >= 2)


# Quarantine rules in the order they are checked; a row reports the first it breaks.
VALIDATION_RULES = (
    "null_symbol", "symbol_mismatch", "null_date", "closed_day",
    "conflicting_duplicate", "missing_price", "non_positive_price", "high_below_low",
)


def validate_bars(feed_bars: DataFrame, load_manifest: DataFrame) -> DataFrame:
    """Distinct staged rows that break a rule, each with the first rule it breaks."""
    logged = load_manifest.select("load_id", F.col("symbol").alias("_logged_symbol"))
    distinct_rows = feed_bars.distinct()
    same_key = Window.partitionBy("load_id", "date")
    rows = (distinct_rows.join(logged, "load_id", "left")
            .withColumn("_rows_for_key", F.count(F.lit(1)).over(same_key)))

    def missing(c):
        return F.col(c).isNull() | F.isnan(c)

    checks = [
        ("null_symbol", F.col("symbol").isNull()),
        ("symbol_mismatch", F.col("_logged_symbol").isNotNull()
         & (F.col("_logged_symbol") != F.col("symbol"))),
        ("null_date", F.col("date").isNull()),
        ("closed_day", closed_day("date")),
        ("conflicting_duplicate", F.col("_rows_for_key") > 1),
        ("missing_price", missing("adj_close") | missing("close")),
        ("non_positive_price", (F.col("adj_close") <= 0) | (F.col("close") <= 0)),
        ("high_below_low", F.col("high") < F.col("low")),
    ]
    reason = F.lit(None).cast("string")
    for name, test in reversed(checks):
        reason = F.when(F.coalesce(test, F.lit(False)), F.lit(name)).otherwise(reason)
    return (rows.select("load_id", "symbol", "date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def replace_symbol_history(feed_bars: DataFrame, load_manifest: DataFrame) -> DataFrame:
    """Each symbol's rows from its latest complete full download only.

    A download qualifies when the log lists it as ``full`` with status ``ok`` and
    at least one dated row of it is staged; its fetch time is that of its staged
    rows, since the log may lack it. Per symbol the newest qualifying download
    (fetched_at, then load_id) is chosen, then its rows are merged like current
    bars: repeats once, conflicting dates left out. Columns: the stored columns,
    load_id and fetched_at.
    """
    qualifying = (load_manifest.where((F.col("output_size") == "full") & (F.col("status") == "ok"))
                  .select("load_id", F.col("symbol").alias("_chosen_symbol")))
    staged = (feed_bars.where(F.col("date").isNotNull())
              .groupBy("load_id").agg(F.max("fetched_at").alias("fetched_at")))
    chosen = (staged.join(qualifying, "load_id").groupBy("_chosen_symbol")
              .agg(F.max(F.struct("fetched_at", "load_id")).alias("pick"))
              .select(F.col("pick.load_id").alias("load_id")))
    rows = resolve_symbols(feed_bars.join(chosen, "load_id", "left_semi"), load_manifest)
    return merge_downloads(rows).select(*BAR_COLUMNS, "load_id", "fetched_at")


def delete_symbols(bars: DataFrame, tracked_symbols: DataFrame) -> DataFrame:
    """Bars of every symbol except those taken off the watchlist (exact text match)."""
    removed = tracked_symbols.where(F.col("removed_at").isNotNull()).select("symbol")
    return stored_bars(bars.join(removed, "symbol", "left_anti"))
