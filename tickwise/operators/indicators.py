"""Rolling statistics over each symbol's bars.

Time is counted in rows (trading days): offsets and frames are positional and
gaps are never filled. A frame named ``n`` spans ``n + 1`` rows, the row itself
and ``n`` neighbours; frames shrink at the ends of a series. Null prices are
skipped by the aggregates but still occupy rows.

Every statistic belongs to a series: ``partitionBy(symbol).orderBy(date)``. All
of them share one partitioning, so the whole table is shuffled once. A symbol holds at most one bar per trading day, so a window partition
is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tickwise.functions import ratio
from tickwise.operators.frames import series_statistics
from tickwise.schemas import ANALYTICS_COLUMNS, FRAMES, OFFSETS


def series() -> Window:
    """Each symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def later_bars() -> Window:
    """The rows after the current one, the last row of the series first."""
    return (Window.partitionBy("symbol").orderBy(F.col("date").desc())
            .rowsBetween(Window.unboundedPreceding, -1))


def bar_index() -> Column:
    """1-based position of the bar within its symbol."""
    return F.row_number().over(series())


def trailing(n: int) -> Window:
    """The n + 1 rows ending at the current row."""
    return series().rowsBetween(-n, 0)


def forward(n: int) -> Window:
    """The n + 1 rows starting at the current row."""
    return series().rowsBetween(0, n)


def offset_columns(price: str = "adj_close", offsets=OFFSETS) -> list[Column]:
    p = F.col(price)
    return ([F.lag(p, k).over(series()).alias(f"{price}_lag_{k}") for k in offsets]
            + [F.lead(p, k).over(series()).alias(f"{price}_lead_{k}") for k in offsets])


def price_offsets(bars: DataFrame) -> DataFrame:
    """Prices 1, 5, 10 and 20 rows before and after every bar."""
    return bars.select("date", "symbol", "adj_close", *offset_columns())


def frame_statistics(price: str = "adj_close", frames=FRAMES) -> dict[str, Column]:
    """min, max, mean and sample deviation over trailing and forward frames, as plain windows.

    Spark re-aggregates a sliding frame for every row; :func:`running_frame_statistics`
    gives the same values much faster.
    """
    p = F.col(price)
    stats = {}
    for direction, frame in (("lag", trailing), ("lead", forward)):
        for n in frames:
            w = frame(n)
            stats[f"min_{direction}_{n}"] = F.min(p).over(w)
            stats[f"max_{direction}_{n}"] = F.max(p).over(w)
            stats[f"mean_{direction}_{n}"] = F.avg(p).over(w)
            stats[f"std_{direction}_{n}"] = F.stddev_samp(p).over(w)
    return stats


# Running sums of prices are exact decimals, wide enough for every row of a series.
PRICE_DECIMAL = T.DecimalType(26, 14)
def trailing_means(df: DataFrame, lengths, price: str = "adj_close") -> DataFrame:
    """Add ``_mean_n``: the mean of the non-null prices over the n + 1 rows ending at each row.

    Computed as the difference of two exact running sums, constant work per row.
    """
    p = F.col(price)
    running = series().rowsBetween(Window.unboundedPreceding, 0)
    sums = df.select("*", F.sum(p.cast(PRICE_DECIMAL)).over(running).alias("_rs"),
                     F.count(p).over(running).alias("_rc"))
    means = []
    for n in lengths:
        d1 = F.col("_rs") - F.coalesce(F.lag("_rs", n + 1).over(series()), F.lit(0).cast(PRICE_DECIMAL))
        c = F.col("_rc") - F.coalesce(F.lag("_rc", n + 1).over(series()), F.lit(0))
        means.append(F.when(c > 0, (d1 / c.cast(T.DecimalType(10, 0))).cast(T.DoubleType())).alias(f"_mean_{n}"))
    return sums.select(*df.columns, *means)


def running_frame_statistics(df: DataFrame, price: str = "adj_close", frames=FRAMES, offsets=(), wanted: Collection[str] | None = None,
                             within: tuple[str, ...] = (), only: str | None = None) -> DataFrame:
    """Add min, max, mean and sample deviation over trailing and forward frames.

    Each symbol's rows are gathered into one array, bounded by its trading days, and
    the statistics of many symbols are worked out together
    (:mod:`tickwise.operators.frames`). With ``offsets``, the row's position in its
    series (``_row``, from 1) and the prices that many rows before and after it follow.
    A filter on the symbol still reaches the scan.

    ``wanted`` names the new columns to work out, by default all. ``within`` names
    columns that follow from the symbol: the rows then come in ranges of these, ready
    to be written by them. With ``only``, rows where that column is false count in the
    statistics of others, but are left out of the result.
    """
    keys = [*within, "symbol"]
    columns = [c for c in df.columns if c not in keys]
    bars = T.StructType([df.schema[c] for c in columns])
    with_statistics = series_statistics(bars, price, tuple(frames), tuple(offsets), wanted, only)
    together = df.repartitionByRange(*keys) if within else df.repartition("symbol")
    gathered = together.groupBy(*keys).agg(F.collect_list(F.struct(*columns)).alias("_bars"))
    rows = gathered.select(*keys, with_statistics("_bars").alias("_bars")).select(*keys, F.inline("_bars"))
    return rows.select(*df.columns, *[c for c in rows.columns if c not in df.columns])


#: The frame statistics behind the masked and combined columns.
SOURCES = {"sma_20": ("mean_lag_20",), "std_20": ("std_lag_20",), "sma_50": ("mean_lag_50",),
           "sma_200": ("mean_lag_200",), "bb_perc_20": ("mean_lag_20", "std_lag_20")}


def price_analytics(bars: DataFrame, exact_frames: bool = False, columns: Collection[str] = tuple(ANALYTICS_COLUMNS),
                    within: tuple[str, ...] = (), only: str | None = None) -> DataFrame:
    """The 40-column statistics table, one row per bar.

    ``sma_n`` and ``std_20`` equal the trailing mean and deviation but are null
    on a symbol's first n rows. ``bb_perc_20`` is (p - mean_lag_20) / 2 times
    std_lag_20, computed from the unmasked values, so it is non-null from row 2.

    The frame statistics come from :func:`running_frame_statistics`;
    ``exact_frames=True`` evaluates them as plain sliding windows instead, which is
    slower but re-aggregates each frame.

    ``columns`` names the columns to return; statistics that none of them needs are
    not worked out. For ``within``, whose columns are returned too, and ``only`` see
    :func:`running_frame_statistics`.
    """
    base = bars.select("date", "adj_close", "symbol", *within, *([only] if only else []))
    if exact_frames:
        framed = base.select("*", *[c.alias(name) for name, c in frame_statistics().items()])
        staged = framed.select("*", bar_index().alias("_row"), *offset_columns())
        staged = staged.where(only) if only else staged
    else:
        wanted = {"_row", *columns, *(s for c in columns for s in SOURCES.get(c, ()))}
        staged = running_frame_statistics(base, offsets=OFFSETS, wanted=wanted, within=within, only=only)
    row = F.col("_row")
    derived = {
        "sma_20": F.when(row > 20, F.col("mean_lag_20")),
        "std_20": F.when(row > 20, F.col("std_lag_20")),
        "sma_50": F.when(row > 50, F.col("mean_lag_50")),
        "sma_200": F.when(row > 200, F.col("mean_lag_200")),
        "bb_perc_20": (F.col("adj_close") - F.col("mean_lag_20")) / 2 * F.col("std_lag_20"),
    }
    return staged.select(*[derived[c].alias(c) if c in derived else F.col(c)
                           for c in (*columns, *within)])


def exact_moving_average(bars: DataFrame, days: int = 200, price: str = "adj_close") -> DataFrame:
    """Mean of exactly ``days`` rows ending at each bar; null on the first ``days`` rows."""
    mean = F.avg(price).over(series().rowsBetween(1 - days, 0))
    return bars.select(
        "symbol", "date", price,
        F.when(bar_index() > days, mean).alias(f"ma_{days}"),
    )


def trailing_volatility(analytics: DataFrame) -> DataFrame:
    """norm_vol_20 = std_20 / sma_20 from the masked columns; null where undefined."""
    return analytics.select("symbol", "date", ratio("std_20", "sma_20").alias("norm_vol_20"))
