"""Golden and death crosses of two moving averages.

The regime flag is 1 when the fast average is strictly below the slow one and
0 otherwise, including when either is null and on ties. An event is a change
of flag from the previous row: 0 to 1 is a death cross, 1 to 0 a golden cross.
Because the averages are masked during warm-up, a symbol already below gets a
death cross on its first row with a slow average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwise.operators.indicators import series
from tickwise.schemas import DEATH, GOLDEN
from tickwise.session import checkpoint_root


#: What :func:`cross_events` reads of the statistics.
CROSS_COLUMNS = ("date", "symbol", "sma_50", "sma_200")


def regime_flag(fast: str = "sma_50", slow: str = "sma_200") -> Column:
    """1 when fast < slow, else 0 (null averages and ties give 0)."""
    return F.when(F.col(fast) < F.col(slow), F.lit(1)).otherwise(F.lit(0))


def label_change(flag: Column, prior: Column) -> Column:
    """Name the change from ``prior`` to ``flag``; null when there is none."""
    return (F.when((prior == 0) & (flag == 1), F.lit(DEATH))
            .when((prior == 1) & (flag == 0), F.lit(GOLDEN)))


def cross_events(analytics: DataFrame, fast: str = "sma_50", slow: str = "sma_200",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """(date, symbol, event) at every regime change within a symbol.

    ``keep`` names extra columns of ``analytics`` to carry onto each event row.
    """
    flagged = analytics.select("date", "symbol", *keep, regime_flag(fast, slow).alias("_flag"))
    prior = F.lag("_flag").over(series())
    events = (flagged.withColumn("event", label_change(F.col("_flag"), prior))
              .where(F.col("event").isNotNull()))
    return events.select("date", "symbol", "event", *keep)


def confirmed_crosses(analytics: DataFrame, rows: int = 5) -> DataFrame:
    """Crosses that no other cross of the symbol follows within ``rows`` bars, with the date that confirms them.

    A cross with fewer later bars is not confirmed yet. An unconfirmed cross
    still ends the regime before it, so two neighbouring rows of a symbol may
    be of the same kind.
    """
    flagged = _flagged(analytics, "sma_50", "sma_200").withColumn(
        "event", label_change(F.col("_flag"), F.col("_prior")))
    following = F.count("event").over(series().rowsBetween(0, rows))
    judged = flagged.select("date", "symbol", "event", following.alias("_crosses"),
                            F.lead("date", rows).over(series()).alias("confirmed_date"))
    return (judged.where(F.col("event").isNotNull() & (F.col("_crosses") == 1) & F.col("confirmed_date").isNotNull())
            .select("date", "symbol", "event", "confirmed_date"))


def _flagged(analytics: DataFrame, fast: str, slow: str) -> DataFrame:
    """Rows with their regime flag and the flag of the symbol's previous row."""
    flagged = analytics.select("date", "symbol", regime_flag(fast, slow).alias("_flag"))
    return flagged.withColumn("_prior", F.lag("_flag").over(series()))


def previous_in_order(edges: DataFrame, key: str, value: str, slices: int = 64) -> DataFrame:
    """Attach, to every row, ``value`` of the row with the next smaller ``key``.

    A plain ``lag`` over the whole table would run in one task. Instead the rows
    are range-partitioned by key into ``slices`` sorted slices; within a slice
    the lag is an ordinary window, and the first row of each slice takes the
    last value of the preceding non-empty slice from a table with one row per
    slice (so its size is bounded by ``slices``, whatever the data). The slices
    are written once: their bounds are sampled, so a second run of the same plan
    could cut the rows elsewhere.
    """
    checkpoint_root(edges.sparkSession)
    sliced = (edges.repartitionByRange(slices, key)
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    within = Window.partitionBy("_slice").orderBy(key)
    with_lag = sliced.withColumn("_prev", F.lag(value).over(within))
    bounds = (sliced.groupBy("_slice")
              .agg(F.max_by(value, key).alias("_tail"), F.min(key).alias("_head"))
              .withColumn("_prev_tail", F.lag("_tail").over(Window.orderBy("_slice")))
              .select("_slice", "_head", "_prev_tail"))
    joined = with_lag.join(F.broadcast(bounds), "_slice", "left")
    prev = F.when(F.col(key) == F.col("_head"), F.col("_prev_tail")).otherwise(F.col("_prev"))
    return joined.select(*edges.columns, prev.alias(f"prev_{value}"))


def cross_events_carried(analytics: DataFrame, fast: str = "sma_50", slow: str = "sma_200",
                         slices: int = 64) -> DataFrame:
    """Crosses in the legacy form whose previous flag crosses symbol boundaries.

    Rows are ordered by symbol (byte order) then date across all symbols, so a
    symbol's first row is compared with the preceding symbol's last row. Within
    a symbol the events equal :func:`cross_events`; only first rows can differ,
    and those come from one row per symbol, so no window spans the whole table.
    Both parts read the same flagged rows, whose per-symbol partitioning also
    serves the per-symbol summary without another shuffle.
    """
    flagged = _flagged(analytics, fast, slow)
    inner = (flagged.withColumn("event", label_change(F.col("_flag"), F.col("_prior")))
             .where(F.col("event").isNotNull()).select("date", "symbol", "event"))
    edges = flagged.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.min_by("_flag", "date").alias("first_flag"),
        F.max_by("_flag", "date").alias("last_flag"),
    )
    edges = previous_in_order(edges, "symbol", "last_flag", slices)
    boundary = (edges
                .withColumn("event", label_change(F.col("first_flag"), F.col("prev_last_flag")))
                .where(F.col("event").isNotNull())
                .select(F.col("first_date").alias("date"), "symbol", "event"))
    return inner.unionByName(boundary)
