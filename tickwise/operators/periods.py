"""Volumes and prices that stay comparable over years: restated for splits, and rolled up by week and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwise.functions import nan_to_null
from tickwise.operators.indicators import later_bars, trailing


def with_split_factor(bars: DataFrame) -> DataFrame:
    """Add split_factor, the product of all later splits, and adj_volume, the volume in today's shares.

    A bar's own split is not part of it, since that day's volume is already in
    new shares. Missing coefficients and those not above 0 count as 1.
    """
    split = nan_to_null("split_coefficient")
    factor = F.product(F.when(split > 0, split).otherwise(F.lit(1.0))).over(later_bars())
    return (bars.withColumn("split_factor", F.coalesce(factor, F.lit(1.0)))
            .withColumn("adj_volume", nan_to_null("volume") * F.col("split_factor")))


def split_adjusted_volume(bars: DataFrame) -> DataFrame:
    """Each bar's volume restated for later splits, with its mean over the 21 rows ending there."""
    restated = with_split_factor(bars.select("symbol", "date", "volume", "split_coefficient"))
    return restated.select("symbol", "date", "volume", "split_factor", "adj_volume",
                           F.avg("adj_volume").over(trailing(20)).alias("mean_volume_20"))


def period_bars(bars: DataFrame) -> DataFrame:
    """Weekly and monthly bars of every symbol on the adjusted price scale.

    Open, high and low are scaled as the adjusted close is to the close, and
    volumes are restated for later splits. Bars without a positive adjusted
    close are left out after their splits have counted. A week belongs to its
    Monday, also across months and years. The few rows of a period are summed up
    before they are shuffled.
    """
    scale = F.col("adj_close") / F.col("close")
    daily = with_split_factor(bars).where(F.col("adj_close") > 0).select(
        "symbol", "date", F.col("adj_close").alias("close"), "adj_volume",
        *[(F.col(c) * scale).alias(c) for c in ("open", "high", "low")],
        F.explode(F.array(*[F.struct(F.lit(name).alias("period"), F.trunc("date", name).alias("period_start"))
                            for name in ("week", "month")])).alias("in"))
    return daily.groupBy("symbol", "in.period", "in.period_start").agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("adj_volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )
