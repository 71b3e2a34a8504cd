"""How risky each symbol is, and how crosses did compared with the market.

The market is one symbol, so its price on each date is a table with one row per
trading day. That bounds its size whatever the number of symbols, and it is
sent to every task instead of shuffling all bars by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwise.functions import nan_to_null, ratio
from tickwise.operators.crosses import cross_events
from tickwise.operators.indicators import bar_index, price_analytics, series

#: Prices whose relative difference is smaller count as equal.
EQUAL_WITHIN = 1e-9


def with_market(bars: DataFrame, market: str) -> DataFrame:
    """Add market_price, the adjusted close of symbol ``market`` on the same date (null if it has none)."""
    prices = bars.where(F.col("symbol") == market).select("date", F.col("adj_close").alias("market_price"))
    return bars.join(F.broadcast(prices), "date", "left")


def symbol_risk_report(bars: DataFrame, market: str) -> DataFrame:
    """Volatility, dependence on the market, and the worst fall from a peak with its dates, per symbol.

    Bars without a positive adjusted close are skipped. Returns are from bar to
    bar; the market's return is taken between the same two dates. Beta is the
    slope of the symbol's returns on the market's, with intercept.
    """
    priced = with_market(bars.where(F.col("adj_close") > 0).select("symbol", "date", "adj_close"), market)
    price, whole = F.col("adj_close"), Window.partitionBy("symbol")

    def change(c: str) -> Column:
        return F.col(c) / F.lag(c).over(series()) - 1

    def reaches(level: Column) -> Column:
        return price >= level * (1 - EQUAL_WITHIN)

    steps = priced.select("symbol", "date", "adj_close", change("adj_close").alias("ret"), change("market_price").alias("mkt"),
                          F.max("adj_close").over(series()).alias("_high"))
    falls = steps.withColumn("_left", price / F.col("_high")).withColumn("_least", F.min("_left").over(whole))
    falls = falls.withColumn(
        "_trough", F.min(F.when((F.col("_left") <= F.col("_least") * (1 + EQUAL_WITHIN))
                                & (F.col("_least") < 1 - EQUAL_WITHIN), F.col("date"))).over(whole))
    falls = falls.withColumn("_peak", F.max(F.when(F.col("date") == F.col("_trough"), F.col("_high"))).over(whole))
    both = F.col("ret").isNotNull() & F.col("mkt").isNotNull()
    enough = F.count_if(both) >= 2
    return falls.groupBy("symbol").agg(
        F.count("ret").alias("n_returns"),
        F.stddev_samp("ret").alias("volatility"),
        F.when(enough, nan_to_null(F.regr_slope("ret", "mkt"))).alias("beta"),
        F.when(enough, nan_to_null(F.corr(F.when(both, F.col("ret")), F.when(both, F.col("mkt"))))).alias("correlation"),
        F.when(F.max("_trough").isNotNull(), F.max("_least") - 1).otherwise(F.lit(0.0)).alias("max_drawdown"),
        F.min(F.when(reaches(F.col("_peak")), F.col("date"))).alias("peak_date"),
        F.max("_trough").alias("trough_date"),
        F.min(F.when(reaches(F.col("_peak")) & (F.col("date") > F.col("_trough")), F.col("date"))).alias("recovered_date"),
    )


def cross_excess_returns(bars: DataFrame, market: str, rows: int = 20) -> DataFrame:
    """The mean price path around golden and death crosses, and what of it exceeds the market's.

    For each cross and each offset of up to ``rows`` bars, the price is divided
    by that of the cross, and so is the market's price on the same two dates.
    Crosses ask for the numbered bars they need, so the join is as large as the
    crosses with their offsets, not as their symbols' histories. The market
    symbol's own crosses are left out.
    """
    numbered = with_market(bars.select("symbol", "date", "adj_close"), market).where(F.col("symbol") != market)
    numbered = numbered.withColumn("_row", bar_index())
    crosses = cross_events(price_analytics(bars.where(F.col("symbol") != market)))
    at_cross = crosses.join(numbered, ["symbol", "date"]).select(
        "symbol", "event", F.col("adj_close").alias("_price"), F.col("market_price").alias("_market"), "_row",
        F.explode(F.sequence(F.lit(-rows), F.lit(rows))).alias("row_offset"))
    wanted = at_cross.withColumn("_row", F.col("_row") + F.col("row_offset"))
    paths = wanted.join(numbered, ["symbol", "_row"]).select(
        "event", "row_offset", ratio("adj_close", "_price").alias("r"), ratio("market_price", "_market").alias("m"))
    excess = F.col("r") - F.col("m")
    summed = paths.where(F.col("r").isNotNull()).groupBy("event", "row_offset")
    return summed.agg(
        F.count("r").alias("n_events"), F.avg("r").alias("mean_return"), F.count(excess).alias("n_excess"),
        F.avg(excess).alias("mean_excess"), F.stddev_samp(excess).alias("std_excess"))


def trend_portfolio(bars: DataFrame) -> DataFrame:
    """Daily growth and falls of holding every symbol but those in a downtrend, beside holding all of them.

    A symbol counts once its previous bar has both averages, and is held unless
    its fast average was below the slow one there, so no day's price decides
    whether that day is held. All counted symbols weigh the same each day. Only
    one row per trading day is put in a single order.
    """
    analytics = price_analytics(bars.where(F.col("adj_close") > 0))

    def before(c: str) -> Column:
        return F.lag(c).over(series())

    steps = analytics.select("date", (F.col("adj_close") / before("adj_close") - 1).alias("ret"),
                             (before("sma_50") >= before("sma_200") * (1 - EQUAL_WITHIN)).alias("held"))
    daily = steps.where(F.col("held").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.count_if("held").alias("n_held"),
        F.coalesce(F.avg(F.when(F.col("held"), F.col("ret"))), F.lit(0.0)).alias("portfolio_return"),
        F.avg("ret").alias("market_return"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    kinds = ("portfolio", "market")
    valued = daily.select("*", *[F.product(1 + F.col(f"{k}_return")).over(so_far).alias(f"{k}_value") for k in kinds])
    return valued.select("*", *[(F.col(f"{k}_value") / F.greatest(F.max(f"{k}_value").over(so_far), F.lit(1.0)) - 1).alias(f"{k}_drawdown")
                                for k in kinds])
