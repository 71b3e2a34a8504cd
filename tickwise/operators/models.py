"""Learned views of the crosses and bars, trained with Spark ML (distributed, no driver-side data).

Every model is trained on the past and applied to the future: rows are split
at a date quantile of the data, and rows whose outcome was only known later are
held back, so nothing of the scoring period leaks into training. Rows without
all features are returned without a score. Features are trailing statistics only; labels look
forward.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwise.functions import ratio
from tickwise.operators.crosses import cross_events
from tickwise.operators.indicators import series
from tickwise.schemas import GOLDEN
from tickwise.session import checkpoint_root, work_dir


def _materialise(df: DataFrame) -> DataFrame:
    """Write the model input once to the shared checkpoint folder; training iterates over it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _saved(df: DataFrame) -> DataFrame:
    """Write a large model input once, by column, so that every later pass reads only what it needs."""
    path = work_dir(df.sparkSession, "model-input")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _quantile(df: DataFrame, share: float) -> DataFrame:
    """One row with the date below which ``share`` of the rows fall."""
    return df.agg(F.date_from_unix_date(F.percentile_approx(F.unix_date("date"), share, 10000)))


def _split_date(df: DataFrame, share: float) -> Column:
    """The date below which ``share`` of the rows fall, as a scalar subquery."""
    return _quantile(df, share).scalar()


def _day() -> Column:
    """The date as a number; a bar without one comes first in its series."""
    return F.coalesce(F.unix_date("date"), F.lit(-(1 << 31)))


def _known_before(bars: DataFrame, cutoff: Column, rows: int) -> DataFrame:
    """Per symbol (``_of``) the last day whose bar has ``rows`` later ones before ``cutoff`` (``_known_to``).

    Only the days are shuffled to find it, not the bars.
    """
    days = bars.where(_day() < F.unix_date(cutoff)).groupBy(F.col("symbol").alias("_of")).agg(F.sort_array(F.collect_list(_day()), asc=False).alias("_days"))
    return _saved(days.select("_of", F.get("_days", F.lit(rows)).alias("_known_to")))


def trailing_features(p: str = "adj_close") -> dict[str, Column]:
    """Scale-free trailing features of a bar, from the statistics table."""
    return {
        "f_ret_1": ratio(p, "adj_close_lag_1"),
        "f_ret_5": ratio(p, "adj_close_lag_5"),
        "f_ret_20": ratio(p, "adj_close_lag_20"),
        "f_trend_20_50": ratio("mean_lag_20", "mean_lag_50"),
        "f_trend_50_200": ratio("mean_lag_50", "mean_lag_200"),
        "f_vol_20": ratio("std_lag_20", "mean_lag_20"),
        "f_vol_50": ratio("std_lag_50", "mean_lag_50"),
        "f_range_20": ratio(F.col("max_lag_20") - F.col("min_lag_20"), p),
        "f_pos_200": ratio(F.col(p) - F.col("min_lag_200"), F.col("max_lag_200") - F.col("min_lag_200")),
    }


def _complete(names: list[str]) -> Column:
    """True where all the named features are numbers."""
    return F.forall(F.array(*names), lambda x: x.isNotNull() & ~F.isnan(x))


def _split(learned_from: Column, cutoff: Column, later: str) -> Column:
    """'train', 'held_back' (before the split date, but not learned from) or ``later``."""
    return F.when(F.col("date") >= cutoff, F.lit(later)).when(learned_from, F.lit("train")).otherwise(F.lit("held_back"))


def _with_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    feats = trailing_features()
    return df.select("*", *[c.alias(n) for n, c in feats.items()]), list(feats)


def cross_outcome_model(analytics: DataFrame, train_share: float = 0.8, horizon: int = 20) -> DataFrame:
    """Probability that the price is higher ``horizon`` rows after each cross.

    A logistic regression on trailing features and the cross kind is trained
    on crosses whose outcome was known before the split date; every cross with
    all features is scored. Columns: date, symbol, event, split ('train',
    'held_back' or 'recent'), up (the known outcome, null when not yet known),
    prob_up and predicted_up.
    """
    rows, names = _with_features(analytics.withColumn(
        "_up", F.when(F.col(f"adj_close_lead_{horizon}").isNotNull() & F.col("adj_close").isNotNull(),
                      (F.col(f"adj_close_lead_{horizon}") > F.col("adj_close")).cast("int")))
        .withColumn("_known", F.lead("date", horizon).over(series())))
    crosses = cross_events(rows, keep=("_up", "_known", *names))
    crosses = crosses.withColumn("f_golden", (F.col("event") == GOLDEN).cast("double"))
    names = [*names, "f_golden"]
    crosses = _materialise(crosses.withColumn("_complete", _complete(names)))
    usable = crosses.where("_complete")
    cutoff = _split_date(usable, train_share)
    learned_from = F.col("_complete") & (F.col("_known") < cutoff) & F.col("_up").isNotNull()
    train = usable.where(learned_from)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True),
        LogisticRegression(featuresCol="_x", labelCol="_label", regParam=0.01,
                           probabilityCol="_p", predictionCol="_pred", rawPredictionCol="_rp"),
    ])
    model = pipeline.fit(train.withColumn("_label", F.col("_up").cast("double")))
    known = ["date", "symbol", "event", _split(learned_from, cutoff, "recent").alias("split"), F.col("_up").alias("up")]
    scored = model.transform(usable).select(*known, vector_to_array("_p")[1].alias("prob_up"),
                                            F.col("_pred").cast("int").alias("predicted_up"))
    return scored.unionByName(crosses.where("not _complete").select(*known), allowMissingColumns=True)


def volatility_forecast(analytics: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Forecast of each bar's 21-row forward price deviation from trailing statistics.

    The target is std_lead_20 relative to the price; a linear regression on
    trailing features is trained on bars whose forward frame was complete before
    the split date, and applied to every bar with a price and all features. The
    naive forecast (today's trailing deviation) is returned for comparison; split
    is 'train', 'held_back' or 'forecast'.
    Columns: symbol, date, split, actual_std_20, forecast_std_20, naive_std_20.
    """
    rows, names = _with_features(analytics)
    bars = _saved(rows.select(
        "symbol", "date", "adj_close", "std_lead_20", "std_lag_20", *names,
        ratio("std_lead_20", "adj_close").alias("_target"),
        (_complete(names) & F.coalesce(F.col("adj_close") > 0, F.lit(False))).alias("_complete")))
    cutoff = F.lit(_quantile(bars.where("_complete"), train_share).first()[0]).cast("date")
    bars = bars.join(_known_before(bars, cutoff, 20), F.col("symbol").eqNullSafe(F.col("_of")), "left").drop("_of")
    usable = bars.where("_complete")
    learned_from = F.col("_complete") & F.coalesce(_day() <= F.col("_known_to"), F.lit(False)) & F.col("_target").isNotNull()
    train = usable.where(learned_from)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True),
        LinearRegression(featuresCol="_x", labelCol="_target", predictionCol="_pred",
                         regParam=0.001, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    scored = model.transform(usable).unionByName(bars.where("not _complete"), allowMissingColumns=True)
    forecast = F.when(F.col("_pred").isNotNull(), F.greatest(F.col("_pred"), F.lit(0.0)) * F.col("adj_close"))
    return scored.select(
        "symbol", "date", _split(learned_from, cutoff, "forecast").alias("split"),
        F.col("std_lead_20").alias("actual_std_20"), forecast.alias("forecast_std_20"),
        F.col("std_lag_20").alias("naive_std_20"),
    )


def without_price_errors(bars: DataFrame, p: str = "adj_close", factor: float = 3.0) -> DataFrame:
    """Bars whose price is positive and within ``factor`` of the middle one of itself and its neighbours.

    A single zero or a price ten times too high goes; a lasting change of level stays.
    """
    priced = bars.where(F.col(p) > 0)
    near = F.sort_array(F.array(F.coalesce(F.lag(p).over(series()), p), p, F.coalesce(F.lead(p).over(series()), p)))
    return priced.withColumn("_middle", near[1]).where(F.col(p).between(F.col("_middle") / factor, F.col("_middle") * factor)).drop("_middle")


def symbol_profiles(bars: DataFrame, p: str = "adj_close") -> DataFrame:
    """Per symbol: mean and deviation of daily log returns, their number, and the worst drawdown."""
    prev = F.lag(p).over(series())
    ret = F.when((F.col(p) > 0) & (prev > 0), F.log(F.col(p) / prev))
    peak = F.max(p).over(series().rowsBetween(Window.unboundedPreceding, 0))
    daily = bars.select("symbol", ret.alias("_r"),
                        ratio(F.col(p), peak).alias("_dd"))
    return daily.groupBy("symbol").agg(
        F.avg("_r").alias("mean_return"),
        F.stddev_samp("_r").alias("volatility"),
        F.min("_dd").alias("worst_drawdown"),
        F.count("_r").alias("n_returns"),
    )


def regime_clusters(bars: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group symbols into ``k`` regimes by return, volatility and drawdown (k-means on scaled features).

    Single wrong prices are left out. Symbols with fewer than two returns have no
    cluster. Columns: symbol, cluster, mean_return, volatility, worst_drawdown.
    """
    names = ["mean_return", "volatility", "worst_drawdown"]
    symbols = bars.select("symbol").distinct()
    profiles = _materialise(symbols.join(symbol_profiles(without_price_errors(bars)), "symbol", "left")
                            .withColumn("_complete", _complete(names)))
    usable = profiles.where("_complete")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(usable)
    clustered = model.transform(usable).select("symbol", F.col("cluster").cast("int"), *names)
    return clustered.unionByName(profiles.where("not _complete").select("symbol", *names), allowMissingColumns=True)
