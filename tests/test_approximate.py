"""Approximate and learned views checked against brute force and held-out data."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from tickwise.plans import jobs


def test_event_report_text_matches_python_formatting(spark, data_root):
    from decimal import ROUND_FLOOR, Decimal
    base = os.path.join(data_root, "sf0.01")
    study = jobs.study_of(jobs.Tables(spark, base))
    symbol = study.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").first()[0]
    report = jobs.R.event_report(study, symbol, None).collect()
    source = jobs.R.symbol_events(study, symbol, None).orderBy("date").collect()
    assert len(report) == len(source)

    def pct(r):
        if r is None:
            return None
        x = Decimal(repr((r - 1) * 100))
        q = ((x * 1000 + Decimal("0.5")).to_integral_value(rounding=ROUND_FLOOR)) / 1000
        text = format(q.normalize(), "f")
        return ("0" if text in ("-0", "0") else text) + "%"

    for got, row in zip(report, source):
        assert got["pct_lead_20"] == pct(row["return_lead_20"])
        assert got["pct_min_20"] == pct(row["return_min_lead_20"])


def test_cross_outcome_model_scores_every_recent_cross(spark, data_root):
    from tickwise.operators import models
    base = os.path.join(data_root, "sf0.01")
    analytics = jobs.analytics_of(jobs.Tables(spark, base))
    rows = models.cross_outcome_model(analytics).collect()
    assert len(rows) == jobs.cross_events(spark, base).count()
    assert all(0.0 <= r["prob_up"] <= 1.0 for r in rows if r["prob_up"] is not None)
    assert sum(r["prob_up"] is None for r in rows) < len(rows) / 10
    train = [r for r in rows if r["split"] == "train"]
    recent = [r for r in rows if r["split"] == "recent"]
    assert train and recent
    assert max(r["date"] for r in train) < min(r["date"] for r in recent)
    assert all(r["up"] is not None for r in train)
    # 20 rows of daily bars span at least 26 calendar days.
    assert (min(r["date"] for r in recent) - max(r["date"] for r in train)).days >= 26


def test_volatility_forecast_beats_zero_and_stays_positive(spark, data_root):
    from tickwise.operators import models
    base = os.path.join(data_root, "sf0.01")
    out = models.volatility_forecast(jobs.analytics_of(jobs.Tables(spark, base)))
    held = out.where((F.col("split") == "forecast") & F.col("actual_std_20").isNotNull())
    err = held.agg(F.avg((F.col("forecast_std_20") - F.col("actual_std_20")) ** 2),
                   F.avg(F.col("actual_std_20") ** 2)).first()
    assert err[0] < err[1]
    assert out.where(F.col("forecast_std_20") < 0).count() == 0


def test_regime_clusters_assign_each_symbol_once(spark, data_root):
    from tickwise.operators import models
    base = os.path.join(data_root, "sf0.01")
    out = models.regime_clusters(jobs.bars_of(jobs.Tables(spark, base)))
    rows = out.collect()
    assert len({r["symbol"] for r in rows}) == len(rows)
    assert {r["cluster"] for r in rows} <= {None, *range(4)}
    assert len(rows) == jobs.current_bars(spark, base).select("symbol").distinct().count()


def test_single_wrong_prices_do_not_change_a_profile(spark):
    from tickwise.operators import models
    # Invented prices: one symbol twice, once with a zero and a tenfold price.
    prices = [100.0 + k % 7 for k in range(60)]
    wrong = prices[:20] + [0.0] + prices[20:40] + [1030.0] + prices[40:]
    rows = [(s, day, p) for s, series in (("GOOD", prices), ("BAD", wrong)) for day, p in enumerate(series)]
    bars = spark.createDataFrame(rows, "symbol string, date int, adj_close double")
    good, bad = models.symbol_profiles(models.without_price_errors(bars)).orderBy(F.desc("symbol")).collect()
    assert good[1:] == bad[1:]
