"""Refresh scenarios on the stored tables: appends, rebuilds, replacements, deletions, keys."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.fixtures import fall, flat, ramp, series_bars, step
from tickwise.operators import crosses as C
from tickwise.operators import indicators as I
from tickwise.plans.store import InvalidKeys, Store
from tickwise.sources import csv_stage

FETCHED = dt.datetime(2024, 1, 1, 22, 0)


def staged(bars, load_id=1, fetched=FETCHED):
    return bars.withColumn("load_id", F.lit(load_id).cast("long")).withColumn(
        "fetched_at", F.lit(fetched).cast("timestamp"))


def new_store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"), buckets=4)


def test_append_only_analytics_keep_stale_values(spark):
    store = new_store(spark)
    first = I.price_analytics(series_bars(spark, {"R": ramp(250)}))
    assert store.append_new_analytics(first).count() == 250
    second = I.price_analytics(series_bars(spark, {"R": ramp(260)}))
    assert store.append_new_analytics(second).count() == 10
    assert store.append_new_analytics(second).count() == 0
    rows = store.analytics().orderBy("date").collect()
    assert len(rows) == 260
    assert rows[249]["adj_close_lead_1"] is None
    store.rebuild_analytics(second)
    assert store.analytics().orderBy("date").collect()[249]["adj_close_lead_1"] == 251


def test_first_stored_event_wins(spark):
    store = new_store(spark)
    step_crosses = C.cross_events(I.price_analytics(series_bars(spark, {"S": step()})))
    assert store.append_new_events(step_crosses).count() == 2
    flat_crosses = C.cross_events(I.price_analytics(series_bars(spark, {"S": flat()})))
    assert store.append_new_events(flat_crosses).count() == 0
    assert store.events().count() == 2
    assert store.append_new_events(step_crosses).count() == 0


def test_upsert_is_idempotent_and_latest_fetch_wins(spark):
    store = new_store(spark)
    old = staged(series_bars(spark, {"A": ramp(30)}), load_id=1)
    new = staged(series_bars(spark, {"A": [p * 2 for p in ramp(30)]}), load_id=2,
                 fetched=FETCHED + dt.timedelta(days=1))
    assert store.upsert_bars(new) > 0
    assert store.upsert_bars(old) == 0
    assert store.upsert_bars(new) == 0
    assert store.bars().agg(F.sum("adj_close")).first()[0] == 2 * sum(ramp(30))


def test_conflicting_winner_stays_out_after_later_older_downloads(spark):
    store = new_store(spark)
    bars = series_bars(spark, {"A": ramp(3)})
    twice = staged(bars.unionByName(bars.withColumn("close", F.col("close") + 1)), load_id=5,
                   fetched=FETCHED + dt.timedelta(days=2))
    store.upsert_bars(twice)
    store.upsert_bars(staged(bars, load_id=1))
    assert store.bars().count() == 0


def test_replace_and_delete_leave_other_symbols(spark):
    store = new_store(spark)
    store.upsert_bars(staged(series_bars(spark, {"A": fall(20), "B": ramp(20)})))
    before_b = sorted(store.bars().where("symbol = 'B'").collect())
    store.replace_symbols(staged(series_bars(spark, {"A": flat(5)}), load_id=9))
    assert store.bars().where("symbol = 'A'").count() == 5
    assert sorted(store.bars().where("symbol = 'B'").collect()) == before_b
    store.delete_symbols(spark.createDataFrame([("A",)], "symbol string"))
    assert store.bars().where("symbol = 'A'").count() == 0
    assert sorted(store.bars().collect()) == before_b
    store.delete_symbols(spark.createDataFrame([("Z",)], "symbol string"))
    assert sorted(store.bars().collect()) == before_b


def test_null_or_repeated_keys_are_refused_before_writing(spark):
    store = new_store(spark)
    bars = staged(series_bars(spark, {"A": ramp(3)}))
    with pytest.raises(InvalidKeys):
        store.replace_symbols(bars.unionByName(bars))
    with pytest.raises(InvalidKeys):
        store.replace_symbols(bars.withColumn("symbol", F.lit(None).cast("string")))
    assert store.bars().count() == 0


def test_symbols_survive_csv_staging_verbatim(spark):
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/staged"
    bars = series_bars(spark, {"007": ramp(3), "BRK.B": ramp(2), "ABC ": ramp(2)})
    csv_stage.write_bars_csv(bars, path)
    back = csv_stage.read_bars_csv(spark, path)
    assert sorted(back.collect()) == sorted(bars.collect())
    rows, rejected = csv_stage.read_staged_files(spark, path)
    assert rejected.count() == 0 and rows.count() == 7


def test_staged_files_with_a_surplus_column_or_an_unreadable_date(spark, tmp_path):
    header = ",".join(csv_stage.CSV_COLUMNS)
    row = ",1,1,1,1,1,1,1,0,AAA"
    # The second file is broken on purpose.
    (tmp_path / "good.csv").write_text(f"{header}\n2024-01-02{row}\nnotadate{row}\n")
    (tmp_path / "surplus.csv").write_text(f"{header},more\n2024-01-03{row},7\n")
    rows, rejected = csv_stage.read_staged_files(spark, str(tmp_path))
    assert [r["file"].rsplit("/", 1)[1] for r in rejected.collect()] == ["surplus.csv"]
    ok, bad = csv_stage.split_loadable(rows)
    assert [str(r["date"]) for r in ok.collect()] == ["2024-01-02"]
    assert [r["reason"] for r in bad.collect()] == ["null_date"]


def test_a_replaced_version_stays_readable_until_the_next_write(spark):
    store = new_store(spark)
    at = lambda k: staged(series_bars(spark, {"A": [float(k)] * 3}), load_id=k, fetched=FETCHED + dt.timedelta(days=k))
    store.upsert_bars(at(1))
    earlier = store.bars()
    store.upsert_bars(at(2))
    assert {r.close for r in earlier.collect()} == {1.0} and {r.close for r in store.bars().collect()} == {2.0}


def test_files_follow_buckets_not_tasks(spark):
    store = new_store(spark)
    many = staged(series_bars(spark, {f"S{k}": ramp(5) for k in range(40)})).repartition(16)
    store.upsert_bars(many)
    store.upsert_bars(many.withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 day")))
    assert len(store.bar_state().inputFiles()) <= 4
