"""The scheduled refresh: load downloads, merge bars, append analytics, append events.

Each step is safe to repeat (merges and anti-join appends), and a step log
records which steps of a run finished, so a run that stopped midway resumes
at its first unfinished step and appends nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F, types as T

from tickwise.operators import bars as B
from tickwise.operators.crosses import cross_events
from tickwise.plans.store import Store, read_or_empty
from tickwise.sources import payloads as P

STEPS = ("bars", "analytics", "events")

STEP_LOG = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("step", T.StringType(), False),
    T.StructField("finished_at", T.TimestampType(), True),
])


def completed_steps(store: Store, run_id: int) -> set[str]:
    log = read_or_empty(store.spark, store.path("step_log"), STEP_LOG)
    return {r.step for r in log.where(F.col("run_id") == run_id).select("step").distinct().collect()}


def _record(store: Store, run_id: int, step: str) -> None:
    row = [(run_id, step, dt.datetime.now(dt.timezone.utc))]
    store.spark.createDataFrame(row, STEP_LOG).write.mode("append").parquet(store.path("step_log"))


def staged_rows(feed_bars: DataFrame, feed_payloads: DataFrame | None,
                load_manifest: DataFrame) -> DataFrame:
    """Staged feed rows plus decoded payload rows, symbols resolved through the download log."""
    rows = feed_bars.select("load_id", "fetched_at", "date", *B.PRICE_COLUMNS, "symbol")
    if feed_payloads is not None:
        decoded = P.decode_payloads(feed_payloads).select(*rows.columns)
        rows = rows.unionByName(decoded)
    return B.resolve_symbols(rows, load_manifest)


def refresh(store: Store, run_id: int, feed_bars: DataFrame, load_manifest: DataFrame,
            feed_payloads: DataFrame | None = None, full_refresh: bool = False,
            until: str | None = None) -> DataFrame:
    """Run (or resume) refresh ``run_id``; returns the stored events table afterwards.

    ``until`` names the last step to run now (the rest wait for a later call).
    Events are computed from the stored analytics table, after it is written.
    """
    done = completed_steps(store, run_id)
    for step in STEPS:
        if step in done:
            continue
        if step == "bars":
            if feed_payloads is not None:
                quarantine = P.quarantined_payloads(feed_payloads)
                quarantine.write.mode("overwrite").parquet(store.path(f"quarantine/payloads/run={run_id}"))
            bad_rows = B.validate_bars(feed_bars, load_manifest)
            bad_rows.write.mode("overwrite").parquet(store.path(f"quarantine/bars/run={run_id}"))
            store.upsert_bars(staged_rows(feed_bars, feed_payloads, load_manifest))
        elif step == "analytics":
            if full_refresh:
                store.rebuild_analytics_of(store.bars())
            else:
                store.append_analytics_of(store.bars())
        elif step == "events":
            store.append_new_events(cross_events(store.analytics()))
        _record(store, run_id, step)
        if step == until:
            break
    store.register()
    return store.events()
