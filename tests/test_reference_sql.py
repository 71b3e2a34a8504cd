"""Each job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark
from tickwise import reference_sql
from tickwise.plans import jobs

TABLES = ("feed_bars", "feed_payloads", "load_manifest", "refresh_runs",
          "tracked_symbols", "stored_events")
ORDERED = {"events_newest_first", "chart_series"}


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_matches_reference(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    got = rows_of_spark(getattr(jobs, name)(spark, base))
    want = rows_of_duckdb(duck(base), reference_sql.ALL[name])
    assert_same_rows(got, want, ordered=name in ORDERED)
