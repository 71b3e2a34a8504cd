"""Poisson replication: exact inversion, target shares, odd rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from tickwise.llm.mixing import chances, mix_sources


@pytest.mark.parametrize("mean", [0.0, 0.3, 4.0, 32.0])
def test_chances_are_those_of_a_poisson_distribution(spark, mean):
    got = spark.range(1).select(F.lit(mean).alias("m")).select(chances(F.col("m"))).first()[0]
    want = [sum(math.exp(-mean) * mean ** i / math.factorial(i) for i in range(k + 1)) for k in range(20)]
    assert got[:20] == pytest.approx(want) and got[-1] == pytest.approx(1)


def test_sources_reach_their_shares(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 3 == 0, None).otherwise("big").alias("source"))
    mixed = mix_sources(docs, {"rare": 3.0, "big": 1.0})
    got = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert got["rare"] == pytest.approx(30_000, rel=0.03) and got["big"] == pytest.approx(10_000, rel=0.05) and None not in got
    copies = Counter(r.doc_id for r in mixed.where("source = 'rare'").collect())
    assert sum(n == 75 for n in copies.values()) / 400 == pytest.approx(math.exp(-75) * 75 ** 75 / math.factorial(75), abs=0.03)
    equal = {r.source: r["count"] for r in mix_sources(docs, temperature=0).groupBy("source").count().collect()}
    assert all(n == pytest.approx(40_000 / 3, rel=0.05) for n in equal.values()) and len(equal) == 3


def test_odd_rows(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None), (2, "")]).withColumn("copy", F.lit("x")).withColumn("draw", F.lit(1))
    mixed = mix_sources(docs, temperature=1)
    assert set(mixed.columns) == set(docs.columns) and dict(mixed.dtypes)["copy"] == "int"
    assert all(n % 2 == 0 for n in Counter(r.copy for r in mixed.where("doc_id = 1").collect()).values())
    assert sorted(mixed.collect()) == sorted(mix_sources(docs, temperature=1).collect())
    assert mix_sources(docs.limit(0)).count() == 0 and mix_sources(docs, {}).count() == 0
