"""The filtering operators keep columns of any name, also of names they use inside."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.rows import documents, prose
from tickwise.llm.near_duplicates import keep_one_of_each_class
from tickwise.llm.quality import apply_quality_rules

NAMES = ("first_id", "first_node", "good_key", "row", "row_key", "gone", "new_text", "node", "root")


def test_columns_named_like_inner_ones_pass_through(spark):
    docs = documents(spark, {1: prose(1, 80), 2: prose(1, 80), 3: prose(3, 90), 4: ""})
    for name in NAMES:
        docs = docs.withColumn(name, F.lit(name))
    for operator, ids in ((apply_quality_rules, [1, 2, 3]), (keep_one_of_each_class, [1, 3, 4])):
        kept = operator(docs)
        assert kept.columns == docs.columns
        rows = kept.orderBy("doc_id").collect()
        assert [r.doc_id for r in rows] == ids and all(r[name] == name for r in rows for name in NAMES)
