"""Lines of documents as rows, and documents without some of their lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
HAS_WORD = r"[^\x20\x09-\x0D]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and deep it is used."""
    return F.transform(F.array(value), use)[0]


def row_key() -> Column:
    """Tells documents apart; rows with equal id and text count as one document."""
    return F.xxhash64("doc_id", "text")


def words_of(text: Column) -> Column:
    """The words of a text between white space, unchanged."""
    bare = F.btrim(text, F.lit(WHITE))
    return F.when(F.length(bare) > 0, F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Documents without the lines listed in ``removed`` (row_key, line_no from 0).

    All columns stay; n_chars, where there is one, counts the new text. Documents
    that had words and lose them all are dropped.
    """
    gone = removed.groupBy("row_key").agg(F.collect_set("line_no").alias("gone"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key().alias("row_key"))
    rest = F.filter(F.split("row.text", "\n"), lambda x, k: ~F.array_contains("gone", k))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(rest, "\n"))
    cut = packed.join(gone, "row_key", "left").withColumn("new_text", text).where(F.col("gone").isNull() | F.col("new_text").rlike(HAS_WORD))
    new = {"text": F.col("new_text"), "n_chars": F.when(F.col("gone").isNull(), F.col("row")["n_chars"] if "n_chars" in docs.columns else None).otherwise(F.length("new_text"))}
    return cut.select(*[(new[c].cast(docs.schema[c].dataType) if c in new else F.col("row")[c]).alias(c) for c in docs.columns])
