"""Quality rules for documents, with DataFrame operations only.

Besides rules on a document alone, lines are counted across documents: a line
that very many documents of one host hold is page furniture, not content. Such
lines are removed, and documents that mostly consist of them are rejected.

Copies of a document must not make its own lines look like furniture, so
documents with the same text count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.lines import HAS_WORD, bind, row_key, without_lines, words_of
from tickwise.llm.store import read_documents, stored


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words inside windows of ``size`` words that a text holds twice or more."""

    def count(w: Column) -> Column:
        n = F.size(w)
        # Windows as whole numbers: a hash above, the place in as many low bits as the text needs.
        space = F.pow(F.lit(2.0), F.ceil(F.log2(n + F.lit(1)))).cast("long")
        window = lambda k: F.xxhash64(*[F.get(w, k + F.lit(i)) for i in range(size)])
        return bind(space, lambda s: bind(
            F.sort_array(F.transform(F.sequence(F.lit(0), n - size), lambda k: window(k).bitwiseAND(-s) + k)),
            lambda ranked: covered(F.transform(F.filter(ranked, lambda x, k: alike(x, F.get(ranked, k + 1), s) | alike(x, F.get(ranked, k - 1), s)), lambda x: x.bitwiseAND(s - 1)))))

    def alike(x: Column, y: Column, s: Column) -> Column:
        return F.coalesce(x.bitwiseXOR(y).bitwiseAND(-s) == 0, F.lit(False))

    def covered(places: Column) -> Column:
        steps = lambda p: F.transform(p, lambda x, k: F.least(F.lit(size).cast("long"), F.coalesce(F.get(p, k + 1) - x, F.lit(size).cast("long"))))
        return bind(F.sort_array(places), lambda p: F.aggregate(steps(p), F.lit(0).cast("long"), lambda a, x: a + x))

    return bind(words, lambda w: F.when(F.size(w) >= size, count(w)).otherwise(F.lit(0).cast("long")))


def measures(text: Column) -> dict[str, Column]:
    """What the rules on a document alone look at."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(HAS_WORD))
    found = bind(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words")))
    return {
        "words": found,
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def line_rows(docs: DataFrame, host: str) -> DataFrame:
    """A row for each line with words: row_key, line_no, copy (a hash of the whole text), host, line (a hash), words."""
    plain = F.btrim(F.regexp_replace(F.lower("text"), r"[\s\p{Punct}]+", " "))
    lines = docs.select(row_key().alias("row_key"), F.xxhash64("text").alias("copy"), F.col(host).alias("host"), F.posexplode(F.split("text", "\n")).alias("line_no", "text")).where(F.col("text").rlike(HAS_WORD))
    lines = lines.select("row_key", "copy", "host", "line_no", F.xxhash64(plain).alias("line"), F.size(words_of(F.col("text"))).alias("words"))
    return stored(lines, "lines")


def common_lines(docs: DataFrame, host: str = "source", max_share: float = 0.02, min_documents: int = 10) -> DataFrame:
    """Whether each line is furniture of its host: row_key, line_no, words, common.

    A line is common if at least ``min_documents`` documents of a host, and more
    than ``max_share`` of all its documents, hold it; equal texts count once.
    Case, white space and punctuation don't matter. A null host is a host of its own.
    """
    rows = line_rows(docs, host)
    sizes = rows.groupBy("host", "copy").count().groupBy("host").agg(F.count("*").alias("documents"))
    holders = rows.groupBy("host", "line", "copy").count().groupBy("host", "line").agg(F.count("*").alias("holders")).where(F.col("holders") >= min_documents)
    joined = holders.alias("h").join(sizes.alias("s"), F.expr("h.host <=> s.host"))
    common = stored(joined.where(F.col("holders") > max_share * F.col("documents")).select(F.col("h.host").alias("common_host"), F.col("line").alias("common_line")), "common_lines")
    return rows.join(common, F.expr("host <=> common_host and line = common_line"), "left").select("row_key", "line_no", "words", F.col("common_line").isNotNull().alias("common"))


def judge(docs: DataFrame, common: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """The measures of every document and whether it is kept.

    A document fails if it has under 50 words or if over half of its words
    repeat; it is depleted, and rejected too, if common lines hold more than
    ``max_lost`` of its words. A null text has no words. Returns row_key,
    doc_id, the measures, base_failed and kept.
    """
    lost = common.groupBy("row_key").agg((F.sum(F.when(F.col("common"), F.col("words")).otherwise(0)) / F.sum("words")).alias("lost"))
    rows = docs.select("doc_id", row_key().alias("row_key"), *[m.alias(k) for k, m in measures(F.col("text")).items()])
    rows = rows.select("row_key", "doc_id", "words.n_words", "words.word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).join(lost, "row_key", "left").withColumn("kept", ~F.col("base_failed") & (F.coalesce("lost", F.lit(0.0)) <= max_lost)).drop("lost")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document, its source taken as its host."""
    docs = read_documents(spark, sf_dir)
    return judge(docs, common_lines(docs)).drop("row_key")


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, without their hosts' common lines."""
    common = stored(common_lines(docs), "judged_lines")
    good = judge(docs, common).where("kept").select(F.col("row_key").alias("good_key")).distinct()
    kept = docs.join(good, row_key() == good["good_key"], "left_semi")
    return without_lines(kept, common.where("common").select("row_key", "line_no"))
