"""Draw documents that resemble a target text, by importance resampling on hashed word runs.

A word run's bucket is its checksum modulo the number of buckets. The bucket
counts of the whole corpus and of all target texts give each bucket a gain: the
logarithm of how much commoner it is in the target. A document weighs as much as
its runs gain on average, and adding Gumbel noise to the weights before taking
the highest draws documents without replacement in proportion to them.

Each document is scanned once: the checksums of its beginnings are kept, and the
checksum of any run of words follows from two of them (see ``checksums``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.checksums import running, word_runs
from tickwise.llm.store import read_documents, stored

BUCKETS = 10_000
#: A-Z become a-z; ASCII characters other than letters and digits become spaces.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def run_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of every run of 1 to ``longest`` of them."""
    words = (text or "").encode().translate(FOLDED).split()
    sums = running(words)
    ends = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=ends[1:])
    return len(words), np.concatenate([word_runs(sums, ends, n) for n in range(1, longest + 1)]) % np.uint32(buckets)


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """How many word runs of all texts fall into each bucket (only buckets with any)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(run_buckets(text.as_py(), longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(held), "n": pa.array(total[held])})

    return docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """A thousand times the logarithm of how much commoner each bucket is in the target, rounded down.

    Every bucket counts once more than it occurs, so none is empty. One number
    per bucket comes to the driver, however large the tables are.
    """
    counts = []
    for table in (target, docs):
        own = np.zeros(buckets)
        for row in bucket_counts(table, longest, buckets).collect():
            own[row.bucket] = row.n
        counts.append(own)
    wanted, held = counts
    return np.floor(1000 * np.log((wanted + 1) * (held.sum() + buckets) / ((held + 1) * (wanted.sum() + buckets)))).astype(np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = BUCKETS) -> DataFrame:
    """How much each document resembles the texts of ``target``: doc_id, n_words, n_features and weight.

    ``docs`` has doc_id and text, ``target`` has text; other columns are not
    read. n_features counts the document's runs of 1 to ``longest`` words,
    repeats included, and weight is their mean gain, rounded down. Every row
    gets a result, repeated ones too. Null and empty texts have no words and
    weigh 0; long texts are read whole. With an empty target all weights only
    reflect how rare a document's words are.
    """
    gains = bucket_gains(docs, target, longest, buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, own = run_buckets(text.as_py(), longest, buckets)
                rows.append((n_words, len(own), int(gains[own].sum()) // len(own) if len(own) else 0))
            n_words, n_features, weights = (pa.array(x, pa.int64()) for x in zip(*rows, strict=True)) if rows else [pa.array([], pa.int64())] * 3
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": n_words, "n_features": n_features, "weight": weights})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """A thousand times a standard Gumbel draw, rounded down, fixed by seed and doc_id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def rank_by_score(weighed: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Add score and rank: the drawn documents are numbered from 1, the others have no rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn (rounded down), highest score first, ties by smaller doc_id; a null
    doc_id comes last. Ranks need no sorting of the whole table: scores are whole
    numbers of a narrow range, so a small table says how many documents score
    higher, and only documents of equal score are put in order.
    """
    scores = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed)), "document_scores")
    long_enough = F.col("n_words") >= min_words
    per_score = scores.where(long_enough).groupBy("score").agg(F.count("*").alias("n"))
    higher = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    levels = stored(per_score.select("score", higher.alias("higher"), drawn.alias("drawn")).where("higher < drawn"), "drawn_scores")
    placed = scores.join(levels, "score", "left").withColumn("reached", long_enough & F.col("higher").isNotNull())
    number = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    reached = placed.where("reached").withColumn("number", number).withColumn("rank", F.when(F.col("number") <= F.col("drawn"), F.col("number")))
    rest = placed.where("not reached").withColumn("rank", F.lit(None).cast("long"))
    columns = [*scores.columns, "rank"]
    return reached.select(columns).unionByName(rest.select(columns))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 2, seed: int = 2024) -> DataFrame:
    """The drawn documents with all their columns; see ``weigh_documents`` and ``rank_by_score``.

    Documents are told apart by doc_id: if rows share one, any of them being
    drawn draws them all. Rows with a null doc_id are not drawn.
    """
    ranked = rank_by_score(weigh_documents(docs, target, longest), percent, min_words, seed)
    return docs.join(ranked.where("rank is not null").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and which tenth is drawn for it."""
    weighed = weigh_documents(read_documents(spark, sf_dir), read_documents(spark, sf_dir, "benchmark"), longest=1)
    return rank_by_score(weighed).select("doc_id", "n_features", "weight", "score", "rank")
