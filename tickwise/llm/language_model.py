"""Score texts with a bigram model mixed by deleted interpolation.

A word's probability mixes three estimates: how often it follows the word
before, how often it occurs at all, and one that is equal for all words. The
weights depend on how often the word before was seen, in buckets of powers of
two, and are learned by expectation maximisation on held-out counts: each
training document is scored with the counts of all others, its own deleted.
Counts and weights come from every training document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.blocks import ASKED, BLOCK_BYTES, Told, ask, combine, hash_texts, in_blocks, with_answers
from tickwise.llm.store import read_documents, shuffles_dropped, stored
from tickwise.llm.words import SPACED_LOWER, mix

END = np.uint64(0x5851F42D4C957F2D)
BUCKETS = 48
#: Probabilities are counted for the weights in steps of a quarter of a power of two.
STEPS = 4
NEVER = 999
SHIFT = 8192
#: Documents of a block are scored in runs of about so many tokens.
PART_TOKENS = 1 << 18


class Tokens:
    """The words of a block's documents, each document closed by an end token."""

    def __init__(self, table: pa.Table):
        hashes, first = hash_texts(table["text"], SPACED_LOWER)
        docs = np.arange(len(first) - 1)
        self.first = first + np.arange(len(first))
        self.doc = np.repeat(docs, np.diff(self.first))
        token = np.full(len(self.doc), END)
        token[np.arange(len(hashes)) + np.repeat(docs, np.diff(first))] = hashes
        self.keys = np.concatenate((token | np.uint64(1), mix(self.previous(token, END) * np.uint64(0x9E3779B97F4A7C15) + token) & ~np.uint64(1)))
        self.train = table["train"].to_numpy(zero_copy_only=False).astype(bool)

    def previous(self, values: np.ndarray, at_start: np.generic) -> np.ndarray:
        """For each token the value of the one before; a text starts where another has ended."""
        out = np.empty_like(values)
        out[1:] = values[:-1]
        out[self.first[:-1]] = at_start
        return out


class Counts:
    """How often the corpus and how often a token's own document hold the token and the pair it ends."""

    def __init__(self, first: np.ndarray, train: np.ndarray, known: np.ndarray, number: np.ndarray):
        self.first, self.sizes, self.train, self.number = first, np.diff(np.append(first, known.shape[1])), train, number
        self.single, self.double = known
        self.before = self.previous(self.single, known[0, -1])

    def previous(self, values: np.ndarray, at_start: np.generic) -> np.ndarray:
        """For each token the value of the one before; a text starts where another has ended."""
        out = np.empty_like(values)
        out[1:] = values[:-1]
        out[self.first] = at_start
        return out

    def own(self, kind: int) -> np.ndarray:
        """Counts in the own document: of tokens (0) or pairs (1)."""
        doc = np.repeat(np.arange(len(self.first)), self.sizes)
        _, number, counts = np.unique((doc << 32) + self.number[kind], return_inverse=True, return_counts=True)
        return counts[number]


def counted_tokens(table: pa.Table, told: Told) -> Iterator[Counts]:
    """The counts of a block's documents, some of them at a time, so that arrays stay small."""
    tokens = Tokens(table)
    train, kinds = tokens.train[tokens.doc], tokens.keys.reshape(2, -1)
    known, number = np.empty(kinds.shape, np.int64), np.empty(kinds.shape, np.int32)
    for kind in range(2):
        keys, number[kind] = np.unique(kinds[kind], return_inverse=True)
        known[kind] = told.update(keys, np.bincount(number[kind], train, len(keys)).astype(np.int64))[number[kind]]
    first, of_train = tokens.first, tokens.train
    del tokens, kinds, train
    low = 0
    while low < len(first) - 1:
        high = max(low + 1, int(np.searchsorted(first, first[low] + PART_TOKENS, side="right")) - 1)
        part = slice(first[low], first[high])
        yield Counts(first[low:high] - first[low], of_train[low:high], known[:, part], number[:, part])
        low = high


def rate(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.where(whole > 0, part / np.maximum(whole, 1), 0.0)


def bucket(seen: np.ndarray) -> np.ndarray:
    """0 for a word never seen, else one more than the power of two below its count."""
    return np.where(seen > 0, np.log2(np.maximum(seen, 1)).astype(np.int64) + 1, 0)


def learn_weights(seen: np.ndarray, follows: np.ndarray, occurs: np.ndarray, n: np.ndarray, flat: float, rounds: int = 200) -> np.ndarray:
    """Expectation maximisation: for each bucket the weights of the three estimates."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = (0, 0.5, 0.5)
    estimates = np.stack((follows, occurs, np.full(len(seen), flat)), axis=1)
    for _ in range(rounds):
        shares = estimates * weights[seen]
        shares *= (n / shares.sum(axis=1))[:, None]
        gained = np.stack([np.bincount(seen, shares[:, k], BUCKETS) for k in range(3)], axis=1).astype(float)
        gained[:, 1:] += 1e-3  # unseen words keep a probability in every bucket
        weights = gained / gained.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Probability of every text by a model learned from the rows where ``train`` is true.

    ``docs`` has doc_id, text and train (null counts as false). Words stand
    between white space, A-Z read as a-z; an end token closes every text, so a
    null or empty text has one token. Returns for every row doc_id, train,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability by word counts with one added) and score (log10 probability by
    the mixed model). Without training rows nothing is known and all scores are
    those of a single unknown word. Repeated rows count as often as they occur.
    """
    blocks, n = in_blocks(docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train")), block_bytes)

    def count(table: pa.Table) -> pa.Table:
        tokens = Tokens(table)
        keys, counts = np.unique(tokens.keys, return_counts=True)
        held_out, extra = np.unique(tokens.keys[np.tile(~tokens.train[tokens.doc], 2)], return_counts=True)
        counts[np.searchsorted(keys, held_out)] -= extra
        return ask(table["block"][0].as_py(), keys, counts, n)

    counted = stored(combine(blocks.groupBy("block").applyInArrow(count, ASKED), np.add.reduceat), "ngram_counts")
    known, total = (x or 0 for x in counted.where("block = -1").agg(F.sum("n_keys"), F.sum("total")).first())
    flat = 1 / (known + 1)

    def held_out(table: pa.Table, told: Told) -> pa.Table:
        parts = [np.zeros(0, np.int64)]
        for counts in counted_tokens(table, told):
            single = counts.own(0)
            before = counts.before - counts.previous(single, 1)
            follows = rate(counts.double - counts.own(1), before)
            occurs = rate(counts.single - single, total - np.repeat(counts.sizes, counts.sizes))
            step = lambda p: np.where(p > 0, np.round(STEPS * np.log2(np.maximum(p, 1e-300))), NEVER).astype(np.int64) + SHIFT
            parts.append(((bucket(before) << 32) + (step(follows) << 16) + step(occurs))[np.repeat(counts.train, counts.sizes)])
        cells, sizes = np.unique(np.concatenate(parts), return_counts=True)
        return pa.table({"cell": cells, "n": sizes})

    with shuffles_dropped(docs.sparkSession):
        cells = with_answers(blocks, counted, held_out, "cell long, n long").groupBy("cell").agg(F.sum("n")).toPandas().to_numpy(np.int64).reshape(-1, 2).T
    back = lambda steps: np.where(steps == NEVER + SHIFT, 0.0, 2.0 ** ((steps - SHIFT) / STEPS))
    weights = learn_weights(cells[0] >> 32, back((cells[0] >> 16) & 0xFFFF), back(cells[0] & 0xFFFF), cells[1], flat)

    def score(table: pa.Table, told: Told) -> pa.Table:
        columns = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]]
        for counts in counted_tokens(table, told):
            seen = bucket(counts.before)
            chance = weights[seen, 0] * rate(counts.double, counts.before) + weights[seen, 1] * counts.single / max(total, 1) + weights[seen, 2] * flat
            base = np.log10((counts.single + 1) / (total + known + 1))
            added = [np.add.reduceat(x, counts.first) for x in ((counts.single > 0).astype(np.int64), base, np.log10(chance))]
            for column, values in zip(columns, (counts.sizes, *added), strict=True):
                column.append(values)
        n_tokens, n_known, base_score, mixed = map(np.concatenate, columns)
        return pa.table({
            "doc_id": table["doc_id"], "train": table["train"], "n_tokens": n_tokens, "n_known": n_known,
            "train_tokens": pa.array(np.full(len(table), total, np.int64)), "base_score": base_score, "score": mixed})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_answers(blocks, counted, score, f"doc_id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by a hash of the id, is held out of training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    docs = read_documents(spark, sf_dir).withColumn("train", ~F.coalesce(held_out, F.lit(False)))
    return score_texts(docs).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
