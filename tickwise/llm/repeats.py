"""Remove passages that an earlier document already holds, by difference-cover anchors.

Places are numbered from each document's start, and anchors are word windows
that start at places whose number modulo 7 is 0, 1 or 3. Any two numbers differ
from two members of this set by the same amount, so wherever a passage of 13
words stands in two documents, both have an anchor of 7 words at the same place
in it. Anchors found in several documents are therefore all that need be looked
at: the passages around them are extended to full windows, and only those are
compared across the corpus.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.blocks import ASKED, BLOCK_BYTES, Told, ask, combine, hash_texts, in_blocks, with_answers
from tickwise.llm.store import read_documents, stored
from tickwise.llm.words import SPACED, covered, text_bytes, windows

PERIOD = 7
COVER = np.isin(np.arange(PERIOD), (0, 1, 3))
LAST = np.iinfo(np.int64).max


class Passages:
    """The windows of a block of documents."""

    def __init__(self, table: pa.Table, size: int):
        self.size, self.anchor = size, size - PERIOD + 1
        self.hashes, self.first = hash_texts(table["text"], SPACED)
        counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(counts)), counts)
        self.end = np.repeat(self.first[1:], counts)
        self.ids = table["doc_id"].fill_null(LAST).to_numpy().astype(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of anchors and their keys."""
        place = np.arange(len(self.hashes)) - self.first[self.doc]
        at = np.flatnonzero(COVER[place % PERIOD] & (place + self.anchor + self.first[self.doc] <= self.end) & (self.end - self.first[self.doc] >= self.size))
        return at, windows(self.hashes, self.anchor)[at]

    def full(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of full windows and their keys."""
        at = np.flatnonzero(np.arange(len(self.hashes)) + self.size <= self.end)
        return at, windows(self.hashes, self.size)[at]


def by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts keys, and where each different key starts in it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    return order, np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(keys) else np.zeros(0, np.int64)


def holders(passages: Passages, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, whether one (1) or more (2) documents of the block hold each, and each place's key number."""
    order, starts = by_key(keys)
    if not len(keys):
        return keys, np.zeros(0, np.int64), starts
    doc = passages.doc[at][order]
    several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
    number = np.empty(len(keys), np.int64)
    number[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
    return keys[order][starts], 1 + several.astype(np.int64), number


def remove_repeats(docs: DataFrame, min_words: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Drop every word of each passage of ``min_words`` words that also starts in a document with a smaller id.

    ``docs`` has doc_id (whole numbers) and text. Passages are judged on the
    texts as given. Returns doc_id, n_words, n_removed and kept_text, the other
    words joined by one space, for every row. A null text has no words. A null
    doc_id counts as larger than all others; rows that share an id don't remove
    one another's words.
    """
    if min_words < PERIOD + 1:
        raise ValueError(f"min_words must be at least {PERIOD + 1}")
    blocks, n = in_blocks(docs.select(F.col("doc_id").cast("long"), "text"), block_bytes)

    def ask_anchors(table: pa.Table) -> pa.Table:
        passages = Passages(table, min_words)
        keys, several, _ = holders(passages, *passages.anchors())
        return ask(table["block"][0].as_py(), keys, several, n)

    def ask_windows(table: pa.Table, told: Told) -> pa.Table:
        if not len(table):
            return pa.table({c: [] for c in ("shard", "block", "keys", "values")}, pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("values", pa.binary())]))
        passages = Passages(table, min_words)
        at, keys = passages.anchors()
        different, several, number = holders(passages, at, keys)
        shared = np.zeros(len(passages.hashes) + PERIOD + 1, np.int64)
        if len(at):
            shared[at + 1] = (told.update(different, several) > 1)[number]
        shared = np.cumsum(shared)
        places, full = passages.full()
        near = shared[places + PERIOD] > shared[places]
        places, full = places[near], full[near]
        order, starts = by_key(full)
        least = np.minimum.reduceat(passages.ids[passages.doc[places]][order], starts) if len(full) else np.zeros(0, np.int64)
        return ask(table["block"][0].as_py(), full[order][starts], least, n)

    def remove(table: pa.Table, told: Told) -> pa.Table:
        passages = Passages(table, min_words)
        places, full = passages.full()
        gone = np.zeros(len(passages.hashes), bool)
        if len(full):
            order, starts = by_key(full)
            ids = passages.ids[passages.doc[places]]
            least = told.update(full[order][starts], np.minimum.reduceat(ids[order], starts))
            again = np.empty(len(full), bool)
            again[order] = np.repeat(least, np.diff(np.append(starts, len(full)))) < ids[order]
            gone = covered(len(gone), places[again], places[again] + min_words)
        data, at = text_bytes(table["text"])
        kept = [b" ".join(compress(data[a:b].tobytes().split(), ~gone[i:j])) for a, b, i, j in zip(at[:-1], at[1:], passages.first[:-1], passages.first[1:], strict=True)]
        total = np.concatenate(([0], np.cumsum(gone)))[passages.first]
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(np.diff(passages.first)), "n_removed": pa.array(np.diff(total)), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    shared = stored(combine(blocks.groupBy("block").applyInArrow(ask_anchors, ASKED), lambda x, starts: np.minimum(np.add.reduceat(x, starts), 2)), "shared_anchors")
    earliest = stored(combine(with_answers(blocks, shared, ask_windows, ASKED), np.minimum.reduceat), "earliest_windows")
    return with_answers(blocks, earliest, remove, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    kept = remove_repeats(read_documents(spark, sf_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
