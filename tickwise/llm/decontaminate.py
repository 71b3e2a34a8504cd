"""Find benchmark texts inside training documents with suffix arrays.

The training text is cut into shards of whole documents. Each task sorts the
word suffixes of its shard into a suffix array and binary-searches every suffix
of the test items in it, which gives all verbatim matches of a given length;
matches are then extended to their full length. Suffixes whose first two words
start no test suffix can't match and are left out of the array.

The test items go to the tasks in parts of at most ``part_bytes`` of text. A
larger benchmark takes more parts, each searched in the same scan, so nothing
that is broadcast grows beyond that bound.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.store import read_documents, text_size
from tickwise.llm.words import ALPHANUMERIC, Words, covered, lists, pieces, text_bytes

SHARD_BYTES = 1 << 22
FILTER_BITS = 20
MATCH = "array<struct<item_id: string, first_word: int, n_words: int>>"
COLUMNS = f"doc_id long, text string, n_words long, n_hit long, matches {MATCH}"


class TestSuffixes:
    """The word suffixes of a part of the test items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = Words(*text_bytes(pa.array([text for _, text in items], pa.string())), ALPHANUMERIC)
        sizes = np.diff(words.first)
        self.window = window
        self.hashes = np.concatenate((words.hashes, np.zeros(1, np.uint64)))
        self.item = words.texts()
        self.end = np.repeat(words.first[1:], sizes)
        self.need = np.repeat(np.minimum(sizes, window), sizes)
        self.start = np.flatnonzero(np.arange(len(words)) + self.need <= self.end)
        self.item_ids = np.array([i for i, _ in items] + [""], object)
        self.low = suffix_keys(self.hashes, self.start, np.minimum(self.end, np.arange(len(words)) + self.need)[self.start], window)
        self.high = suffix_keys(self.hashes, self.start, np.minimum(self.end, np.arange(len(words)) + self.need)[self.start], window, fill=~np.uint64(0))
        self.one, self.two = np.zeros(1 << FILTER_BITS, bool), np.zeros(1 << FILTER_BITS, bool)
        short = self.need[self.start] == 1
        self.one[first_bits(self.hashes[self.start[short]])] = True
        self.two[first_bits(pair(self.hashes, self.start[~short]))] = True


def first_bits(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - FILTER_BITS)


def pair(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    return hashes[at] * np.uint64(0x9E3779B97F4A7C15) + hashes[at + 1]


def suffix_keys(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, size: int, fill: np.uint64 = np.uint64(0)) -> np.ndarray:
    """The first ``size`` words from each start as byte strings, which sort word by word."""
    keys = np.full((len(start), size), fill, ">u8")
    for k in range(size):
        live = start + k < end
        keys[live, k] = hashes[start[live] + k] | np.uint64(1)
    return keys.view(f"S{8 * size}").ravel() if len(start) else np.zeros(0, f"S{8 * size}")


def search(words: Words, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All longest matches: first word in the shard, first word in the test items, words."""
    none = np.zeros(0, np.int64)
    if not len(words) or not len(tests.start):
        return none, none, none
    hashes = np.concatenate((words.hashes, np.zeros(1, np.uint64)))
    every = np.arange(len(words))
    start = np.flatnonzero(tests.two[first_bits(pair(hashes, every))] | tests.one[first_bits(words.hashes)])
    if not len(start):
        return none, none, none
    end = np.repeat(words.first[1:], np.diff(words.first))
    keys = suffix_keys(hashes, start, end[start], tests.window)
    order = np.argsort(keys, kind="stable")
    array = keys[order]
    low, high = np.searchsorted(array, tests.low, "left"), np.searchsorted(array, tests.high, "right")
    found = high - low
    at = start[order[np.repeat(low, found) + np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)]]
    test = np.repeat(tests.start, found)
    # A match that a longer one covers from the left is part of it.
    before = (at > 0) & (test > 0)
    inner = np.zeros(len(at), bool)
    inner[before] = (hashes[at[before] - 1] == tests.hashes[test[before] - 1]) & (end[at[before] - 1] == end[at[before]]) & (tests.end[test[before] - 1] == tests.end[test[before]])
    at, test = at[~inner], test[~inner]
    length = tests.need[test].copy()
    grows = np.arange(len(at))
    while len(grows):
        a, t = at[grows] + length[grows], test[grows] + length[grows]
        on = (a < end[at[grows]]) & (t < tests.end[test[grows]])
        on &= hashes[np.minimum(a, len(words))] == tests.hashes[np.minimum(t, len(tests.hashes) - 1)]
        grows = grows[on]
        length[grows] += 1
    return at, test, length


def search_batches(batches: Iterator[pa.RecordBatch], tests: TestSuffixes, names: list[str], keep_text: bool) -> Iterator[pa.RecordBatch]:
    """One part of the items against all documents; matches add to those of earlier parts."""
    for batch in batches:
        for low, high, data, offsets in pieces(batch.column("text"), SHARD_BYTES):
            rows = batch.slice(low, high - low)
            words = Words(data, offsets, ALPHANUMERIC)
            at, test, length = search(words, tests)
            doc = words.texts()[at]
            item = tests.item_ids[tests.item[test]]
            first = at - words.first[doc]
            if "matches" in rows.schema.names:
                old = rows.column("matches")
                flat, sizes = old.flatten(), np.diff(old.offsets.to_numpy())
                doc = np.concatenate((doc, np.repeat(np.arange(len(rows)), sizes)))
                item = np.concatenate((item, flat.field("item_id").to_numpy(zero_copy_only=False)))
                first = np.concatenate((first, flat.field("first_word").to_numpy()))
                length = np.concatenate((length, flat.field("n_words").to_numpy()))
            order = np.lexsort((length, first, doc))
            doc, item, first, length = doc[order], item[order], first[order], length[order]
            hit = covered(len(words), words.first[doc] + first, words.first[doc] + first + length)
            total = np.concatenate(([0], np.cumsum(hit)))
            matches = pa.StructArray.from_arrays([pa.array(item, pa.string()), pa.array(first.astype(np.int32)), pa.array(length.astype(np.int32))], ["item_id", "first_word", "n_words"])
            made = {
                "text": rows.column("text") if keep_text else pa.nulls(len(rows), pa.string()),
                "n_words": pa.array(np.diff(words.first).astype(np.int64)),
                "n_hit": pa.array((total[words.first[1:]] - total[words.first[:-1]]).astype(np.int64)),
                "matches": lists(matches, np.bincount(doc, minlength=len(rows))),
            }
            yield pa.RecordBatch.from_arrays([made[n] if n in made else rows.column(n) for n in names], names=names)


def item_parts(items: DataFrame, part_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The test items in parts of about ``part_bytes`` of text."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = max(1, math.ceil(text_size(items) / part_bytes))
    for part in range(parts):
        chosen = items if parts == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield [tuple(r) for r in chosen.collect()]


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10, part_bytes: int = 1 << 24, keep_text: bool = False) -> DataFrame:
    """Every verbatim match of at least ``window`` words between documents and test items.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. Words are runs of letters and digits, A-Z read as a-z. Items
    shorter than a window must occur whole. Returns a row for every row of
    ``docs``: doc_id, text (null unless ``keep_text``), n_words, n_hit (words
    inside matches) and matches, the longest matches with the place of their
    first word. A null or empty text has no words and no matches; an item
    without an id has the id ''; items that share an id count as one.
    """
    found = docs.select("doc_id", "text")
    spec = COLUMNS.replace("doc_id long", f"doc_id {docs.schema['doc_id'].dataType.simpleString()}")
    names = ["doc_id", "text", "n_words", "n_hit", "matches"]
    parts = list(item_parts(items, part_bytes))
    for k, part in enumerate(parts):
        tests = TestSuffixes(part, window)
        found = found.mapInArrow(functools.partial(search_batches, tests=tests, names=names, keep_text=keep_text or k < len(parts) - 1), spec)
    return found


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_benchmark_text(read_documents(spark, sf_dir), read_documents(spark, sf_dir, "benchmark"))
    ids = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark text, with all their columns."""
    names = docs.columns
    packed = docs.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("doc_id"), "text")
    clean = find_benchmark_text(packed, items, window).where("n_hit = 0")
    return clean.select(*[F.col("doc_id").getField(n).alias(n) for n in names])
