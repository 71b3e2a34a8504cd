"""Find the phrases whose words belong together, by mining shards of the corpus on their own.

A phrase that occurs ``min_count`` times in all has its proportional part of them
in at least one shard. Every shard is therefore mined completely at that lowered
support, growing phrases word by word from shorter ones that reach it. What any
shard reports is then counted exactly over the whole corpus. With as many shards
as ``min_count`` or more, the lowered support is one, so the shards have already
reported every count and the second search falls away.

While they are counted, phrases travel as 64-bit hashes packed by hash range;
afterwards one shard that holds a frequent phrase spells it out. Two of N
different phrases share a hash with a chance of about N * N / 2^65.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.blocks import ASKED, BLOCK_BYTES, Told, ask, in_blocks, pack, pack_keys, unpack, unpack_keys, with_answers
from tickwise.llm.store import read_documents, stored
from tickwise.llm.words import Alphabet, Words, mix, pieces, text_bytes, windows

#: These end a piece of text; phrases don't reach across them.
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
WORDS = Alphabet(b"\x20\x09" + BREAKS, lower=True)
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
TOTALS = "block long, keys binary, values binary"
PHRASES = "lang string, phrase string, size int, n long"
#: Phrases are ranked in this many parts before the best of all parts are.
RANKED_PARTS = 64


class Shard:
    """The words of the texts of one language in a shard, and the keys of their phrases."""

    def __init__(self, lang: str, texts: pa.Array):
        self.lang = lang
        self.salt = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()))
        self.data, at = text_bytes(texts)
        columns = [[np.zeros(0, np.uint64)], *([np.zeros(0, np.int64)] for _ in range(3))]
        last = 0
        for first, _, data, offsets in pieces(texts):
            words = Words(data, offsets, WORDS)
            breaks = IS_BREAK[data].astype(np.int64)
            np.add.at(breaks, offsets[(offsets > 0) & (offsets < len(data))], 1)
            piece = np.cumsum(breaks)[words.starts] + last + 1
            last = int(piece[-1]) if len(piece) else last
            for column, values in zip(columns, (words.hashes, piece, words.starts + at[first], words.ends + at[first]), strict=True):
                column.append(values)
        self.hashes, self.piece, self.starts, self.ends = map(np.concatenate, columns)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words start, and their keys."""
        n = len(self.hashes) - size + 1
        at = np.flatnonzero(self.piece[:max(n, 0)] == self.piece[size - 1:])
        return at, mix(windows(self.hashes, size)[at] ^ self.salt + np.uint64(size))

    def spell(self, at: int, size: int) -> str:
        return b" ".join(self.data[a:b].tobytes().lower() for a, b in zip(self.starts[at:at + size], self.ends[at:at + size], strict=True)).decode()

    def mine(self, support: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys and counts of all phrases of 1 to ``longest`` words that occur ``support`` times."""
        alive = np.ones(len(self.hashes), bool)
        for size in range(1, longest + 1):
            at, keys = self.phrases(size)
            if support == 1:
                yield np.unique(keys, return_counts=True)
                continue
            grown = alive[at] & alive[at + (size > 1)]
            at, (different, inverse, counts) = at[grown], np.unique(keys[grown], return_inverse=True, return_counts=True)
            often = counts >= support
            alive = np.zeros(len(self.hashes), bool)
            alive[at] = often[inverse]
            yield different[often], counts[often]


def shards_of(table: pa.Table) -> Iterator[Shard]:
    """The texts of a block, language by language."""
    if len(table):
        langs, texts = table["lang"].combine_chunks(), table["text"].combine_chunks()
        for lang in pc.unique(langs).to_pylist():
            yield Shard(lang, texts.filter(pc.equal(langs, lang)))


def phrase_counts(docs: DataFrame, min_count: int = 10, longest: int = 3, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Exact counts of all phrases of 1 to ``longest`` words that occur ``min_count`` times in their language.

    Returns lang, phrase (words joined by one space), size in words and n. Rows
    with an empty phrase of size 0 count the words of the language, shard by shard.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks, n = in_blocks(docs, block_bytes)
    support = math.ceil(min_count / n)

    def report(table: pa.Table, least: int, told: Told | None = None) -> pa.Table:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64)), *(x for shard in shards_of(table) for x in shard.mine(least, longest))]
        keys, counts = map(np.concatenate, zip(*found, strict=True))
        if told is not None:
            wanted = np.isin(keys, told.keys)
            keys, counts = keys[wanted], counts[wanted]
        order = np.argsort(keys)
        return ask(table["block"][0].as_py() if len(table) else 0, keys[order], counts[order], n)

    def total(table: pa.Table) -> pa.Table:
        """Sum up the counts of a range of keys; the first block that holds a frequent one is told."""
        packed = [unpack_keys(x) for x in table["keys"].to_pylist()]
        keys = np.concatenate(packed)
        counts = np.concatenate([unpack(x, np.int64) for x in table["values"].to_pylist()])
        holder = np.repeat(np.arange(len(packed)), [len(x) for x in packed])
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)])
        sums = np.add.reduceat(counts[order], starts) if len(starts) else starts
        often = sums >= min_count
        keys, sums, holder = ranked[starts][often], sums[often], holder[order][starts][often]
        told = [(b, pack_keys(keys[holder == k]), pack(sums[holder == k])) for k, b in enumerate(table["block"].to_pylist()) if (holder == k).any()]
        return pa.table([pa.array([row[c] for row in told], kind) for c, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))], ["block", "keys", "values"])

    def spell(table: pa.Table, told: Told) -> pa.Table:
        rows = []
        for shard in shards_of(table):
            rows.append((shard.lang, "", 0, len(shard.hashes)))
            for size in range(1, longest + 1):
                at, keys = shard.phrases(size)
                here = np.flatnonzero(np.isin(keys, told.keys))
                different, first = np.unique(keys[here], return_index=True)
                sums = told.values[np.searchsorted(told.keys, different)]
                rows += [(shard.lang, shard.spell(k, size), size, c) for k, c in zip(at[here[first]].tolist(), sums.tolist(), strict=True)]
        return pa.table([pa.array([row[c] for row in rows], kind) for c, kind in enumerate((pa.string(), pa.string(), pa.int32(), pa.int64()))], ["lang", "phrase", "size", "n"])

    found = blocks.groupBy("block").applyInArrow(lambda table: report(table, support), ASKED)
    if support > 1:
        candidates = found.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("block"), "keys", "values")
        found = with_answers(blocks, stored(candidates, "locally_frequent_phrases"), lambda table, told: report(table, 1, told), ASKED)
    return with_answers(blocks, stored(found.groupBy("shard").applyInArrow(total, TOTALS), "frequent_phrases"), spell, PHRASES)


def weakest_cuts(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with a, l, r and the score of the cut that holds them together least.

    Cut in two, a phrase found a times scores a million times a * a / (l * r),
    where l and r count its parts: a million if they only occur together.
    """
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = counts.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.where("size >= 1").select("lang", F.col("phrase").alias(name), F.col("n").alias(count)), ["lang", name])
    exact = {c: f"cast({c} as decimal(13, 0))" for c in "alr"}
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    weakest = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def longest_count_around(counts: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, how often the commonest of those occurs."""
    inner = F.explode(F.sequence(F.lit(2), F.col("size") - 1))
    sized = counts.where("size >= 3").select("lang", "phrase", "size", "n", inner.alias("length"))
    placed = sized.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inside = F.array_join(F.slice(F.split("phrase", " "), F.col("start"), F.col("length")), " ")
    return placed.groupBy("lang", inside.alias("phrase")).agg(F.max("n").alias("around"))


def collocations(docs: DataFrame, min_count: int = 10, longest: int = 3, best: int = 2000, covered_percent: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` phrases of each language whose words most belong together.

    ``docs`` has doc_id, text and lang; other columns are not read. Phrases have
    2 to ``longest`` words, A-Z count as a-z, and punctuation and line ends part
    them. A phrase is left out if a longer one around it occurs at least
    ``covered_percent`` in a hundred times as often. Returns lang, rank from 1,
    phrase, a (its count), l and r (counts of its parts at the weakest cut), n
    (all words of the language) and score; ties go to the higher count, then to
    the phrase that sorts first by its bytes. Null languages count as ``und``,
    null texts as empty, and repeated rows as often as they stand there. A very
    long text makes its shard larger; it is read whole.
    """
    counts = stored(phrase_counts(docs, min_count, longest, block_bytes), "phrase_counts")
    kept = weakest_cuts(counts).join(longest_count_around(counts), ["lang", "phrase"], "left").where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * covered_percent))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    in_part = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).orderBy(*order))
    shortlist = kept.withColumn("place", in_part).where(F.col("place") <= best)
    ranked = shortlist.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language of the documents whose words most belong together."""
    return collocations(read_documents(spark, sf_dir))
