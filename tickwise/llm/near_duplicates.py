"""Find near-copies of documents with DartMinHash signatures.

A document is a set of five-word shingles weighted by how often each occurs.
Every shingle owns a region as high as its weight, into which darts fall at
times that depend on its hash alone. Each dart hits one coordinate of the
signature, and the earliest dart of a coordinate is kept. Two documents keep the
same dart with a probability that equals their weighted Jaccard similarity, and
the number of darts thrown hardly depends on a document's length. Documents that
share a band of coordinates are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.groups import alike_groups, bucket_members
from tickwise.llm.rare_parts import rare_parts
from tickwise.llm.store import discard, read_documents, stored
from tickwise.llm.words import SPACED_LOWER, Words, lists, mix, pieces, windows

SHINGLE = 5
BANDS, ROWS = 24, 6
COORDINATES = BANDS * ROWS
#: A sketch keeps two bits of each coordinate, in as many whole numbers for each of both.
SKETCH_PARTS = 3
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

Weight = Callable[[np.ndarray], np.ndarray]


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text, by text: number of the text, hash, occurrences.

    A text of fewer words is one shingle; a text without words has none.
    """
    counts = np.diff(words.first)
    hashes = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    keys, text = windows(hashes, size)[:len(words)], words.texts()
    inside = np.arange(len(words)) + size <= np.repeat(words.first[1:], counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for k in short:
        own = words.hashes[words.first[k]:words.first[k + 1]]
        keys[words.first[k]] = windows(own, len(own))[0]
    inside[words.first[short]] = True
    keys, text = keys[inside], text[inside]
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return text[starts], keys[starts], np.diff(np.append(starts, len(keys)))


def throw_darts(text: np.ndarray, keys: np.ndarray, weights: np.ndarray, n_texts: int, coordinates: int = COORDINATES) -> np.ndarray:
    """A signature row for each text that has shingles; others stay 0."""
    signature = np.zeros((n_texts, coordinates), np.uint64)
    total = np.bincount(text, weights, n_texts)
    until = coordinates * (np.log(coordinates) + 4) / np.where(total > 0, total, 1)
    waiting = total > 0
    while waiting.any():
        chosen = waiting[text]
        # One layer of height 1 for each unit of weight, the last one cut to the rest.
        layers = np.ceil(weights[chosen]).astype(np.int64)
        layer = np.arange(layers.sum()) - np.repeat(np.cumsum(layers) - layers, layers)
        owner = np.repeat(text[chosen], layers)
        room = np.repeat(weights[chosen], layers) - layer
        seed = mix(np.repeat(keys[chosen], layers) + layer.astype(np.uint64) * GOLDEN)
        time = np.zeros(len(seed))
        earliest = np.full(n_texts * coordinates, np.inf)
        flat = signature.reshape(-1)
        while len(seed):
            seed = mix(seed + GOLDEN)
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            live = time < until[owner]
            seed, time, owner, room = seed[live], time[live], owner[live], room[live]
            dart = mix(seed ^ GOLDEN)
            hits = (dart >> np.uint64(40)).astype(np.float64) * 2.0 ** -24 < room
            at = owner[hits] * coordinates + (dart[hits] % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(earliest, at, time[hits])
            won = earliest[at] == time[hits]
            flat[at[won]] = dart[hits][won]
        waiting &= np.isinf(earliest.reshape(n_texts, coordinates)).any(axis=1)
        until = until * 2
    return signature


def sketches(signature: np.ndarray) -> np.ndarray:
    """Two bits of every coordinate, packed: the first bits in one half of a row, the second in the other."""
    bits = mix(signature).reshape(len(signature), SKETCH_PARTS, -1)
    places = np.arange(bits.shape[2], dtype=np.uint64)
    return np.concatenate([((bits >> np.uint64(k) & np.uint64(1)) << places).sum(axis=2, dtype=np.uint64) for k in (0, 1)], axis=1).view(np.int64)


def can_reach(threshold: float) -> Callable[[Column, Column], Column]:
    """Whether two sketches leave room for a similarity of ``threshold``.

    Coordinates of sets that are so alike differ in a sketch with a probability of
    3/4 of the rest to 1. Five standard deviations more than expected rule a pair
    out, which loses far fewer alike pairs than the bands do.
    """
    rate = (1 - threshold) * 3 / 4
    most = COORDINATES * rate + 5 * math.sqrt(COORDINATES * rate * (1 - rate))

    def judge(a: Column, b: Column) -> Column:
        first, second = ([a[k + at].bitwiseXOR(b[k + at]) for k in range(SKETCH_PARTS)] for at in (0, SKETCH_PARTS))
        return sum((F.bit_count(x.bitwiseOR(y)) for x, y in zip(first, second, strict=True)), F.lit(0)) <= most

    return judge


def weighted_jaccard(a: pa.ChunkedArray, b: pa.ChunkedArray) -> float:
    """Similarity of two packed shingle sets."""
    (x, v), (y, w) = ((np.frombuffer(s, np.uint32).reshape(2, -1)) for s in (a, b))
    v, w = v.view(np.float32), w.view(np.float32)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = np.minimum(v[i], w[j]).sum(dtype=np.float64)
    return both / (v.sum(dtype=np.float64) + w.sum(dtype=np.float64) - both)


def unpacked(batch: pa.RecordBatch, at_once: int = 1000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Packed shingle sets in runs: their nodes, and for each shingle its set, hash and weight."""
    for k in range(0, len(batch), at_once):
        part = batch.slice(k, at_once)
        sets = [np.frombuffer(s, np.uint32).reshape(2, -1) for s in part.column("shingles").to_pylist()]
        keys, weights = np.concatenate(sets, axis=1)
        yield part.column("node").to_numpy(), np.repeat(np.arange(len(sets)), [s.shape[1] for s in sets]), keys.astype(np.uint64), weights.view(np.float32)


def rooted(docs: DataFrame, threshold: float = 0.8, weight: Weight = np.asarray) -> DataFrame:
    """For every row of ``docs`` doc_id, node (a hash of its text) and root, the least node of its class.

    Both hashes are null for a text that is null or has no words. For the rest
    see :func:`near_duplicates`.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("node"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in pieces(batch.column("text")):
                text, keys, counts = shingles(Words(data, offsets, SPACED_LOWER))
                signature = throw_darts(text, keys, np.asarray(weight(counts), np.float64), high - low)
                bands = np.zeros((high - low, BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands + signature[:, k::ROWS] + GOLDEN)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                some = np.bincount(text, minlength=high - low) > 0
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), batch.column("node").slice(low, high - low), lists(pa.array(bands[some].ravel()), np.where(some, BANDS, 0)), lists(pa.array(sketches(signature).ravel()), np.full(high - low, 2 * SKETCH_PARTS))], names=["doc_id", "node", "bands", "sketch"])

    def pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in pieces(batch.column("text")):
                text, keys, counts = shingles(Words(data, offsets, SPACED_LOWER))
                cut = np.searchsorted(text, np.arange(high - low + 1))
                keys, weights = (keys >> np.uint64(32)).astype(np.uint32), np.asarray(weight(counts), np.float32)
                sets = []
                for a, b in zip(cut[:-1], cut[1:], strict=True):
                    own, number = np.unique(keys[a:b], return_inverse=True)
                    sets.append(own.tobytes() + np.bincount(number, weights[a:b], len(own)).astype(np.float32).tobytes())
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(low, high - low), pa.array(sets, pa.binary())], names=["node", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [weighted_jaccard(a, b) >= threshold - 1e-9 for a, b in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(sign, f"doc_id {kind}, node long, bands array<long>, sketch array<long>"), "signatures")
    members = bucket_members(signed.dropDuplicates(["node"]).select(F.explode("bands").alias("bucket"), "node", "sketch"))
    own = stored(signed.select("doc_id", F.when(F.size("bands") > 0, F.col("node")).alias("node")), "text_nodes")
    discard(signed)
    candidates = stored(members.select("node").distinct(), "candidates")
    texts = docs.select("node", "text").join(candidates, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    sets = stored(texts.mapInArrow(pack_sets, "node long, shingles binary"), "shingle_sets")

    def alike(pairs: DataFrame) -> DataFrame:
        of_a, of_b = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"of_{k}")) for k in "ab")
        return pairs.join(of_a, "a").join(of_b, "b").mapInArrow(compare, "a long, b long")

    def rare(nodes: DataFrame) -> DataFrame:
        return rare_parts(sets.join(nodes, "node", "left_semi"), unpacked, threshold)

    roots = alike_groups(members, alike, can_reach(threshold), rare, threshold)
    discard(members, candidates, sets)
    return own.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, weight: Weight = np.asarray) -> DataFrame:
    """The class of near-copies that each document belongs to.

    Documents are near-copies if the weighted Jaccard similarity of their
    shingles is ``threshold`` or more; chains of near-copies make a class.
    Words stand between white space, A-Z read as a-z. ``weight`` turns
    occurrences in a document into weights. Equal texts are compared once.

    ``docs`` has doc_id and text. Returns doc_id and class_id, the smallest
    doc_id of the class, for every row. A text that is null or has no words is
    like no other: its class_id is its own doc_id.
    """
    grouped = rooted(docs, threshold, weight)
    least = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return grouped.join(least, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-copies of every document."""
    return near_duplicates(read_documents(spark, sf_dir))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without near-copies of others: of each class the one with the smallest id.

    Null ids come last; of different texts with that id the one with the smallest
    hash stays. Repeated rows of that document count as copies too. Documents
    without words all stay.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")
    first = rooted(docs).where("root is not null").groupBy("root").agg(F.min(place).alias("first")).select(F.col("first.doc_id").alias("first_id"), F.col("first.node").alias("first_node"))
    blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    packed = docs.where(~blank).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("first_node"))
    chosen = packed.join(first, "first_node").where(F.col("row.doc_id").eqNullSafe(F.col("first_id"))).dropDuplicates(["first_node"])
    return docs.where(blank).unionByName(chosen.select(*[F.col("row")[c].alias(c) for c in docs.columns]))
