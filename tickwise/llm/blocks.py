"""Statistics of the whole corpus for every word window, at little shuffle cost.

Asking for the corpus count of every n-gram row by row would shuffle several
times the text. Here documents are dealt into blocks of some megabytes. Each
block asks once for each different key it holds, with its own count (or least
document), packed into arrays by key range. One task per key range combines
what all blocks said of a key and answers only where the corpus knows more than
the block itself, so a key found in one block alone costs nothing on the way
back. A key that every document holds is asked for once per block at most,
which keeps common keys from piling up.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.store import text_size
from tickwise.llm.words import Alphabet, Words, pieces

BLOCK_BYTES = 1 << 23
ASKED = "shard long, block long, keys binary, values binary"
ANSWERS = "block long, keys binary, values binary, n_keys long, total long"


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Deal documents into blocks by a hash of id and text; also the number of blocks."""
    blocks = max(1, math.ceil(text_size(docs) / block_bytes))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))), blocks


def hash_texts(texts: pa.Array, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts of a block, and where each text's words begin."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, data, offsets in pieces(texts):
        words = Words(data, offsets, alphabet)
        hashes.append(words.hashes)
        sizes.append(np.diff(words.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


def pack(values: np.ndarray) -> bytes:
    """64-bit values byte by byte: all lowest bytes first; equal bytes then stand together and compress."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as steps, whose upper bytes are mostly zero."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def ask(block: int, keys: np.ndarray, values: np.ndarray, shards: int) -> pa.Table:
    """A block's question: sorted different keys with its own value of each, by key range."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    ids, cuts = np.unique(shard, return_index=True)
    cuts = np.append(cuts, len(keys))
    packed = [[how(x[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for how, x in ((pack_keys, keys), (pack, values))]
    return pa.table({"shard": pa.array(ids, pa.int64()), "block": pa.array(np.full(len(ids), block), pa.int64()), "keys": pa.array(packed[0], pa.binary()), "values": pa.array(packed[1], pa.binary())})


def combine(asked: DataFrame, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Merge the blocks' values of each key and answer the blocks that were not up to date.

    ``merge(values, starts)`` reduces runs of values, as ``np.add.reduceat`` does.
    Each key range adds a row for block -1 with its number of keys with a value
    and a marker bit (the lowest bit set), and the sum of their values.
    """

    def answer(table: pa.Table) -> pa.Table:
        keys = [unpack_keys(x) for x in table["keys"].to_pylist()]
        sizes = [len(x) for x in keys]
        keys, own = np.concatenate(keys), np.concatenate([unpack(x, np.int64) for x in table["values"].to_pylist()])
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        merged = merge(own[order], starts)
        marked = (ranked[starts] & np.uint64(1) == 1) & (merged > 0)
        told = np.empty_like(own)
        told[order] = np.repeat(merged, np.diff(np.append(starts, len(ranked))))
        news, at = told != own, np.concatenate(([0], np.cumsum(sizes)))
        parts = [(b, pack_keys(keys[i:j][news[i:j]]), pack(told[i:j][news[i:j]])) for b, i, j in zip(table["block"].to_pylist(), at[:-1], at[1:], strict=True) if news[i:j].any()]
        blocks, packed, values = zip(*parts, (-1, b"", b""), strict=True)
        zeros = [0] * len(parts)
        return pa.table({"block": pa.array(blocks, pa.int64()), "keys": pa.array(packed, pa.binary()), "values": pa.array(values, pa.binary()), "n_keys": pa.array([*zeros, int(marked.sum())], pa.int64()), "total": pa.array([*zeros, int(merged[marked].sum())], pa.int64())})

    return asked.groupBy("shard").applyInArrow(answer, ANSWERS)


class Told:
    """What the corpus told a block: values of keys that differ from the block's own."""

    def __init__(self, answers: pa.Table):
        keys = np.concatenate([np.zeros(0, np.uint64), *map(unpack_keys, answers["keys"].to_pylist())])
        values = np.concatenate([np.zeros(0, np.int64), *(unpack(x, np.int64) for x in answers["values"].to_pylist())])
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def update(self, keys: np.ndarray, own: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return own
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], own)


def with_answers(blocks: DataFrame, answers: DataFrame, work: Callable[[pa.Table, Told], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on each block with its answers."""

    def both(texts: pa.Table, told: pa.Table) -> pa.Table:
        return work(texts, Told(told))

    told = answers.where("block >= 0").select("block", "keys", "values")
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(both, schema)


