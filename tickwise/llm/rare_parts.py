"""Find all pairs of similar sets by the rarest parts that they share.

Order the parts of every set in the same way and take parts from the front until
those left hold less than the threshold's share of the set's weight. Two sets
whose weighted Jaccard similarity reaches the threshold then share one of the
parts taken, whatever the order is. With rare parts in front, few sets share
one: what a large family has in common lies at the back.

Texts from one template still share many. A bitmap of every set rules most such
pairs out where they meet: every bit in which two bitmaps differ stands for a part
that only one of the sets has, so no similar pair is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.store import shuffles_dropped
from tickwise.llm.words import mix

#: Holders are counted by so many hash values of parts; an uneven order costs time, not pairs.
SLOTS = 1 << 20
#: The order needs no exact counts: a byte for each slot holds their logarithm, 0 for a single holder.
LEVELS_PER_DOUBLING = 8
#: A set's bitmap has so many words of 64 bits.
BITMAP = [f"bits_{k}" for k in range(4)]
#: Room for rounding, as a share of a set's weight.
SLACK = 1e-5

#: Cuts a batch into runs of sets: node of each set; set number, part and weight of each part, parts of a set different.
Cut = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]


def bitmaps(owner: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """For each owner, in order, a bitmap in which each of its parts flips one bit; ``owner`` is sorted."""
    spread = mix(parts + np.uint64(1))
    word, bit = spread >> np.uint64(6) & np.uint64(len(BITMAP) - 1), np.uint64(1) << (spread & np.uint64(63))
    begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    return np.stack([np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), begins) for k in range(len(BITMAP))], axis=1).view(np.int64)


def can_be_alike(threshold: float) -> Column:
    """Whether the bitmaps of two sets, the second one's columns named other_, leave room for ``threshold``."""
    apart = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"other_{b}"))) for b in BITMAP), F.lit(0))
    return apart * F.least("least", "other_least") <= ((1 - threshold) / (1 + threshold) + SLACK) * (F.col("weight") + F.col("other_weight"))


def rare_parts(items: DataFrame, cut: Cut, threshold: float) -> DataFrame:
    """The rare parts by which alike sets find each other: node, part, weight, rest, least, bitmap.

    weight is that of the whole set, rest that of its parts from this one on,
    least that of its lightest part. The bitmap's words are the columns ``BITMAP``.
    Parts that only one set holds are left out.
    """

    def slots(parts: np.ndarray) -> np.ndarray:
        return (mix(parts) % np.uint64(SLOTS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, _, parts, _ in cut(batch):
                total += np.bincount(slots(parts), minlength=SLOTS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": some.astype(np.int32), "holders": total[some]})

    counted = items.mapInArrow(count, "slot int, holders long").groupBy("slot").agg(F.sum("holders").alias("holders"))
    level = F.least(F.ceil(LEVELS_PER_DOUBLING * F.log2("holders")), F.lit(255)).cast("short")
    with shuffles_dropped(items.sparkSession):
        counted = counted.where("holders > 1").select("slot", level.alias("level")).toArrow()
    levels = np.zeros(SLOTS, np.uint8)
    levels[counted["slot"].to_numpy()] = counted["level"].to_numpy()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, owner, parts, weights in cut(batch):
                held = levels[slots(parts)]
                order = np.lexsort((parts, held, owner))
                owner, parts, weights, held = owner[order], parts[order], weights[order].astype(np.float64), held[order]
                total = np.bincount(owner, weights, len(nodes))
                before = np.cumsum(weights) - weights
                rest = total[owner] - before + (np.cumsum(total) - total)[owner]
                taken = (rest >= (threshold - SLACK) * total[owner]) & (held > 0)
                if not taken.any():
                    continue
                begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                place = np.searchsorted(owner[begins], owner[taken])
                least, bits = np.minimum.reduceat(weights, begins)[place], bitmaps(owner, parts)[place]
                yield pa.RecordBatch.from_pydict({"node": nodes[owner[taken]], "part": parts[taken].view(np.int64), "weight": total[owner[taken]], "rest": rest[taken], "least": least} | {b: bits[:, k] for k, b in enumerate(BITMAP)})

    return items.mapInArrow(choose, f"node long, part long, weight double, rest double, least double, {', '.join(f'{b} long' for b in BITMAP)}")
