"""Score documents for toxicity with a lexicon that tolerates misspelling.

The lexicon is learned from labelled documents. Its terms form a trie, which is
intersected with Levenshtein automata into one deterministic automaton that
accepts every word within one edit of a term. A window around each match tells
abuse from quotation: quotation marks nearby speak for a quote, further matches
nearby for abuse. A logistic model weighs these signs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.store import read_documents, stored
from tickwise.llm.words import pieces

QUOTES = re.compile("[\"'«»“”„‘’]")
#: Shorter terms are matched exactly; one edit would turn them into other words.
FUZZY_LENGTH = 5
WINDOW = 60


class Lexicon:
    """An automaton over letters that finds terms and words one edit away from them."""

    def __init__(self, terms: dict[str, float]):
        self.terms, self.weights = list(terms), np.array([*terms.values(), 0.0])
        letters = sorted(set("".join(terms)))
        number = {c: k + 2 for k, c in enumerate(letters)}
        #: 0: no letter, 1: a letter of no term, others: letters in either case.
        self.classes = np.array([number.get(chr(c).lower(), 1) if chr(c).isalpha() else 0 for c in range(1 << 16)], np.int16)
        children, ends = [{}], {}
        for k, term in enumerate(self.terms):
            node = 0
            for c in term:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            ends[node] = k

        def close(states: dict[int, int]) -> frozenset:
            """Add what leaving out a letter of the term reaches."""
            for node, edits in list(states.items()):
                if edits == 0:
                    for child in children[node].values():
                        states.setdefault(child, 1)
            return frozenset(states.items())

        def step(states: frozenset, c: str | None) -> frozenset:
            after: dict[int, int] = {}
            for node, edits in states:
                if c in children[node]:
                    after[children[node][c]] = min(edits, after.get(children[node][c], 1))
                if edits == 0:
                    for other in (node, *children[node].values()):
                        after.setdefault(other, 1)
            return close(after)

        start = close({0: 0})
        seen, rows, accepts = {frozenset(): 0, start: 1}, [], []
        for states in (queue := [frozenset(), start]):
            hits = sorted((edits, ends[node]) for node, edits in states if node in ends and (edits == 0 or len(self.terms[ends[node]]) >= FUZZY_LENGTH))
            accepts.append((hits[0][1], hits[0][0]) if hits else (-1, 0))
            row = [0]
            for c in (None, *letters):
                after = step(states, c)
                if after not in seen:
                    seen[after] = len(seen)
                    queue.append(after)
                row.append(seen[after])
            rows.append(row)
        self.next, self.accepts = np.array(rows, np.int32), np.array(accepts, np.int32)

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where matching words start, their terms and edits."""
        code = np.frombuffer((text + " ").encode("utf-32-le"), np.uint32)
        kinds = np.where(code < 1 << 16, self.classes[np.minimum(code, 0xFFFF)], 1)
        start = np.flatnonzero((kinds > 0) & (np.concatenate(([0], kinds[:-1])) == 0))
        at, state, found = start, np.ones(len(start), np.int32), []
        while len(at):
            kind = kinds[at]
            over = kind == 0
            found.append(np.stack((start[over], *self.accepts[state[over]].T)))
            state = self.next[state, kind]
            live = ~over & (state > 0)
            start, at, state = start[live], at[live] + 1, state[live]
        hits = np.concatenate([*found, np.zeros((3, 0), np.int64)], axis=1).astype(np.int64)
        hits = hits[:, hits[1] >= 0]
        return tuple(hits[:, np.argsort(hits[0], kind="stable")])


SIGNS = 7


def signs(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    """What the model looks at, for every document."""
    for batch in batches:
        for low, high, data, offsets in pieces(batch.column("text")):
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            joined = "\n".join(texts)
            first = np.cumsum([0, *(len(t) + 1 for t in texts)])
            at, term, edits = lexicon.find(joined)
            doc = np.searchsorted(first, at, side="right") - 1
            quoted = np.array([len(QUOTES.findall(joined, max(int(first[d]), int(a) - WINDOW), min(int(first[d + 1]), int(a) + WINDOW))) >= 2 for a, d in zip(at, doc, strict=True)], bool)
            near = np.zeros(len(at), bool)
            close = (np.diff(at) <= WINDOW) & (np.diff(doc) == 0)
            near[1:] |= close
            near[:-1] |= close
            weight = lexicon.weights[term]
            add = lambda x: np.bincount(doc, x, len(texts))
            own = np.stack([
                np.minimum(add(weight * (edits == 0) * ~quoted), 30) / 10, np.minimum(add(weight * (edits > 0) * ~quoted), 30) / 10,
                np.minimum(add(weight * quoted), 30) / 10, np.minimum(add(near * 1.0), 10) / 5, np.minimum(100 * add((edits == 0) * weight) / (np.diff(first) / 6 + 10), 30) / 10,
                np.log10(np.diff(first)), np.ones(len(texts))], axis=1)
            yield pa.RecordBatch.from_arrays([*[batch.column(c).slice(low, high - low) for c in batch.schema.names if c != "text"], pa.FixedSizeListArray.from_arrays(pa.array(own.ravel()), SIGNS).cast(pa.list_(pa.float64()))], names=[*[c for c in batch.schema.names if c != "text"], "signs"])


def fit(signs_of: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic model, by Newton's method with a small ridge."""
    weights = np.zeros(SIGNS)
    for _ in range(rounds if len(toxic) else 0):
        chance = 1 / (1 + np.exp(-np.clip(signs_of @ weights, -30, 30)))
        slope = signs_of.T @ (toxic - chance) - weights
        weights += np.linalg.solve((signs_of * (chance * (1 - chance))[:, None]).T @ signs_of + np.eye(SIGNS), slope)
    return weights


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """All words that speak clearly for toxic documents, with their log odds.

    There are at most as many as the labelled documents hold, whose number is bounded.
    """
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where(F.length("word").between(3, 40))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where("toxic >= 4")
    sizes = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, rest = (sizes[0] or 0) + 1, sizes[1] - (sizes[0] or 0) + 1
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("n") - F.col("toxic") + 0.5) / rest)
    return {r.word: r.odds for r in counts.withColumn("odds", odds).where("odds > 1.5").orderBy("word").collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """How likely each document is toxic, from 0 to 1.

    ``docs`` has doc_id and text; ``labels`` doc_id and toxic (0 or 1), nulls
    ignored. The lexicon and the model are learned from up
    to ``max_labelled`` labelled documents, chosen by a hash of their ids; a
    repeated id counts once. Returns doc_id and score for every row of ``docs``.
    A null text counts as empty. Without labels every score is 0.5.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    chosen = stored(chosen, "chosen_labels")
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "labelled_documents")
    lexicon = Lexicon(learn_terms(labelled))
    rows = labelled.select("toxic", "text").mapInArrow(lambda b: signs(b, lexicon), "toxic int, signs array<double>").toPandas()
    weights = fit(np.array(rows["signs"].tolist()).reshape(-1, SIGNS), rows["toxic"].to_numpy(float))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(lambda b: signs(b, lexicon), f"doc_id {kind}, signs array<double>")
    total = sum((F.col("signs")[k] * float(w) for k, w in enumerate(weights)), F.lit(0.0))
    return scored.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of all documents; labels of a quarter, chosen by a hash of the id, are held out."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    labels = read_documents(spark, sf_dir, "labels").where(~held_out)
    scored = score_toxicity(read_documents(spark, sf_dir), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
