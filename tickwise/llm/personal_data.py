"""Find personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Terms near them are then judged by the whole corpus: if most documents that hold
a term hold it beside one and the same address or number, the term reveals whose
it is. Every occurrence of all these is replaced by the name of its kind.
Equal texts count once. A term is a word of letters of any length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.store import read_documents, stored
from tickwise.llm.words import ALPHANUMERIC, Words, pieces, windows

KINDS = ("email", "ip", "card", "phone", "term")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]*\Z")
#: A number can't start inside digits: there it would fail as at their start.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPANS = "array<struct<kind: string, start: int, end: int>>"
#: Terms that one pass over the documents looks for.
TERMS_AT_ONCE = 1_000_000


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def local_part(text: str, at: int, least: int) -> int:
    """Where the name before an @ starts, no earlier than ``least``."""
    size = 64
    while True:
        low = max(least, at - size)
        start = BEFORE_AT.search(text[low:at]).start() + low
        if start > low or low == least:
            return start
        size *= 4


def find_base(text: str) -> list[tuple[int, int, int]]:
    """Personal data by pattern: start, number of the kind, end."""
    found, last = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = local_part(text, m.start(), last)
            if start < m.start():
                found.append((start, 0, m.end()))
                last = m.end()
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def hash_of(text: str) -> int:
    """A hash of the words of an entity, in their order."""
    raw = np.frombuffer(text.encode(), np.uint8)
    hashes = Words(raw, np.array([0, len(raw)]), ALPHANUMERIC).hashes
    return int(windows(hashes, len(hashes))[0].view(np.int64))


def worded(texts: pa.Array) -> pa.Array:
    """Texts with a space for each sign beyond ASCII that is no letter, mark or digit."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")


def surroundings(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """For each find the terms nearby: entity, context, term, and documents, which is 1 once for an entity and term of a text.

    They reach to the ``reach``-th term of four or more letters on either side,
    as short words say little, and at most 20 times as many words.
    """
    for batch in batches:
        rows = {"entity": [], "context": [], "term": [], "documents": []}
        for low, high, data, offsets in pieces(worded(batch.column("text"))):
            words = Words(data, offsets, ALPHANUMERIC)
            letters, digits = (np.concatenate(([0], np.cumsum(x))) for x in ((data & 0xC0) != 0x80, (data >= 48) & (data <= 57)))
            is_term = digits[words.ends] == digits[words.starts]
            long = np.concatenate(([0], np.cumsum(is_term & (letters[words.ends] - letters[words.starts] >= 4))))
            for row, text in enumerate(batch.column("text").slice(low, high - low).to_pylist()):
                seen = set()
                for start, _, end in find_base(text or ""):
                    left, right = (offsets[row] + np.searchsorted(letters[offsets[row] + 1:offsets[row + 1] + 1], letters[offsets[row]] + k, side="right") for k in (start, end))
                    a, b = np.searchsorted(words.ends, left, side="right"), np.searchsorted(words.starts, right)
                    first = max(words.first[row], a - 20 * reach, np.searchsorted(long, long[a] - reach))
                    last = min(words.first[row + 1], b + 20 * reach, np.searchsorted(long, long[b] + reach, side="right") - 1)
                    near = np.concatenate((np.arange(first, a), np.arange(b, last)))
                    terms = np.unique(words.hashes[near[is_term[near]]].view(np.int64)).tolist()
                    entity = hash_of(text[start:end])
                    rows["entity"] += [entity] * len(terms)
                    rows["context"] += [hash(tuple(terms))] * len(terms)
                    rows["term"] += terms
                    rows["documents"] += [int((entity, t) not in seen) for t in terms]
                    seen.update((entity, t) for t in terms)
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in rows.items()})


def each_text_once(docs: DataFrame) -> DataFrame:
    """The different texts of documents. Only texts that occur repeatedly are moved."""
    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("copy"))
    repeated = stored(texts.groupBy("copy").count().where("count > 1").select("copy"), "repeated_texts")
    one = stored(texts.join(repeated, "copy", "left_semi").groupBy("copy").agg(F.first("text").alias("text")), "copied_texts")
    return texts.join(repeated, "copy", "left_anti").select("text").union(one.select("text"))


def revealing_terms(docs: DataFrame, share: float, least_contexts: int, reach: int) -> DataFrame:
    """Hashes of terms of whose different texts at least ``share`` hold the same entity nearby."""
    texts = each_text_once(docs)
    seen = texts.mapInArrow(lambda b: surroundings(b, reach), "entity long, context long, term long, documents long").groupBy("entity", "term", "context").agg(F.sum("documents").alias("documents"))
    beside = seen.groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("documents").alias("beside")).where(F.col("contexts") >= least_contexts)
    beside = stored(beside.groupBy("term").agg(F.max("beside").alias("beside")), "terms_beside")
    total = None
    for part in parts_of(beside):
        counted = texts.mapInArrow(lambda b, part=part: count_terms(b, part), "term long, documents long")
        total = counted if total is None else total.union(counted)
    if total is None:
        return beside.select("term")
    total = total.groupBy("term").agg(F.sum("documents").alias("documents"))
    return stored(beside.join(total, "term").where(F.col("beside") >= share * F.col("documents")).select("term"), "revealing_terms")


def parts_of(terms: DataFrame) -> Iterator[np.ndarray]:
    """Term hashes in parts of about ``TERMS_AT_ONCE``."""
    parts = math.ceil(terms.count() / TERMS_AT_ONCE)
    for k in range(parts):
        yield np.sort(terms.where(F.pmod("term", F.lit(parts)) == k).select("term").toPandas()["term"].to_numpy(np.int64))


def among(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(terms, hashes.view(np.int64)), len(terms) - 1)
    return np.flatnonzero(terms[at] == hashes.view(np.int64))


def count_terms(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many texts each term occurs."""
    for batch in batches:
        for _, _, data, offsets in pieces(worded(batch.column("text"))):
            words = Words(data, offsets, ALPHANUMERIC)
            at = among(words.hashes, terms)
            pairs = np.unique(np.stack((words.texts()[at], words.hashes[at].view(np.int64))), axis=1)
            found, documents = np.unique(pairs[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"term": found, "documents": documents.astype(np.int64)})


def generalised(text: str, spans: list[tuple[int, int, int]]) -> str:
    """A text with its spans, in order, replaced by their kinds; spans that overlap are replaced as one."""
    parts, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def mark(batches: Iterator[pa.RecordBatch], parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in pieces(worded(batch.column("text"))):
            texts = [t or "" for t in batch.column("text").slice(low, high - low).to_pylist()]
            spans = [find_base(t) for t in texts]
            words = Words(data, offsets, ALPHANUMERIC) if parts else None
            for at in sorted({int(k) for part in parts for k in among(words.hashes, part)}):
                row = int(np.searchsorted(words.first, at, side="right")) - 1
                start, end = (len(data[offsets[row]:x[at]].tobytes().decode()) for x in (words.starts, words.ends))
                if not any(a < end and start < b for a, kind, b in spans[row] if kind < 4):
                    spans[row].append((start, 4, end))
            clean = [None if t is None else generalised(t, sorted(own)) for t, own in zip(batch.column("text").slice(low, high - low).to_pylist(), spans, strict=True)]
            made = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in sorted(own)] for own in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), pa.array(made, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))), pa.array(clean, pa.string())], names=["doc_id", "spans", "clean_text"])


def find_personal_data(docs: DataFrame, share: float = 0.5, least_contexts: int = 3, reach: int = 5) -> DataFrame:
    """The spans of personal data, and of terms that reveal it, in every document, and its text without them.

    A term is revealing if it stands near one address or number, see
    :func:`surroundings`, in at least ``least_contexts`` different surroundings
    and in at least ``share`` of all different texts that hold the term. Returns doc_id,
    spans (kind, start and end in characters, end exclusive, by start) and
    clean_text, where each span is generalised to its kind, for every row. A null
    or empty text has no spans and stays as it is.
    """
    terms = revealing_terms(docs, share, least_contexts, reach)
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = list(parts_of(terms))
    return docs.select("doc_id", "text").mapInArrow(lambda b: mark(b, parts), f"doc_id {kind}, spans {SPANS}, clean_text string")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of personal data in every document, a digest of the spans found by pattern, all spans, and the text without them."""
    found = find_personal_data(read_documents(spark, sf_dir))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), "clean_text")
