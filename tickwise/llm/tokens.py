"""Count tokens by section with one encoding of each whole document.

Encoding sections one by one gives other tokens than training sees, since
tokens may cross from one section to the next. Here each text is encoded once,
the tokens' character spans are joined to the spans of the sections, and a
token that crosses a boundary is allocated by a stated rule:

* ``most``: to the section that holds most of its bytes, the earlier one on a tie;
* ``first``: to the section in which it starts;
* ``share``: to every section it touches, in proportion to its bytes there.

Under each rule the sections' counts add up to the document's tokens.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tickwise.llm.store import read_documents
from tickwise.llm.words import pieces

#: How a text is cut before its pieces are encoded; belongs to the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("most", "first", "share")


@functools.cache
def encoder(ranks: bytes):
    """An encoder and the length in bytes of each of its tokens; made once in each worker."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def line_ends(data: np.ndarray) -> np.ndarray:
    """Sections are lines: each ends after its line feed, the last with the text."""
    ends = np.flatnonzero(data == 10) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; both kinds of spans cover the text without gaps."""
    counts = np.zeros(len(section_ends), np.float64)
    starts = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    inside = first == last
    counts += np.bincount(first[inside], minlength=len(section_ends))
    for token in np.flatnonzero(~inside):
        touched = np.arange(first[token], last[token] + 1)
        edges = np.concatenate(([starts[token]], section_ends[touched[:-1]], [token_ends[token]]))
        share = np.diff(edges) / (token_ends[token] - starts[token])
        if rule == "share":
            counts[touched] += share
        else:
            counts[touched[0 if rule == "first" else int(np.argmax(share))]] += 1
    return counts


def characters(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Byte positions as character positions."""
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[at]


def count_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, rule: str) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "section", "start", "end", "tokens", "doc_tokens"]
    encoding, sizes = encoder(ranks)
    for batch in batches:
        ends = batch.column("section_ends") if "section_ends" in batch.schema.names else None
        for low, high, data, offsets in pieces(batch.column("text")):
            row, section, start, end, tokens, total = [], [], [], [], [], []
            for k in range(high - low):
                own = data[offsets[k]:offsets[k + 1]]
                if ends is None or not ends[low + k].is_valid:
                    stops = line_ends(own)
                else:
                    given = np.unique(np.array(ends[low + k].as_py(), np.int64))
                    edge = np.append(np.flatnonzero((own & 0xC0) != 0x80), len(own))
                    stops = np.unique(np.append(edge[given[(given > 0) & (given < len(edge))]], len(own)))
                token_ends = np.cumsum(sizes[encoding.encode_to_numpy(own.tobytes().decode())])
                counts = allocate(token_ends, stops, rule)
                marks = characters(own, stops)
                row.append(np.full(len(stops), low + k))
                section.append(np.arange(len(stops)))
                start.append(np.concatenate(([0], marks[:-1])))
                end.append(marks)
                tokens.append(counts)
                total.append(np.full(len(stops), len(token_ends)))
            ids = pc.take(batch.column("doc_id"), pa.array(np.concatenate(row)))
            yield pa.RecordBatch.from_arrays([ids, *[pa.array(np.concatenate(x).astype(np.int64)) for x in (section, start, end)], pa.array(np.concatenate(tokens)), pa.array(np.concatenate(total).astype(np.int64))], names=names)


def count_tokens(docs: DataFrame, vocabulary: str, rule: str = "most") -> DataFrame:
    """Tokens of every section of every document.

    ``vocabulary`` is the path of a byte-level BPE rank file, read once and sent
    to the tasks; such files hold a few megabytes. If ``docs`` has a column
    section_ends (array of the characters' positions where sections end), it
    gives the sections; otherwise, and where it is null, they are the lines.
    Positions outside the text are ignored and a last section takes the rest.

    Returns doc_id, section (from 0), start and end (characters, end exclusive),
    tokens, and doc_tokens, the tokens of the whole document. A null or empty
    text has one empty section with no tokens. Repeated rows are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    used = docs.select("doc_id", "text", *["section_ends"] * ("section_ends" in docs.columns))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return used.mapInArrow(functools.partial(count_batches, ranks=ranks, rule=rule), f"doc_id {kind}, section long, start long, end long, tokens double, doc_tokens long")


def section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each line of each document, by the vocabulary in the folder TOKENIZER_DIR."""
    return count_tokens(read_documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
