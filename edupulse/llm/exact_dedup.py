"""Exact deduplication of documents by recipes of content-defined chunks.

Each normalised text is cut where a rolling hash of its last 32 bytes meets a
condition, so equal texts always fall into equal chunks. Chunks are
deduplicated once, by key and content, which proves that every key stands
for a single content. From then on a document is the ordered list of its
chunk keys, and only these short lists are grouped and joined: however long
a document is, its text is never moved again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.llm.batches import text_slices
from edupulse.session import cut_lineage

KEY_BYTES = 16
SHORTEST, LONGEST, CUT_BITS = 1024, 65_536, 12  # chunk bytes: at least, at most, and 2**12 on average beyond the least
#: A fixed random number for each byte value, for the rolling hash.
BYTE_HASH = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=4).digest() for b in range(256)), "<u4")
#: White space other than a single blank.
UNEVEN_SPACE = re.compile(rb"[\t-\r][ \t-\r]*| [ \t-\r]+")


def normalise(text: str) -> bytes:
    """The text in UTF-8 with each run of ASCII white space as one blank."""
    return UNEVEN_SPACE.sub(b" ", text.encode())


def cut_candidates(data: np.ndarray) -> np.ndarray:
    """Positions after which the hash of the last 32 bytes allows a cut."""
    rolling = BYTE_HASH[data]
    for step in (1, 2, 4, 8, 16):
        rolling[step:] += rolling[:-step] << np.uint32(step)
    return np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1


def chunk_texts(texts: list[bytes]) -> list[list[bytes]]:
    """Cut each text into chunks; a text's chunks depend on that text alone."""
    joined = b"".join(texts)
    cuts = cut_candidates(np.frombuffer(joined, np.uint8))
    ends = np.cumsum([len(t) for t in texts])
    found, start = [], 0
    for end, low, high in zip(ends.tolist(), np.searchsorted(cuts, ends - [len(t) for t in texts]), np.searchsorted(cuts, ends), strict=True):
        edges = [start]
        for cut in [*cuts[low:high].tolist(), end]:
            while cut - edges[-1] > LONGEST:
                edges.append(edges[-1] + LONGEST)
            if cut - edges[-1] >= SHORTEST or cut == end > edges[-1]:
                edges.append(cut)
        found.append([joined[a:b] for a, b in zip(edges, edges[1:])])
        start = end
    return found


def _key(chunk: bytes, seed: int, key_bytes: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed)[:key_bytes]


def distinct_chunks(docs: DataFrame, seed: int = 0, key_bytes: int = KEY_BYTES) -> DataFrame:
    """Every different chunk of the texts once, as key and content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            chunks = list({c for parts in chunk_texts([normalise(t) for t in texts]) for c in parts})
            keys = [_key(c, seed, key_bytes) for c in chunks]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(chunks, pa.binary())], ["key", "chunk"])

    return docs.select("text").mapInArrow(run, "key binary, chunk binary").distinct()


def recipes(docs: DataFrame, seed: int = 0, key_bytes: int = KEY_BYTES) -> DataFrame:
    """Per document its recipe (chunk keys in order, end to end) and the SHA-256 of its normalised text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            plain = [normalise(t) for t in texts]
            lists = [b"".join(_key(c, seed, key_bytes) for c in parts) for parts in chunk_texts(plain)]
            digests = [hashlib.sha256(t).hexdigest() for t in plain]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lists, pa.binary()), pa.array(digests)], ["doc_id", "recipe", "text_sha256"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, recipe binary, text_sha256 string")


def unambiguous_seed(docs: DataFrame, key_bytes: int = KEY_BYTES) -> int:
    """The first hash seed under which no two different chunks of these texts share a key."""
    for seed in count():
        shared = distinct_chunks(docs, seed, key_bytes).groupBy("key").count().filter("count > 1")
        if shared.isEmpty():
            return seed
    raise AssertionError("unreachable")


def exact_duplicates(docs: DataFrame, key_bytes: int = KEY_BYTES) -> DataFrame:
    """Group documents whose texts are equal once white-space runs count as one blank.

    Returns one row per input row: doc_id, keep_id (smallest doc_id of the
    group), group_size (rows), kept (this row stays) and text_sha256 (of the
    normalised text). A null text counts as empty. A row without doc_id stays
    only when no row of its group has one; rows that repeat a doc_id and its
    text are judged alike. Other columns are ignored whatever their names.
    """
    listed = cut_lineage(recipes(docs, unambiguous_seed(docs, key_bytes), key_bytes))
    groups = listed.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Written out, the groups are shuffled anew for the join, and a group of very many rows can be split there.
    return listed.join(cut_lineage(groups), "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )
