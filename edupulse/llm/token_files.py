"""Token files: documents as packed token ids, in order, with an index to every block.

A file holds segments, each a run of whole documents. The ids of a segment
are cut into blocks of 256. A block stores its smallest id and the distances
from it, packed in the width that fits most of them; the few that need more
bits stand in an exception list. The start of each block is indexed, so any
range of ids can be read without unpacking what comes before it. Segments are
rows of a Parquet table, which Spark commits safely on any shared storage.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from edupulse.llm.batches import text_slices

BLOCK = 256
SEGMENT_IDS = 1 << 18  # a segment is closed after this many ids
BINARY_COLUMNS = ("block_starts", "bases", "widths", "packed", "exception_starts", "exception_at", "exception_ids")
SEGMENT = pa.schema(
    [("file", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64())]
    + [("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]
    + [(name, pa.binary()) for name in BINARY_COLUMNS]
)
#: How byte-level models write each byte: printable ones as they are, the others as the characters from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_OF = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: Where byte-level models cut a text before they merge: contractions, letters, digits, marks, white space.
BYTE_LEVEL_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def merge_encoder(tokenizer: Tokenizer, model: dict) -> tiktoken.Encoding | None:
    """A faster encoder with the same ids as a byte-level ``tokenizer``, or None where they might differ.

    It merges any two neighbours that together are a token, the lowest id
    first, while the model merges listed pairs in the order of its list. Both
    do the same if ids follow that order and every token's own text is encoded
    as that token: two neighbours that make up a token can then only be the
    listed pair.
    """
    vocabulary = model["vocab"]
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    rising = all(a < b for a, b in pairwise([len(vocabulary) - len(made) - 1, *made]))
    changed = any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    if changed or not rising or any(len(tokenizer.model.tokenize(name)) != 1 for name in vocabulary):
        return None
    ranks = {bytes(map(BYTE_OF.__getitem__, name)): i for name, i in vocabulary.items()}
    return tiktoken.Encoding("merges", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})


class TextTokenizer:
    """Ids of whole texts as a tokenizers file defines them, special strings inside texts included."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        rules = json.loads(definition)
        before = rules.get("pre_tokenizer") or {}
        byte_level = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space", True)
        mergeable = byte_level and not rules.get("normalizer") and rules["model"]["type"] == "BPE"
        self.merges = merge_encoder(self.tokenizer, rules["model"]) if mergeable else None
        self.added = [t["content"] for t in rules.get("added_tokens", [])]

    def _merged(self, text: str) -> bytes | None:
        """Ids by merging alone; None for what only the library can encode."""
        if not self.merges or any(a in text for a in self.added):
            return None
        try:
            return self.merges.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
        except ValueError:  # white space of very many characters in a row
            return None

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        found = list(map(self._merged, texts))
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(others, self.tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False), strict=True):
            found[i] = np.array(e.ids, "<u4").tobytes()
        return found


@lru_cache(maxsize=1)
def _tokenizer(definition: bytes) -> TextTokenizer:
    return TextTokenizer(definition)


def pack(ids: np.ndarray, fitting: float = 0.98) -> dict[str, bytes]:
    """Pack ids into blocks; ``fitting`` is the share of a block's ids that its width must hold."""
    full = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK)]).reshape(-1, BLOCK)
    bases = full.min(axis=1, initial=np.iinfo(np.uint32).max)
    distances = full - bases[:, None]
    fitted = np.partition(distances, at := min(BLOCK - 1, int(fitting * BLOCK)), axis=1)[:, at]
    widths = np.frexp(fitted.astype(np.float64))[1].astype(np.uint8)
    row, column = np.nonzero(distances >> widths[:, None].astype(np.uint32))
    outliers = distances[row, column]
    packed: list[bytes] = [b""] * len(full)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        lines = distances[rows].astype("<u2" if width <= 16 else "<u4").view(np.uint8)
        if width not in (16, 32):  # else the bytes are packed as they are
            bits = np.unpackbits(lines.reshape(len(rows) * BLOCK, -1), axis=1, bitorder="little")[:, :width]
            lines = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
        for at, line in zip(rows.tolist(), lines, strict=True):
            packed[at] = line.tobytes()
    return {
        "block_starts": np.cumsum([0, *map(len, packed)]).astype("<u4").tobytes(),
        "bases": bases.astype("<u4").tobytes(),
        "widths": widths.tobytes(),
        "packed": b"".join(packed),
        "exception_starts": np.searchsorted(row, np.arange(len(full) + 1)).astype("<u4").tobytes(),
        "exception_at": column.astype(np.uint8).tobytes(),
        "exception_ids": outliers.astype("<u4").tobytes(),
    }


def unpack(segment: dict, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a segment, from the blocks that hold them."""
    low, high = first // BLOCK, -(-last // BLOCK)
    starts = np.frombuffer(segment["block_starts"], "<u4")[low : high + 1]
    widths = np.frombuffer(segment["widths"], np.uint8)[low:high]
    data = np.frombuffer(segment["packed"], np.uint8)
    found = np.zeros((high - low, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        lines = data[starts[rows][:, None] + np.arange(BLOCK * width // 8)]
        size = 16 if width <= 16 else 32
        if width != size:
            bits = np.zeros((len(rows) * BLOCK, size), np.uint8)
            bits[:, :width] = np.unpackbits(lines, axis=1, bitorder="little").reshape(-1, width)
            lines = np.packbits(bits, axis=1, bitorder="little").reshape(len(rows), -1)
        found[rows] = lines.view(f"<u{size // 8}")
    listed = np.frombuffer(segment["exception_starts"], "<u4")[low : high + 1].astype(np.int64)
    if high > low:
        inside = slice(int(listed[0]), int(listed[-1]))
        rows = np.repeat(np.arange(high - low), np.diff(listed))
        found[rows, np.frombuffer(segment["exception_at"], np.uint8)[inside]] = np.frombuffer(segment["exception_ids"], "<u4")[inside]
    found += np.frombuffer(segment["bases"], "<u4")[low:high, None]
    return found.reshape(-1)[first - low * BLOCK : last - low * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` to each document, and write them in doc_id order.

    Texts are ranged by doc_id before they are encoded, so each task writes
    one file of consecutive documents. A null text is an empty document; rows
    without doc_id come first; rows that share a doc_id follow each other by
    text; repeated rows are written again; other columns of ``docs`` are
    ignored whatever their names.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file = _tokenizer(tokenizer), TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        segment = first = size = 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = {"file": file, "segment": segment, "first": first, "n_ids": len(ids), "doc_ids": doc_ids, "sizes": [len(h) // 4 for h in held]}
            return pa.RecordBatch.from_pylist([row | pack(ids)], SEGMENT)

        for part, texts in text_slices(batches):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield closed()
                    segment, first, size = segment + 1, first + size, 0
                    doc_ids, held = [], []
        if held:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, from_arrow_schema(SEGMENT)).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers, end id included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1).to_pylist()[0]
                sizes = np.array(segment["sizes"], np.int64)
                ends = np.cumsum(sizes)
                data = unpack(segment, 0, segment["n_ids"]).astype("<u4").tobytes()
                ids = [data[4 * (e - s) : 4 * e] for s, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(segment["doc_ids"], pa.int64()),
                        pa.array(ends - sizes + segment["start"]),
                        pa.array(sizes),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    segments = spark.read.schema(from_arrow_schema(SEGMENT)).parquet(path)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    # The counts of files have a row per file, a few bytes each, so they are sent to the segments.
    files = segments.groupBy("file").agg(F.sum("n_ids").alias("ids")).select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    placed = segments.join(F.broadcast(files), "file").withColumn("start", F.col("before") + F.col("first"))
    return placed.select("start", "n_ids", "doc_ids", "sizes", *BINARY_COLUMNS).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
