"""Token counts of whole documents, with huge documents encoded in overlapping chunks.

A SentencePiece encoder needs memory in proportion to the text it is given,
so a very long document is cut into chunks that overlap. Two neighbouring
encodings are spliced at a character position that is a token boundary in
both and that no vocabulary piece could ever span; everything before it is
counted from the earlier chunk, everything after it from the later one. When
the overlap holds no such position, it is widened until one is found or both
chunks have become one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from edupulse.llm.batches import text_slices

SPACE = "▁"  # how SentencePiece writes a space inside pieces


class ChunkedCounter:
    """Counts the ids a SentencePiece model gives, chunk by chunk for long texts."""

    def __init__(self, model: bytes, chunk_chars: int, overlap_chars: int):
        if not 0 < overlap_chars < chunk_chars:
            raise ValueError("overlap_chars must be positive and smaller than chunk_chars")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        # Only a model that leaves characters as they are lets positions in the text prove a boundary.
        self.can_splice = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
        self.joined = {p.piece[i : i + 2] for p in proto.pieces for i in range(len(p.piece) - 1)}
        self.prefix_chars = int(rules.add_dummy_prefix)
        #: Characters that begin in a piece; of a character written as bytes, the first byte holds it.
        self.chars = np.array([self._chars(p) for p in proto.pieces], np.int64)

    @staticmethod
    def _chars(piece: sentencepiece_model_pb2.ModelProto.SentencePiece) -> int:
        if piece.type == piece.BYTE:
            return int(int(piece.piece[1:-1], 16) & 0xC0 != 0x80)
        return len(piece.piece)

    def counts(self, texts: list[str]) -> list[int]:
        found = [0] * len(texts)
        short = [i for i, t in enumerate(texts) if len(t) <= self.chunk_chars or not self.can_splice]
        for i, ids in zip(short, self.processor.encode([texts[i] for i in short], num_threads=1), strict=True):
            found[i] = len(ids)
        for i in set(range(len(texts))).difference(short):
            found[i] = self.count_long(texts[i])
        return found

    def boundaries(self, text: str, start: int, end: int) -> np.ndarray:
        """Where each token of ``text[start:end]`` begins, as positions in ``text``."""
        chars = self.chars[self.processor.encode(text[start:end])]
        return np.maximum(np.cumsum(chars) - np.maximum(chars, 1) - self.prefix_chars, 0) + start

    def count_long(self, text: str) -> int:
        start, end = 0, self.chunk_chars
        current, counted_from, total = self.boundaries(text, start, end), 0, 0
        while end < len(text):
            next_end, overlap = end + self.chunk_chars - self.overlap_chars, self.overlap_chars
            while True:
                next_start = end - overlap
                if next_start <= start:  # no boundary in the whole chunk: encode both as one
                    current = self.boundaries(text, start, next_end)
                    break
                following = self.boundaries(text, next_start, next_end)
                splice = self.splice_point(text, current, following, max(next_start, counted_from))
                if splice is not None:
                    total += int(np.count_nonzero((current >= counted_from) & (current < splice)))
                    start, current, counted_from = next_start, following, splice
                    break
                overlap *= 2
            end = next_end
        return total + int(np.count_nonzero(current >= counted_from))

    def splice_point(self, text: str, left: np.ndarray, right: np.ndarray, after: int) -> int | None:
        """The last boundary of both encodings whose two neighbouring characters no piece joins."""
        for p in np.intersect1d(left, right)[::-1].tolist():
            if p <= after:
                return None
            if text[p - 1 : p + 1].replace(" ", SPACE) not in self.joined:
                return p
        return None


@lru_cache(maxsize=2)
def _counter(model: bytes, chunk_chars: int, overlap_chars: int) -> ChunkedCounter:
    return ChunkedCounter(model, chunk_chars, overlap_chars)


def count_tokens(
    docs: DataFrame, model: bytes, limit: int = 4096, chunk_chars: int = 32_768, overlap_chars: int = 256
) -> DataFrame:
    """Token count of every document's whole text under a SentencePiece model.

    Returns one row per input row with doc_id (null where it is null), n_bytes
    (UTF-8), n_tokens (no begin or end ids) and over_limit (n_tokens > limit).
    A null or empty text has 0 bytes and 0 tokens, repeated rows repeat, and
    other columns of ``docs`` are ignored whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model, chunk_chars, overlap_chars)
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(counter.counts(texts), pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
