"""SentencePiece encoding and decoding of whole texts by backtracking over piece matches.

A merge-type (BPE) SentencePiece model joins the best-scored neighbouring
symbols until nothing more joins. The same ids come out of a left-to-right
search: an Aho-Corasick automaton lists the pieces that start at each
position, the longest is tried first, and a piece may follow another only if
merging the characters of the two from scratch gives back exactly these two.
A position from which the text cannot be finished is remembered in a bit
field and never entered again.

No piece spans certain character pairs (a letter and the space or comma after
it, or anything next to a digit in models that split digits), so a text falls
into independent words whose encodings are kept and reused.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from edupulse.llm.batches import text_slices

SPACE = "▁"  # how SentencePiece writes a space inside pieces
MAX_WORDS = 500_000  # remembered encodings per Python worker; forgotten all at once when full
MAX_PAIRS = 1_000_000  # remembered piece-pair checks per Python worker


class PieceEncoder:
    """Exact encoder of a merge-type SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("only merge-type models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only models that keep characters as they are are supported")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.end_id = proto.trainer_spec.eos_id
        self.byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        self.pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.scores = [p.score for p in proto.pieces]
        self.texts = [p.piece for p in proto.pieces]
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            if self.merge(piece) == [piece]:  # others are never the result of merging
                self.matcher.add_word(piece, (len(piece), i))
        self.matcher.make_automaton()
        self.words = _Remembered(self.encode_word, MAX_WORDS)
        self.fits = _Remembered(self.merges_back, MAX_PAIRS)
        self.splitter = self._word_pattern()

    def _word_pattern(self) -> re.Pattern:
        """Words between which no piece can reach: runs of characters that pieces join, with the spaces before them."""
        long = [p for p in self.pieces if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in long):
            return re.compile(".+", re.DOTALL)
        group = {c: c for p in long for c in p if c != SPACE}

        def root(c: str) -> str:
            while group[c] != c:
                c = group[c]
            return c

        for piece in long:
            for a, b in pairwise(piece.lstrip(SPACE)):
                group[root(a)] = root(b)
        members: dict[str, str] = {}
        for c in sorted(group):
            members[root(c)] = members.get(root(c), "") + re.escape(c)
        runs = [f"{SPACE}*[{m}]+" for m in sorted(members.values(), key=len, reverse=True)]
        return re.compile("|".join([*runs, f"{SPACE}+", "."]), re.DOTALL)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text without begin or end id."""
        if not text:
            return np.empty(0, np.int32)
        words = self.splitter.findall((self.prefix + text).replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first among equals, until none joins."""
        parts = list(text)
        while True:
            options = [
                (-self.scores[i], at)
                for at in range(len(parts) - 1)
                if (i := self.pieces.get(parts[at] + parts[at + 1])) is not None
            ]
            if not options:
                return parts
            at = min(options)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def merges_back(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring pieces survive merging their characters anew."""
        texts = [self.texts[i] for i in pair]
        return self.merge("".join(texts)) == texts

    def encode_word(self, word: str) -> bytes:
        starts: list[list[tuple[int, int]]] = [[] for _ in word]
        for last, match in self.matcher.iter(word):  # by end, so the longest piece of each start comes last
            starts[last - match[0] + 1].append(match)
        fits, position, failed, before, taken = self.fits, 0, 0, -1, []
        while position < len(word):
            options = starts[position]
            while options:
                length, piece = options.pop()
                if not failed >> (position + length) & 1 and (before < 0 or fits[before, piece]):
                    taken.append((position, before, piece))
                    position, before = position + length, piece
                    break
            else:
                tried = failed >> position & 1
                failed |= 1 << position
                if tried or self.matcher.exists(word[position]):
                    position, before, _ = taken.pop()
                else:  # no piece starts here: the character stands for its bytes
                    taken.append((position, before, -1))
                    position, before = position + 1, -1
        ids: list[int] = []
        for at, _, piece in taken:
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in word[at].encode()]
        return array("i", ids).tobytes()


class _Remembered(dict):
    """Results of a function by argument, forgotten when there are too many."""

    def __init__(self, function, most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.function(key)
        return value


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode_pieces(docs: DataFrame, model: bytes, add_end: bool = True) -> DataFrame:
    """Encode every whole text; returns doc_id and ids (array of int), one row per input row.

    A null or empty text has no ids but the end id. Repeated rows repeat, and
    other columns of ``docs`` are ignored whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        end = np.array([encoder.end_id] * add_end, np.int32)
        for part, texts in text_slices(batches):
            ids = [x for t in texts for x in (encoder.encode(t), end)]
            sizes = np.array([len(x) for x in ids], np.int64).reshape(-1, 2).sum(axis=1)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ids back to text; returns doc_id, ids and text. Null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [None if ids is None else decoder.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
