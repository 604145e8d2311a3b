"""Text quality scores from supervised subword embeddings.

Every word is described by itself and by its character n-grams, each hashed
to a row of an embedding table. A document is the average of the rows of all
its words; a softmax layer turns the average into class probabilities. Table
and layer are learned together by stochastic gradient descent in NumPy.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
SIZE = 16  # numbers per embedding row
GRAM = 3  # characters per n-gram
REPEAT = b"\x00repeat"  # stands for the word pair in which a word follows itself
MAX_WORDS = 500_000  # remembered words per Python worker; forgotten all at once when full


def _features(word: str) -> list[int]:
    """Embedding rows of a word: the word itself and its character n-grams, edges marked."""
    marked = f"<{word}>"
    grams = [marked, *(marked[i : i + GRAM] for i in range(len(marked) - GRAM + 1))]
    return [zlib.crc32(g.encode()) % BUCKETS for g in grams]


REPEAT_ROW = zlib.crc32(REPEAT) % BUCKETS


def _counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of a text and how often each occurs."""
    words = text.split()
    rows = [r for w in words for r in _features(w)] + [REPEAT_ROW] * sum(map(eq, words, words[1:]))
    return np.unique(np.array(rows, np.int64), return_counts=True)


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs: per embedding row its pull towards class 1, and the layer's offset."""

    pull: bytes  # float32
    offset: float

    def score(self, text: Column | str) -> Column:
        """Probability (0 to 1) that a text is of class 1; null counts as empty."""
        model = self

        @F.arrow_udf("double")
        def run(texts: pa.Array) -> pa.Array:
            words = _word_pulls(model)
            return pa.array([words.score(t.as_py() or "") for t in texts], pa.float64())

        return run(text)


class _WordPulls(dict):
    """Summed pull and number of features of each word met so far."""

    def __init__(self, model: QualityModel):
        super().__init__()
        self.pull, self.offset = np.frombuffer(model.pull, np.float32).tolist(), model.offset

    def __missing__(self, word: str) -> complex:
        if len(self) >= MAX_WORDS:
            self.clear()
        rows = _features(word)
        # The number of features rides along as the imaginary part, so one sum serves both.
        self[word] = found = complex(sum(map(self.pull.__getitem__, rows)), len(rows))
        return found

    def score(self, text: str) -> float:
        words = text.split()
        repeats = sum(map(eq, words, words[1:]))
        total = sum(map(self.__getitem__, words), complex(repeats * self.pull[REPEAT_ROW], repeats))
        margin = self.offset + (total.real / total.imag if words else 0.0)
        return float(1 / (1 + np.exp(-margin)))


@lru_cache(maxsize=1)
def _word_pulls(model: QualityModel) -> _WordPulls:
    return _WordPulls(model)


def counted(text: Column | str) -> Column:
    """A text's embedding rows and how often each occurs, as a struct of two arrays."""

    @F.arrow_udf("rows array<long>, counts array<long>")
    def run(texts: pa.Array) -> pa.Array:
        found = [_counts(t.as_py() or "") for t in texts]
        columns = [pa.array([f[i] for f in found], pa.list_(pa.int64())) for i in range(2)]
        return pa.StructArray.from_arrays(columns, ["rows", "counts"])

    return run(text)


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = 5, rate: float = 0.5, seed: int = 0) -> QualityModel:
    """Fit table and softmax layer to texts labelled 0 or 1, each given as its embedding rows and their counts.

    Without examples every text scores 0.5.
    """
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    layer, offset = np.zeros((2, SIZE), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(examples)
    for step, at in enumerate(i for _ in range(epochs) for i in random.permutation(len(examples)).tolist()):
        rows, counts = examples[at]
        shares = (counts / max(counts.sum(), 1)).astype(np.float32)
        average = shares @ table[rows]
        odds = np.exp(layer @ average + offset)
        error = odds / odds.sum() - np.eye(2, dtype=np.float32)[labels[at]]
        now = np.float32(rate * (1 - step / steps))
        back = error @ layer
        layer -= now * np.outer(error, average)
        offset -= now * error
        table[rows] -= now * len(rows) ** 0.5 * np.outer(shares, back)
    return QualityModel((table @ (layer[1] - layer[0])).astype(np.float32).tobytes(), float(offset[1] - offset[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 4000) -> QualityModel:
    """Train on at most ``max_examples`` labelled documents.

    ``labels`` has doc_id and quality (0 or 1). The sample takes the smallest
    hashes of doc_id, so reruns pick the same documents. Rows with a null id
    or label, and labels without a document, are left out; of documents that
    share an id, the one whose text has the smallest hash counts. Texts stay
    on the executors: what is brought together is how often each has which
    embedding rows, at most ``BUCKETS`` numbers for a text of any length.
    """
    usable = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy("doc_id", "quality").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    found = sorted(rows.select("doc_id", "quality", counted("text").alias("found")).toLocalIterator(), key=lambda r: r.doc_id)
    return train([(np.array(r.found.rows, np.int64), np.array(r.found.counts)) for r in found], [int(r.quality) for r in found])
