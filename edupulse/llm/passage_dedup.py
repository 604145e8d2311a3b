"""Removal of passages that repeat across documents, wherever they start and end.

A passage is found through the order of suffixes. Sorting all suffixes of a
corpus at once is out of reach, so the texts are first cut into short pieces
that belong together: every string of ``match`` bytes has an anchor, the
short string in it with the least hash, and equal strings have equal anchors.
Anchors that only one document holds are dropped. Around the others, pieces
with the same anchor meet in one task, and that task sorts their suffixes
column by column: each round puts one more symbol of every piece before its
last suffix and updates the Burrows-Wheeler transform and the lengths of
common prefixes in one pass. Pieces without a relative are known by a longer
anchor and left out. Suffixes that share ``match`` bytes then stand
side by side, and the document with the smallest doc_id keeps its copy.

Texts are spread over slices by their content. What a slice knows to repeat
within itself is settled there, so that of a passage in very many documents
only one copy per slice moves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH = 50  # bytes that two documents must share in a row
ANCHOR = 20  # bytes of an anchor
SPARE = 6  # an anchor may be so much shorter than a match when pieces are compared before sorting
SLICE_BYTES = 8 << 20  # text in one slice on average
LONGEST_RUN = 64  # strings that one piece holds at most
HASHED_AT_ONCE = 1 << 16
START = 255  # stands for the symbol before a piece; no byte of UTF-8 text has this value
NO_ID = np.iinfo(np.int64).max


def least_hashes(data: np.ndarray, match: int, anchor: int = ANCHOR) -> np.ndarray:
    """For each string of ``match`` bytes in ``data``, the hash of its anchor of ``anchor`` bytes."""
    count = max(len(data) - match + 1, 0)
    found = np.empty(count, np.uint64)
    for start in range(0, count, HASHED_AT_ONCE):
        part = data[start : min(start + HASHED_AT_ONCE, count) + match - 1]
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))  # the eight bytes at every place
        places = len(part) - anchor + 1
        least = words[:places] * np.uint64(0x9E3779B97F4A7C15)
        for shift in (*range(8, anchor - 8, 8), anchor - 8):
            least ^= least >> np.uint64(31)
            least += words[shift : shift + places]
            least *= np.uint64(0xBF58476D1CE4E5B9)
        least ^= least >> np.uint64(32)
        width, wanted = 1, match - anchor + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        found[start : start + HASHED_AT_ONCE] = least
    return found


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` whole numbers from ``starts[i]`` on, for every i."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _packed(keys: np.ndarray, columns: dict[str, np.ndarray]) -> tuple[np.ndarray, list[pa.Array]]:
    """One row per key: the key and, for each column, the bytes of its values in their order."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    edges = np.append(first, len(keys))
    arrays = []
    for values in columns.values():
        held = np.ascontiguousarray(values[order])
        offsets = pa.py_buffer((edges * held.itemsize).astype(np.int64))
        arrays.append(pa.Array.from_buffers(pa.large_binary(), len(first), [None, offsets, pa.py_buffer(held)]).cast(pa.binary()))
    return keys[first], arrays


def _unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


class Slice:
    """The texts of one slice in the order of doc_id, null last, then of the texts themselves."""

    def __init__(self, table: pa.Table):
        ids = table.column("doc_id").fill_null(NO_ID).to_pylist()
        texts = [(t or "").encode() for t in table.column("text").to_pylist()]
        order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.data = b"".join(texts[i] for i in order)
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.sizes = np.array([len(texts[i]) for i in order], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def runs(self, match: int) -> tuple[np.ndarray, ...]:
        """Runs of neighbouring strings with the same anchor: its hash, the text's number, first string and number of strings."""
        hashes = least_hashes(self.bytes, match)
        changes = np.flatnonzero(hashes[1:] != hashes[:-1]) + 1
        counts = np.maximum(self.sizes - match + 1, 0)
        edges = np.unique(np.concatenate([changes, self.starts, self.starts + counts]))
        edges = edges[edges <= len(hashes)]
        first, size = edges[:-1], np.diff(edges)
        text = np.searchsorted(self.starts, first, side="right") - 1
        inside = first < (self.starts + counts)[text] if len(text) else np.empty(0, bool)
        return hashes[first[inside]], text[inside], first[inside], size[inside]


def _column_sorted(data: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of the pieces and the common prefix of each suffix with the one before.

    Round by round, every piece's next symbol from the right is put before the
    suffix that the last round brought. In the transform, that suffix's entry
    says which symbol this is, and the stable order of all entries says where
    the longer suffix belongs. All others keep their order.
    """
    pieces = len(sizes)
    before, common = data[ends - 1], np.zeros(pieces, np.uint8)
    newest, whose = np.arange(pieces), np.arange(pieces)
    for depth in range(1, int(sizes.max(initial=0)) + 1):
        order = np.argsort(before, kind="stable")[: np.count_nonzero(before != START)]
        owner = np.full(len(before), -1, np.int32)
        owner[newest] = whose
        owner = owner[order]
        added = np.flatnonzero(owner >= 0)
        whose = owner[added]
        # An added suffix changes the common prefix of its own place and of the next one.
        touched = np.zeros(len(order) + 1, bool)
        touched[added] = touched[added + 1] = True
        touched = np.flatnonzero(touched[:-1])
        shared = _common_after(before, common, order, touched)
        kept = np.ones(pieces + len(order), bool)
        kept[pieces + added] = False
        old_before, old_common = before, common
        before, common = np.empty(len(kept), np.uint8), np.empty(len(kept), np.uint8)
        before[kept], common[kept] = old_before, old_common
        more = sizes[whose] > depth
        before[pieces + added] = np.where(more, data[ends[whose] - np.where(more, depth + 1, 1)], START)
        common[pieces + touched] = shared
        newest, whose = (pieces + added)[more], whose[more]
    return before, common


def _common_after(before: np.ndarray, common: np.ndarray, order: np.ndarray, touched: np.ndarray) -> np.ndarray:
    """Common prefixes of longer suffixes: one more than the least between the two shorter ones, if the symbol is the same."""
    shared = np.zeros(len(touched), np.uint8)
    low, high = order[touched - 1], order[touched]
    same = np.flatnonzero((touched > 0) & (before[low] == before[high]))
    low, high = low[same] + 1, high[same] + 1
    level = np.frexp(high - low)[1] - 1  # two spans of 2**level cover the range
    least, width = common, 1
    for k in range(int(level.max(initial=-1)) + 1):
        of = np.flatnonzero(level == k)
        shared[same[of]] = 1 + np.minimum(least[low[of]], least[high[of] - width])
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return shared


def _related(pieces: list[bytes], first_ids: np.ndarray, match: int) -> np.ndarray:
    """The pieces that have a long anchor in common with a piece of another id; all others share no string."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    counts = np.array([len(p) - match + 1 for p in pieces], np.int64)
    piece = np.repeat(np.arange(len(pieces)), counts)
    hashes = least_hashes(data, match, match - SPARE)[_ranges(np.cumsum(counts + match - 1) - counts - match + 1, counts)]
    order = np.argsort(hashes)
    first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    ids = first_ids[piece[order]]
    several = np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first)
    return np.unique(piece[order[np.repeat(several, np.diff(first, append=len(order)))]])


def repeated_strings(pieces: list[bytes], first_ids: np.ndarray, match: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``match`` bytes that also stand in a piece with a smaller id: the piece and the place in it."""
    related = _related(pieces, first_ids, match)
    if not len(related):
        return related, related
    pieces, first_ids = [pieces[i] for i in related], first_ids[related]
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces], np.int64)
    before, common = _column_sorted(data, np.cumsum(sizes), sizes)
    group = np.cumsum(common < match)
    order = np.argsort(before, kind="stable")[: len(data)]
    longer = np.empty(len(before), np.int64)  # from each suffix to the one that starts a symbol earlier
    longer[order] = len(pieces) + np.arange(len(order))
    piece = place = np.arange(len(pieces))
    found = []
    for length in range(1, int(sizes.max(initial=0)) + 1):
        piece, place = piece[sizes[piece] >= length], longer[place[sizes[piece] >= length]]
        if length >= match:
            found.append((piece, sizes[piece] - length, group[place]))
    piece, offset, group = (np.concatenate(c) for c in zip(*found, strict=True))
    least = np.full(len(before) + 1, NO_ID)
    np.minimum.at(least, group, first_ids[piece])
    covered = least[group] < first_ids[piece]
    return related[piece[covered]], offset[covered]


def remove_repeats(docs: DataFrame, match: int = MATCH, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Remove every byte covered by ``match`` bytes that also stand in a document with a smaller doc_id.

    Texts count as UTF-8, and a string never reaches from one text into the
    next. Strings are judged on the texts as given, not on what is left.
    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (removed
    runs) and kept (the remaining bytes, which may begin or end inside a
    character). A null text is empty. A document without doc_id comes after
    all others and takes nothing from any; texts that share a doc_id take
    nothing from each other. Other columns are ignored whatever their names.
    """
    if match < ANCHOR + SPARE or match + LONGEST_RUN > START:
        raise ValueError(f"match must lie between {ANCHOR + SPARE} and {START - LONGEST_RUN}")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = math.ceil(total / slice_bytes) or 1
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).cast("int")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", number.alias("slice")).groupBy("slice")

    def own_anchors(key: tuple, table: pa.Table) -> pa.Table:
        held = Slice(table)
        hashes, text, _, _ = held.runs(match)
        order = np.argsort(hashes, kind="stable")
        hashes, ids = hashes[order], held.ids[text[order]]
        first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        several = np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first) if len(first) else np.empty(0, bool)
        part, arrays = _packed((hashes[first] % np.uint64(slices)).astype(np.int64), {"anchors": hashes[first], "several": several})
        return pa.table({"part": pa.array(part, pa.int32()), "slice": pa.array([key[0].as_py()] * len(part), pa.int32()), "anchors": arrays[0], "several": arrays[1]})

    def shared_anchors(table: pa.Table) -> pa.Table:
        anchors, several = _unpacked(table, "anchors", np.uint64), _unpacked(table, "several", bool)
        owner = np.repeat(table.column("slice").to_numpy(), [len(a) // 8 for a in table.column("anchors").to_pylist()])
        _, same, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        repeated = (counts + np.bincount(same, several, len(counts)) > 1)[same]
        owner, arrays = _packed(owner[repeated], {"anchors": anchors[repeated]})
        return pa.table({"slice": pa.array(owner, pa.int32()), "anchors": arrays[0]})

    def pieces(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        held = Slice(table)
        hashes, text, first, size = held.runs(match)
        wanted = np.isin(hashes, _unpacked(shared, "anchors", np.uint64))
        hashes, text, first, size = (c[wanted] for c in (hashes, text, first, size))
        parts = -(-size // LONGEST_RUN)
        hashes, text = np.repeat(hashes, parts), np.repeat(text, parts)
        place = _ranges(np.zeros(len(parts), np.int64), parts) * LONGEST_RUN
        first, size = np.repeat(first, parts) + place, np.minimum(np.repeat(size, parts) - place, LONGEST_RUN) + match - 1
        owners: dict[bytes, int] = {}
        ids = held.ids[text]
        smallest = [owners.setdefault(held.data[a:b], i) for a, b, i in zip(first.tolist(), (first + size).tolist(), ids.tolist(), strict=True)]
        settled = np.array(smallest, np.int64) < ids
        # Pieces settled here pass through a group of this slice alone.
        group = np.where(settled, -1 - key[0].as_py(), (hashes % np.uint64(slices)).astype(np.int64))
        columns = {"text": text.astype(np.int32), "first": first - held.starts[text], "size": size.astype(np.uint8), "id": ids}
        groups, arrays = _packed(group, columns)
        order = np.flatnonzero(~settled)[np.argsort(group[~settled], kind="stable")]
        strings = held.bytes[_ranges(first[order], size[order])]
        _, strings = _packed(np.repeat(group[order], size[order]), {"strings": strings})
        strings = pa.concat_arrays([pa.array([b""] * int((groups < 0).sum()), pa.binary()), *strings])
        slice_number = pa.array([key[0].as_py()] * len(groups), pa.int32())
        return pa.table({"group": pa.array(groups, pa.int64()), "slice": slice_number, **dict(zip(columns, arrays, strict=True)), "strings": strings})

    def spans(key: tuple, table: pa.Table) -> pa.Table:
        text, first, size, ids = (_unpacked(table, c, t) for c, t in (("text", np.int32), ("first", np.int64), ("size", np.uint8), ("id", np.int64)))
        owner = np.repeat(table.column("slice").to_numpy(), [len(s) for s in table.column("size").to_pylist()])
        start, length = first, size.astype(np.int64)
        if key[0].as_py() >= 0:
            data, ends = b"".join(table.column("strings").to_pylist()), np.cumsum(length).tolist()
            numbers: dict[bytes, int] = {}
            same = np.array([numbers.setdefault(data[a:b], len(numbers)) for a, b in zip([0, *ends], ends)], np.int64)
            first_ids = np.full(len(numbers), NO_ID)
            np.minimum.at(first_ids, same, ids)
            piece, offset = repeated_strings(list(numbers), first_ids, match)
            order = np.argsort(piece, kind="stable")
            piece, offset = piece[order], offset[order]
            copies = np.flatnonzero(first_ids[same] < ids)
            others = np.flatnonzero(first_ids[same] == ids)
            low, high = np.searchsorted(piece, same[others]), np.searchsorted(piece, same[others], side="right")
            start = np.concatenate([first[copies], np.repeat(first[others], high - low) + offset[_ranges(low, high - low)]])
            length = np.concatenate([length[copies], np.full(int((high - low).sum()), match)])
            at = np.concatenate([copies, np.repeat(others, high - low)])
            owner, text = owner[at], text[at]
        owner, arrays = _packed(owner, {"text": text, "start": start, "length": length})
        return pa.table({"slice": pa.array(owner, pa.int32()), "text": arrays[0], "start": arrays[1], "length": arrays[2]})

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        held = Slice(table)
        start = held.starts[_unpacked(found, "text", np.int32)] + _unpacked(found, "start", np.int64)
        edges = np.bincount(start, minlength=len(held.data) + 1) - np.bincount(start + _unpacked(found, "length", np.int64), minlength=len(held.data) + 1)
        removed = np.cumsum(edges[: len(held.data)]) > 0
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        at_start = held.starts[held.sizes > 0]
        opens[at_start] = removed[at_start]
        n_removed, n_spans = (np.diff(np.concatenate([[0], np.cumsum(c)])[np.append(held.starts, len(held.data))]) for c in (removed, opens))
        left = held.bytes[~removed].tobytes()
        ends = np.cumsum(held.sizes - n_removed).tolist()
        return pa.table({
            "doc_id": pa.array(held.ids, mask=held.ids == NO_ID), "n_bytes": held.sizes, "n_removed": n_removed, "n_spans": n_spans,
            "kept": pa.array([left[a:b] for a, b in zip([0, *ends], ends)], pa.binary()),
        })

    own = texts.applyInArrow(own_anchors, "part int, slice int, anchors binary, several binary")
    shared = own.groupBy("part").applyInArrow(shared_anchors, "slice int, anchors binary")
    cut_out = texts.cogroup(shared.groupBy("slice")).applyInArrow(
        pieces, "group long, slice int, text binary, first binary, size binary, id binary, strings binary"
    )
    found = cut_out.groupBy("group").applyInArrow(spans, "slice int, text binary, start binary, length binary")
    return texts.cogroup(found.groupBy("slice")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
