"""Personal data in documents: patterns, made consistent by a skip-chain conditional random field.

Patterns find addresses, card and phone numbers in their usual form. The same
datum is often written again in a form no pattern accepts: a phone number
without its country code, a card number with dots, the name part of an
e-mail address. The field has a node for every pattern match and for every
such mention. Neighbouring nodes are linked, and so are distant nodes with
the same or a similar content; messages passed along both kinds of links
until they settle let a mention take the label of the datum it repeats.

The weights are learned from the corpus itself. Matches teach how each kind
looks; matches hidden from their pattern but linked to a copy of themselves
teach how much a repetition tells. Some kinds are rare, so all kinds weigh the
same. Examples have few different forms: tasks count them over all documents,
and only the counts are brought together.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.llm.batches import text_slices

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)  # label of what is no personal data
LOCAL_PART = f"{string.ascii_letters}{string.digits}._%+-"  # characters before the @ of an address
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Patterns begin where a run of their first characters begins, so that long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}")  # at least seven digits, spaced in any way
NAME = re.compile(r"(?<![A-Za-z0-9_%+-])[A-Za-z0-9_%+-]+(?:\.[A-Za-z0-9_%+-]+)+")  # dotted names, as before the @ of an address
HINT = re.compile("[@0-9]")  # no pattern matches without one of these
TAIL = 7  # digits at the end that two writings of one number share
ROUNDS = 20  # rounds of message passing at most
MOST_DIGITS = {1: 12, 2: 19, 3: 15}  # in a datum of each kind of number

Span = tuple[int, int, int]  # start, end, kind
Example = tuple[tuple[int, ...], int, int]  # what a node shows with the labels around it, its label, the kind it teaches


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def email_spans(text: str) -> Iterator[Span]:
    """E-mail addresses, each found from its @; none reaches into the one before."""
    free = 0
    for at in re.finditer("@", text):
        before = text[free : at.start()]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        free = max(free, at.end())
        if local and (domain := DOMAIN.match(text, at.end())):
            yield at.start() - local, domain.end(), 0
            free = domain.end()


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns that pass their checks, by start and then kind.

    The time needed grows in proportion to the text, whatever it holds.
    """
    found = list(email_spans(text))
    found += [(m.start(), m.end(), 1) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), 2))
    if "+" in text:
        found += [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def mentions(text: str, known: list[Span]) -> list[Span]:
    """Other writings that could repeat a known datum: long numbers and dotted names outside all matches."""
    names = {text[a:b].partition("@")[0].lower() for a, b, kind in known if kind == 0}
    found = [(m.start(), m.end(), OTHER) for m in NUMBER.finditer(text)] if any(s[2] for s in known) else []
    if names:
        found += [(m.start(), m.end(), OTHER) for m in NAME.finditer(text) if m[0].lower() in names]
    covered = np.zeros(len(text) + 1, np.bool_)
    for a, b, _ in known:
        covered[a:b] = True
    free = []
    for a, b, kind in sorted(found):
        if not covered[a:b].any():
            covered[a:b] = True
            free.append((a, b, kind))
    return free


def skip_links(text: str, nodes: list[Span]) -> list[tuple[int, int]]:
    """Each node with the previous one of the same or a similar content, however far apart."""
    last: dict[str, tuple[int, str]] = {}
    links = []
    for i, (a, b, kind) in enumerate(nodes):
        content = text[a:b].lower()
        is_name = kind == 0 or any(c.isalpha() for c in content)
        full = content.partition("@")[0] if is_name else _digits(content)
        key = full if is_name else full[-TAIL:]
        if key in last:
            before, other = last[key]
            if full.endswith(other) or other.endswith(full):
                links.append((before, i))
        last[key] = (i, full)
    return links


def _shape(text: str, span: Span) -> list[int]:
    """What a node shows on its own: the pattern that matched it, and its looks."""
    content = text[span[0] : span[1]]
    count = sum(map(str.isdigit, content))
    looks = [count < 10, 10 <= count < 14, count >= 14, any(map(str.isalpha, content)), content.count(".") == 3]
    return [int(span[2] == k) for k in range(len(KINDS))] + [int(x) for x in looks] + [1]


@dataclass(frozen=True)
class SkipChainField:
    """Learned weights: of a node's looks, of neighbouring labels, and of labels at both ends of a skip link."""

    looks: np.ndarray
    neighbour: np.ndarray
    repeated: np.ndarray

    def label(self, text: str, nodes: list[Span]) -> np.ndarray:
        """Label of every node after loopy message passing."""
        own = np.array([_shape(text, n) for n in nodes]) @ self.looks
        chain = [(i, i + 1) for i in range(len(nodes) - 1)]
        skips = skip_links(text, nodes)
        links = np.array(chain + skips, np.int64).reshape(-1, 2)
        potential = np.concatenate([np.repeat(self.neighbour[None], len(chain), 0), np.repeat(self.repeated[None], len(skips), 0)])
        # Every link carries a message each way.
        source, target = np.concatenate([links, links[:, ::-1]]).T
        potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), OTHER + 1))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + potential
            new = np.logaddexp.reduce(sent, axis=1)
            new -= np.logaddexp.reduce(new, axis=1)[:, None]
            settled = np.abs(new - messages).max(initial=0) < 1e-3
            messages = (messages + new) / 2  # damped, so that loops settle
            if settled:
                break
        belief = own.copy()
        np.add.at(belief, target, messages)
        return belief.argmax(axis=1)


def examples(text: str) -> Iterator[Example]:
    """What a text teaches: each node's label given its looks and its neighbours' labels.

    Every match also serves with its pattern hidden: alone, it is no evidence
    (other); linked to a copy of itself, it has the copy's label.
    """
    spans = pattern_spans(text)
    nodes = sorted(spans + mentions(text, spans))
    labels = range(OTHER + 1)
    unlinked = [0] * len(labels)
    for i, (a, b, kind) in enumerate(nodes):
        beside = [n[2] for n in nodes[max(0, i - 1) : i] + nodes[i + 1 : i + 2]]
        near = [beside.count(k) for k in labels]
        yield (*_shape(text, (a, b, kind)), *near, *unlinked), kind, kind
        if kind != OTHER:
            hidden = _shape(text, (a, b, OTHER))
            yield (*hidden, *near, *unlinked), OTHER, kind
            yield (*hidden, *near, *(int(k == kind) for k in labels)), kind, kind


def train_field(counted: Mapping[Example, int], steps: int = 300, rate: float = 0.5, decay: float = 1e-3) -> SkipChainField:
    """Learn the weights by pseudo-likelihood from examples and how often each occurs.

    The nodes of each kind, and those that no pattern matches, have the same weight in total.
    """
    width, size = OTHER + 1, len(KINDS) + 6
    weights = np.zeros((size + 2 * width, width))
    if counted:
        shown, labels, kinds = zip(*sorted(counted), strict=True)
        x, y = np.array(shown, float), np.eye(width)[list(labels)]
        counts = np.array([counted[e] for e in sorted(counted)], float)
        share = counts / np.bincount(kinds, counts)[list(kinds)]
        share = (share / share.sum())[:, None]
        for _ in range(steps):
            odds = np.exp(x @ weights)
            weights -= rate * (x.T @ (share * (odds / odds.sum(axis=1, keepdims=True) - y)) + decay * weights)
    looks, neighbour, repeated = np.split(weights, [size, size + width])
    return SkipChainField(looks, neighbour, repeated)


def fit_field(docs: DataFrame) -> SkipChainField:
    """Train on the examples of all documents; at most a few thousand different ones exist, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(e for _, texts in text_slices(batches) for t in texts if HINT.search(t) for e in examples(t))
        shown, labels, kinds = zip(*found, strict=True) if found else ((), (), ())
        columns = [pa.array(shown, pa.list_(pa.int32())), pa.array(labels, pa.int32()), pa.array(kinds, pa.int32()), pa.array(list(found.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["shown", "label", "kind", "times"])

    counted = docs.select("text").mapInArrow(count, "shown array<int>, label int, kind int, times long")
    rows = counted.groupBy("shown", "label", "kind").agg(F.sum("times").alias("times")).collect()
    return train_field({(tuple(r.shown), r.label, r.kind): r.times for r in rows})


def find_spans(text: str, field: SkipChainField) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and the mentions that the field labels as personal data of a kind that can be so long."""
    known = pattern_spans(text)
    others = mentions(text, known) if known else []
    if not others:
        return known, []
    nodes = sorted(known + others)
    labels = field.label(text, nodes)
    found = [(a, b, int(k)) for (a, b, kind), k in zip(nodes, labels, strict=True) if kind == OTHER and k != OTHER]
    return known, [(a, b, k) for a, b, k in found if len(_digits(text[a:b])) <= MOST_DIGITS.get(k, b - a)]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], s[2])))


def personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: doc_id, pattern_spans and spans. Both are
    comma-joined kind:start:end in code points, end exclusive, by start and
    then kind (email, ip, card, phone); ``spans`` adds the mentions that the
    field found to the pattern matches. A text without a match holds nothing
    that a mention could repeat. A null or empty text has none; repeated rows
    repeat; other columns are ignored whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = [find_spans(t, field) if HINT.search(t) else ([], []) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([_listed(known) for known, _ in found], pa.string()),
                    pa.array([_listed(known + added) for known, added in found], pa.string()),
                ],
                ["doc_id", "pattern_spans", "spans"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, pattern_spans string, spans string")
