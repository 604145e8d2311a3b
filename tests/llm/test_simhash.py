"""Fingerprints and their groups against comparing everything with everything."""

import math
import random
import re

import numpy as np
import xxhash

from edupulse.llm import simhash as sh
from edupulse.llm.components import connected_components


def _plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(codes, max_bits):
    """Smallest place linked to each place, by trying all pairs until nothing changes."""
    label = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if label[j] < label[i] and (a ^ b).bit_count() <= max_bits:
                    label[i], changed = label[j], True
    return label


def _near_codes(seed, n):
    """Clusters whose members differ from each other by a few bits."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(4)]
    found = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(n)}
    return sorted(found)


def _signed(code):
    return code - (1 << 64) if code >> 63 else code


def test_near_copies_share_the_smallest_id(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(900)]
    base = [rng.choice(words) for _ in range(400)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:399]), "other words entirely", None, ""]
    docs = spark.createDataFrame([(10 - i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, code int")
    got = {r.doc_id: r for r in sh.near_duplicates(docs).collect()}
    codes = [_plain_fingerprint(t) for t in texts]
    assert [int(got[10 - i].fingerprint, 16) for i in range(len(texts))] == codes
    ids = range(10, 10 - len(texts), -1)
    for i in ids:
        group = [j for j in ids if _plain_components(codes, 3)[10 - j] == _plain_components(codes, 3)[10 - i]]
        assert got[i].component_id == min(group)
    assert got[10].component_id == got[9].component_id and got[6].component_id == got[5].component_id


def test_odd_documents_and_none(odd_documents, no_documents):
    found = sh.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    blank = [r for r in found if r.fingerprint == "0" * 16]
    assert {r.doc_id for r in blank} == {2, 3, 4, None} and {r.component_id for r in blank} == {2}
    assert sh.near_duplicates(no_documents).count() == 0


def test_links_reach_what_all_pairs_reach(spark):
    codes = _near_codes(1, 300)
    frame = spark.createDataFrame([(_signed(c),) for c in codes], "code long")
    links = sh.similar_fingerprints(frame, 3).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() < 64 for r in links)
    place = {_signed(c): i for i, c in enumerate(codes)}
    root = sh._tie(np.arange(len(codes)), np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    assert root.tolist() == _plain_components(codes, 3)


def test_crowded_groups_are_compared_slice_by_slice(spark, monkeypatch):
    monkeypatch.setattr(sh, "GROUP_ROWS", 20)
    test_links_reach_what_all_pairs_reach(spark)


def test_similar_fingerprints_share_a_choice_of_parts():
    rng = random.Random(9)
    for bits in range(5):
        masks = sh.part_masks(bits)
        assert len(masks) == math.comb(bits + 3, 3) and all(-(1 << 63) <= m < 1 << 63 for m in masks)
        for _ in range(300):
            changed = sum(1 << b for b in rng.sample(range(64), bits))
            assert any(not changed & m for m in masks)


def test_long_texts_are_counted_in_slices(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000))
    whole = sh._fingerprint(text, 3)
    monkeypatch.setattr(sh, "HASHES", 7)
    assert sh._fingerprint(text, 3) == whole


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(10, 60)] + [(5, 5), (100, 101), (101, 100), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
